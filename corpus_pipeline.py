"""Prepare the documents table for training: four operators, each on what the one before kept.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which
``run`` writes as Parquet and reads again for the next.  All but the last keep
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm import byte_bpe, jaccard_join, language, mixture
from adledger.sources.tables import fresh_location


#: How far the best language must stand above chance (0) towards certainty (1).  Texts that mix
#: languages reach 0.13 and more, and they stay.
LEAST_CERTAINTY = 0.05
#: Shorter texts say too little for their score to count.
LEAST_LENGTH = 40


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: texts without letters, and those the network can't place.

    If no document is labelled, nothing can be learned, and all texts with a letter stay.
    Rows without an id and rows that share one stay if any of them is in a known language.
    """
    network = language.fit_on_documents(docs)
    if not network.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = language.identify_language(docs, network).where(F.col("lang_pred") != language.UNKNOWN)
    known = known.select(F.col("doc_id").alias("known_id"), "score")
    chance = 1 / len(network.languages)
    least = chance + LEAST_CERTAINTY * (1 - chance) - 1e-6
    placed = (F.col("score") >= least) | (F.length("text") < LEAST_LENGTH)
    return docs.join(known, F.col("doc_id").eqNullSafe(F.col("known_id")) & placed, "left_semi")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Documents are linked if they share 80 % of their runs of five words.  Rows
    that share an id count as one document: equal texts stay once, different
    ones all.  Rows without an id stay, but for equal texts.
    """
    groups = jaccard_join.near_duplicate_groups(docs.where("doc_id IS NOT NULL"), width=5, percent=80)
    later = groups.where("doc_id != component_id").select("doc_id").distinct()
    text = F.xxhash64("text").alias("text_hash")
    return docs.join(later, "doc_id", "left_anti").select("*", text).dropDuplicates(["doc_id", "text_hash"]).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents as often as the mix of sources asks for: some not at all, some up to three times.

    Rows that share an id, or have none, are all taken as often as the most wanted of them.
    """
    taken = mixture.mix_documents(docs).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("times").alias("times"))
    wanted = docs.join(taken.where("times > 0"), F.col("doc_id").eqNullSafe(F.col("taken_id")))
    repeated = wanted.withColumn("times", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return repeated.select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts and check the round trip: token counts and checksums."""
    return byte_bpe.encoded_digests(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("mixture", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = fresh_location(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
