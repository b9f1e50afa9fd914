import os
import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).parents[2]))

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string"


def test_texts_that_share_most_runs_of_five_words_count_once(spark):
    words = [f"w{i}" for i in range(104)]
    near = [*words[:50], "other", *words[51:]]
    near[90] = "another"  # 90 of 110 runs of five words are shared, 96 of 108 runs of three
    apart = [w if i % 25 else "x" for i, w in enumerate(words)]
    docs = spark.createDataFrame(
        [(i, " ".join(t), "en", "a") for i, t in enumerate([words, near, apart])], COLUMNS
    )
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 2]


def test_rows_without_an_id_or_sharing_one_keep_their_texts(spark):
    rows = [(None, "one text", "en", "a"), (None, "another text", "en", "a"), (None, "one text", "en", "a"),
            (1, "first text", "en", "a"), (1, "second text", "en", "a"), (1, "first text", "en", "a"), (2, None, "en", "a")]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted(set(rows), key=repr)


@pytest.fixture(scope="module")
def two_languages(spark):
    """Invented sentences in two made-up languages, and noise that belongs to neither."""
    rng = random.Random(3)
    syllables = {"aa": ["tha", "ing", "er", "on"], "bb": ["ñi", "ço", "lla", "rro"]}

    def text(lang, words):
        return " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(words))

    rows = [(i, text(lang, rng.randint(2, 60)), lang, "a") for i in range(400) for lang in [rng.choice(["aa", "bb"])]]
    rows += [(400, "12 34 -- 56", "aa", "a"), (401, None, "aa", "a"), (402, "er", None, "a"), (None, text("bb", 30), None, "b")]
    return spark.createDataFrame(rows, COLUMNS)


def test_documents_in_a_known_language_stay(spark, two_languages):
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, two_languages, "").collect()}
    assert kept == {*range(400), 402, None}


def test_an_unlabelled_corpus_keeps_texts_with_letters(spark, two_languages):
    unlabelled = two_languages.selectExpr("doc_id", "text", "CAST(NULL AS STRING) AS lang", "source")
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == 402


def test_stages_take_an_empty_table(spark, two_languages):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, two_languages.limit(0), "").collect() == []


def test_every_stage_works_on_what_the_one_before_kept(spark, two_languages, tmp_path):
    two_languages.where("doc_id IS NOT NULL").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in tokens.collect()}
    assert ids and ids <= {*range(400), 402}
