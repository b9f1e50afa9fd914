"""Shuffle records into training shards with a two-pass external shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from adledger.sources.tables import fresh_location

SHARDS = 16
SEED = 20240701


def shuffle_into_shards(
    records: DataFrame,
    shards: int = SHARDS,
    seed: int = SEED,
    key: str = "doc_id",
    text: str = "text",
    bucket_bytes: int = 64 << 20,
) -> DataFrame:
    """Put every record at a random place of one of ``shards`` equally long shards.

    Pass one scatters records by a seeded hash of ``key`` into buckets of about
    ``bucket_bytes`` of text, so that each fits in memory.  Pass two shuffles
    each bucket with Spark's Fisher-Yates ``shuffle``.  The buckets laid end to
    end are one random sequence of all records; it is cut into shards whose
    record counts differ by one at most.

    Returns the records with ``shard`` (from 0) and ``slot`` (gapless from 0
    within the shard).  Input columns of these names are replaced.  NULL texts
    and NULL keys are kept; records with equal keys share a bucket, so ``key``
    should tell records apart.  The same records, ``shards`` and ``seed`` give
    the same result.  An empty table gives an empty result.
    """
    kept = [c for c in records.columns if c.lower() not in ("shard", "slot")]
    size = records.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(4 * shards, math.ceil(size / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets)).alias("bucket")

    # One row for each bucket: where it starts in the sequence of all records.
    in_order = Window.orderBy("bucket")
    starts = (
        records.select(bucket)
        .groupBy("bucket")
        .count()
        .select(
            "bucket",
            (F.sum("count").over(in_order) - F.col("count")).alias("start"),
            F.sum("count").over(Window.partitionBy()).alias("total"),
        )
    )
    # A fixed order within each bucket makes the seeded shuffle repeatable
    # when a task runs again.
    scattered = (
        records.select(bucket, F.col(key).alias("key"), F.struct(*kept).alias("record"))
        .repartition(buckets, "bucket")
        .sortWithinPartitions("bucket", "key")
    )
    shuffled = (
        scattered.groupBy("bucket")
        .agg(F.collect_list("record").alias("records"))
        .withColumn("records", F.shuffle("records", F.lit(seed)))
    )
    placed = (
        shuffled.join(starts, "bucket")
        .select("start", "total", F.posexplode("records").alias("place", "record"))
        .withColumn("place", F.col("start") + F.col("place"))
        .withColumn("shard", F.expr(f"place * {shards} div total"))
    )
    return placed.select(
        "record.*",
        F.col("shard").cast("int").alias("shard"),
        F.expr(f"place - (shard * total + {shards - 1}) div {shards}").alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write one folder of Parquet files for each shard, records in slot order; return a scan of them."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path).select(sharded.columns)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled shards and list where each document went.

    ``size`` is the text's UTF-8 length plus 1 (NULL: 1), ``text_crc32`` its
    checksum (NULL: 0).  The shards' record counts differ by one at most
    (``law`` is ``rows``), so ``grown_shard``, where a record would go with one
    shard more, is NULL.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    written = write_shards(shuffle_into_shards(documents), fresh_location(spark, "document_shards"))
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
