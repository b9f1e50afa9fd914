"""DSP load jobs: restatements, master merge, merge log, feed validation."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators import load
from adledger.operators.joins import computed_once
from adledger.sources.tables import fresh_location, output_root, read_table, table_path, write_table

DEFAULT_AS_OF = _dt.date(2025, 6, 30)  # load date of the test tables


def recent_restatements(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        days: int = load.LOOKBACK_DAYS) -> DataFrame:
    """Newest current restatement per DSP key-day within the look-back."""
    feed = read_table(spark, data_dir, "dsp_feed")
    return load.recent_restatements(feed, as_of, days).select(load.RESTATEMENT_COLUMNS)


def missed_restatements(spark: SparkSession, data_dir: str, days: int = load.LOOKBACK_DAYS) -> DataFrame:
    """Restatements that came too late for the merge, with the spend and impressions the master lacks."""
    return load.missed_restatements(read_table(spark, data_dir, "dsp_feed"), days)


def merge_master(master: DataFrame, feed: DataFrame, as_of=DEFAULT_AS_OF, days: int = load.LOOKBACK_DAYS) -> DataFrame:
    since = load.window_start(as_of, days)
    return load.upsert(master, load.recent_restatements(feed, as_of, days), since=since)


def dsp_master_merge(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = load.LOOKBACK_DAYS,
                     master_path: str | None = None, out_path: str | None = None) -> DataFrame:
    """Upsert recent restatements into the master and write the new master to a new location.

    ``master_path`` lets a later run merge into the output of an earlier one;
    by default the master is the folder's ``dsp_master`` table.
    """
    master = spark.read.parquet(master_path) if master_path else read_table(spark, data_dir, "dsp_master")
    feed = read_table(spark, data_dir, "dsp_feed")
    merged = merge_master(master, feed, as_of, days)
    return write_table(merged, out_path or fresh_location(spark, "dsp_master"))


def dsp_merge_log(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, log_time=None,
                  days: int = load.LOOKBACK_DAYS, log_path: str | None = None) -> DataFrame:
    """Log one row per merged source row (UPDATE or INSERT) and append it to the merge log."""
    log_time = log_time or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    master = read_table(spark, data_dir, "dsp_master")
    feed = read_table(spark, data_dir, "dsp_feed")
    source = load.recent_restatements(feed, as_of, days)
    log = load.merge_log(master, source, log_time, since=load.window_start(as_of, days))
    log = computed_once(log)  # written and returned
    path = log_path or f"{output_root(spark)}/tables/dsp_merge_log"
    log.write.mode("append").parquet(path)
    return log


def dsp_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that fail validation, with every failed rule named in ``reason``."""
    checked = load.validate_feed(read_table(spark, data_dir, "dsp_feed"))
    return checked.filter(F.col("reason").isNotNull()).select(
        "day", "campaign_name", "line_item_name", "placement", "creative_name", "impressions", "gmail_dt",
        "latest_record", "meta_data_date_pull", "reason",
    )


def dsp_feed_validated(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Read the feed with its declared schema, write quarantined and validated rows; return the valid ones."""
    feed = read_table(spark, data_dir, "dsp_feed")
    checked = load.validate_feed(feed)
    root = out_root or fresh_location(spark, "dsp_feed_validation")
    checked.filter(F.col("reason").isNotNull()).drop("pull_date").write.parquet(f"{root}/quarantine")
    valid = write_table(checked.filter(F.col("reason").isNull()).drop("reason"), f"{root}/validated")
    return valid.select(
        "day", "campaign_name", "line_item_name", "placement", "creative_name", "impressions", "delivered_spend",
        "gmail_dt", "latest_record", "meta_data_date_pull", "pull_date",
    )


def dsp_feed_stream_merge(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = load.LOOKBACK_DAYS,
                          out_root: str | None = None, feed_dir: str | None = None,
                          files_per_batch: int = 1000) -> DataFrame:
    """Merge the DSP feed into the master as a stream of pulls; returns the drained master.

    ``out_root`` holds the stream checkpoint and merge state: pass the same
    folder again to resume after a stop without losing or repeating a pull.
    ``feed_dir`` is the folder the pulls arrive in (any ``*.parquet`` file);
    by default the feed table of ``data_dir``.
    """
    from adledger.streaming.dsp_merge import StreamMerge

    merge = StreamMerge(spark, read_table(spark, data_dir, "dsp_master"),
                        out_root or fresh_location(spark, "dsp_feed_stream_merge"), as_of, days)
    # A stream reads a plain path only if it is a folder; a pattern finds one file as well.
    table = table_path(data_dir, "dsp_fee[d]")
    merge.run(feed_dir or table, "*.parquet", files_per_batch)
    return merge.result()
