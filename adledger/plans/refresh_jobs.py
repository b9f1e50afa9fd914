"""The nightly run: costed delivery and the merged DSP master, stored by day."""

from __future__ import annotations

import datetime as _dt
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators import cost, load
from adledger.plans import dsp_jobs
from adledger.plans.cost_jobs import costed_rows
from adledger.sources.daily import DailyStore
from adledger.sources.tables import output_root, read_table

#: Stored tables by source, with the column that holds their cost.
COSTS = {"ad_server": "daily_recalculated_cost", "dsp": "media_cost"}


def refresh(spark: SparkSession, data_dir: str, root: str, as_of=dsp_jobs.DEFAULT_AS_OF) -> dict[str, list[_dt.date]]:
    """Bring the stored tables under ``root`` up to date; returns the days written, by table.

    Bad feed rows go to ``quarantine`` with their reasons, the others are merged
    into the DSP master (``dsp``), and delivery is costed (``ad_server``).  Only
    days whose rows differ from what is stored are written.
    """
    checked = load.validate_feed(read_table(spark, data_dir, "dsp_feed")).drop("pull_date")
    valid = checked.where("reason IS NULL").drop("reason")
    tables = {
        "quarantine": (checked.where("reason IS NOT NULL"), "day"),
        "dsp": (dsp_jobs.merge_master(read_table(spark, data_dir, "dsp_master"), valid, as_of), "date"),
        "ad_server": (costed_rows(spark, data_dir, as_of).select(*cost.COSTED_COLUMNS, "campaign"), "date"),
    }
    return {name: DailyStore(spark, f"{root}/{name}", day).update(rows) for name, (rows, day) in tables.items()}


def stored_totals(spark: SparkSession, root: str, days: list[_dt.date] | None = None) -> DataFrame:
    """Rows, impressions, clicks and cost by source, date and campaign; reads the given days only."""
    parts = []
    for source, spend in COSTS.items():
        schema = f"date date, campaign string, impressions bigint, clicks bigint, {spend} double"
        rows = DailyStore(spark, f"{root}/{source}").read(spark.createDataFrame([], schema).schema, days)
        parts.append(rows.groupBy(F.lit(source).alias("source"), "date", "campaign").agg(
            F.count("*").alias("n_rows"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
            F.sum(spend).alias("cost")))
    return parts[0].unionByName(parts[1])


def nightly_delivery_refresh(spark: SparkSession, data_dir: str, as_of=dsp_jobs.DEFAULT_AS_OF,
                             root: str | None = None) -> DataFrame:
    """Refresh both stored delivery tables and return their daily totals per campaign.

    ``root`` holds the tables from night to night.  By default each input folder
    has a place of its own under the output folder, so a second run finds what
    the first one stored.
    """
    root = root or f"{output_root(spark)}/tables/daily-{sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"
    refresh(spark, data_dir, root, as_of)
    return stored_totals(spark, root)
