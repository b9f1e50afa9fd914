"""Schema jobs: aligned unions and column-inventory reports over the project's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adledger.operators import checks, schema
from adledger.sources.schemas import SCHEMAS
from adledger.sources.tables import column_inventory, read_table, stored_table

ALL_TABLES = list(SCHEMAS)
FEED_TABLES = ["short_video_feeds", "social_feeds", "video_platform_stats", "offline_spend"]
HISTORY_TABLES = ["campaign_history", "adgroup_history", "ad_history"]
SHORT_VIDEO_TABLES = ["campaign_history", "adgroup_history", "ad_history", "ad_report"]


def _inventory(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    return column_inventory(spark, {n: stored_table(spark, data_dir, n) for n in names})


def table_column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of every input table, with name, type and position as stored (schemas only)."""
    return _inventory(spark, data_dir, ALL_TABLES)


def schema_diff(spark: SparkSession, data_dir: str, a: str = "dsp_feed", b: str = "dsp_master") -> DataFrame:
    return schema.schema_diff(_inventory(spark, data_dir, [a, b]), a, b)


def column_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema.column_usage(_inventory(spark, data_dir, ALL_TABLES))


def column_presence(spark: SparkSession, data_dir: str, tables: list[str] = SHORT_VIDEO_TABLES) -> DataFrame:
    return schema.column_presence(_inventory(spark, data_dir, list(tables)), list(tables))


def common_columns(spark: SparkSession, data_dir: str, tables: list[str] = HISTORY_TABLES) -> DataFrame:
    return schema.common_columns(_inventory(spark, data_dir, list(tables)), list(tables))


def report_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both platforms' daily ad reports with all columns of both and a lineage column."""
    return schema.union_aligned(
        {n: read_table(spark, data_dir, n) for n in ["ad_report", "social_ad_report"]}, order="first"
    )


def history_union(spark: SparkSession, data_dir: str, tables: list[str] = HISTORY_TABLES) -> DataFrame:
    """History tables in name order: columns sorted by name, types from the first table, lineage last."""
    ordered = sorted(tables)
    return schema.union_aligned({n: read_table(spark, data_dir, n) for n in ordered}, order="sorted")


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, distinct values and the ten most frequent values of every column of all input tables."""
    return checks.profile_columns({n: stored_table(spark, data_dir, n) for n in [*ALL_TABLES, *FEED_TABLES]})
