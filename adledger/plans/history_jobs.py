"""Change-history jobs over the short-video platform's ``*_history`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.operators import dedupe
from adledger.sources.schemas import declared_columns
from adledger.sources.tables import find_tables, fresh_location, list_table_names, read_table, write_table

HISTORY_TABLES = ["campaign_history", "adgroup_history", "ad_history"]


def latest_campaign_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each campaign: greatest update time, then sync time, then the rest."""
    hist = read_table(spark, data_dir, "campaign_history")
    return dedupe.latest_per_key(hist, ["campaign_id"], list(dedupe.TIME_COLUMNS))


def dedupe_history_by_name(spark: SparkSession, data_dir: str, table_name: str = "ad_history") -> DataFrame:
    """Deduplicate a history table, inferring its id from the name; adds ``dedupe = 1``."""
    return dedupe.dedupe_history(read_table(spark, data_dir, table_name), table_name, require="any", mark=True)


def dedupe_history_strict(spark: SparkSession, data_dir: str, table_name: str = "adgroup_history") -> DataFrame:
    """Deduplicate by ``<first token>_id``, requiring both time columns."""
    return dedupe.dedupe_history(read_table(spark, data_dir, table_name), table_name, require="both")


def dedupe_history_no_time(spark: SparkSession, data_dir: str, table_name: str = "campaign_history",
                           drop_time_columns: bool = False) -> DataFrame:
    """One row per id even without time columns (then the greatest row wins).

    The result drops the time columns so it has the same shape whether or
    not the input carried them.
    """
    df = read_table(spark, data_dir, table_name, optional=dedupe.TIME_COLUMNS)
    times = [c for c in dedupe.TIME_COLUMNS if c in df.columns]
    if drop_time_columns:
        df = df.drop(*times)
    return dedupe.dedupe_history(df, table_name, require="none").drop(*times)


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("id_column", T.StringType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("rows_out", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def dedupe_all_histories(spark: SparkSession, data_dir: str, like: str = "%_history",
                         out_root: str | None = None) -> DataFrame:
    """Deduplicate every table named like ``%_history`` into ``<name>_deduped``.

    One distributed job per table; a table whose key or order cannot be
    inferred is reported with its error and the others still run.
    """
    root = out_root or fresh_location(spark, "histories")
    summary = []
    for name in find_tables(list_table_names(spark, data_dir), like=like):
        df = read_table(spark, data_dir, name, optional=declared_columns(name))
        try:
            key = dedupe.infer_history_key(name, df)
            deduped = dedupe.dedupe_history(df, name, require="any", mark=True)
            rows_out = write_table(deduped, f"{root}/{name}_deduped").count()
            summary.append((name, key, df.count(), rows_out, None))
        except dedupe.HistoryKeyError as exc:
            summary.append((name, None, df.count(), None, str(exc)))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def current_short_video_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current campaign, ad-group and ad attributes, one row per ad."""
    return dedupe.current_entities(
        read_table(spark, data_dir, "campaign_history"),
        read_table(spark, data_dir, "adgroup_history"),
        read_table(spark, data_dir, "ad_history"),
    )


def history_tables_by_pattern(spark: SparkSession, data_dir: str, like: str | None = "%_history",
                              names: list[str] | None = None) -> DataFrame:
    """Tables matching a name pattern or list, with their width and row count."""
    found = find_tables(list_table_names(spark, data_dir), like=like, names=names)
    tables = {n: read_table(spark, data_dir, n) for n in found}
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(n).alias("table_name"), F.lit(len(df.columns)).cast("int").alias("n_columns"), "n_rows"
        )
        for n, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
