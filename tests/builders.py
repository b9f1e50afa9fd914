"""Small input tables built by the tests, with the production schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adledger.sources.schemas import SCHEMAS


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Rows given as dicts; columns not given are NULL."""
    return rows_of(spark, SCHEMAS[table], rows)


def rows_of(spark: SparkSession, ddl: str, rows: list[dict]) -> DataFrame:
    """The same for any schema."""
    schema = spark.createDataFrame([], ddl).schema
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
