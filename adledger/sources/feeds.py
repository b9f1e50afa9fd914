"""Sheet-backed feeds exported as CSV, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ISO_DATES = "yyyy-MM-dd"
US_DATES = "M/d/yyyy"  # month/day/year as typed into sheets


def read_feed(spark: SparkSession, path: str, schema: str, date_format: str = ISO_DATES,
              quarantine_column: str | None = "_corrupt_record") -> DataFrame:
    """Read CSV files with a header and a declared schema; dates parse with ``date_format``.

    Rows that do not fit the schema are kept with their raw text in
    ``quarantine_column`` (PERMISSIVE mode) instead of failing the job, so
    the caller can route them to a quarantine table.
    """
    reader = spark.read.option("header", True).option("dateFormat", date_format).option("mode", "PERMISSIVE")
    ddl = schema
    if quarantine_column:
        reader = reader.option("columnNameOfCorruptRecord", quarantine_column)
        ddl = f"{schema}, {quarantine_column} string"
    return reader.schema(ddl).csv(path)


NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
OFFLINE_TEXT = ["channel", "business_unit", "campaign", "partner", "placement"]


def read_offline_spend(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the hand-kept offline spend sheet from CSV files; returns its good rows, typed, and the bad ones.

    Files are UTF-8 with a header.  Quoted text may hold commas, doubled quotes
    and line breaks and comes back unchanged; empty text is NULL.  A row is bad
    if its date is no calendar date as month/day/year, or a filled spend or
    impressions is no number or no whole number.  Bad rows keep every field as
    written, with all ``reasons``.
    """
    fields = ["date", *OFFLINE_TEXT, "spend", "impressions"]
    text = (
        spark.read.schema(", ".join(f"{c} string" for c in fields))
        .options(header=True, enforceSchema=False, multiLine=True, escape='"', encoding="UTF-8", mode="FAILFAST")
        .csv(path)
        .select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in fields])
    )
    written = F.regexp_extract("date", r"^(\d{1,2}/\d{1,2}/\d{4})\z", 1)
    day = F.try_to_timestamp(F.nullif(written, F.lit("")), F.lit(US_DATES)).cast("date")
    spend = F.when(F.col("spend").rlike(NUMBER), F.col("spend").try_cast("double"))
    impressions = F.when(F.col("impressions").rlike(r"^[+-]?\d+\z"), F.col("impressions").try_cast("bigint"))
    reasons = F.array_compact(F.array(
        F.when(day.isNull(), "date_invalid"),
        F.when(F.col("spend").isNotNull() & spend.isNull(), "spend_invalid"),
        F.when(F.col("impressions").isNotNull() & impressions.isNull(), "impressions_invalid")))
    checked = text.withColumn("reasons", F.array_join(reasons, ","))
    good = checked.where("reasons = ''").select(
        day.alias("date"), *OFFLINE_TEXT, spend.alias("spend"), impressions.alias("impressions"))
    return good.withColumn("cpm", F.try_divide("spend", "impressions") * 1000), checked.where("reasons != ''")
