"""Table scans, a table catalog over a folder, and written outputs.

A folder holds one ``<name>.parquet`` per table.  ``read_table`` scans one
with all its columns, ``find_tables`` picks tables by name pattern, and
``register_tables`` makes a folder's tables temporary views for use in SQL.
Results go to new locations; ``publish_view`` gives one a lasting name.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
import warnings
from collections.abc import Container
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.functions.text import like_to_regex
from adledger.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` as it is stored: its own column names, types and order."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str, schema: str | None = None,
               optional: Container[str] = ()) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with all columns it holds.

    Declared columns come first, in their declared order and type; a missing
    one is an error unless it is ``optional``.  Columns that are not declared
    follow as they are.
    """
    stored = stored_table(spark, data_dir, name)
    ddl = schema or SCHEMAS.get(name)
    if not ddl:
        return stored
    fields = {f.name.lower(): f for f in stored.schema}
    declared = [f for f in T.StructType.fromDDL(ddl) if f.name.lower() in fields or f.name not in optional]
    missing = [f.name for f in declared if f.name.lower() not in fields]
    if missing:
        raise ValueError(f"table {name} lacks the columns {', '.join(missing)}")
    columns = []
    for f in declared:
        held = fields.pop(f.name.lower())
        column = F.col(f"`{held.name}`")
        columns.append((column if held.dataType == f.dataType else column.cast(f.dataType)).alias(f.name))
    return stored.select(*columns, *[F.col(f"`{f.name}`") for f in fields.values()])


def list_table_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of the ``*.parquet`` tables in a folder.

    Uses Spark's file listing (the ``binaryFile`` source with only the path
    selected, so no file content is read); works on any file system Spark
    can reach.  Only the names, never rows, come back to the driver.
    """
    root = data_dir.rstrip("/")
    # A table is either one file <name>.parquet or a folder of part files
    # named <name>.parquet; the first path level below the folder names it.
    below_root = re.escape(urlparse(root).path.rstrip("/")) + r"/([^/]+)\.parquet(?:/|$)"
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(F.regexp_extract("path", below_root, 1).alias("name"))
        .where(F.col("name") != "")
        .distinct()
    )
    return sorted(r["name"] for r in listing.collect())


def register_tables(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Register the folder's tables (or the given ones) as temporary views."""
    names = list(names) if names is not None else list_table_names(spark, data_dir)
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return names


def find_tables(existing: list[str], like: str | None = None, names: list[str] | None = None) -> list[str]:
    """Those of the ``existing`` tables whose names match a LIKE pattern or appear in a list.

    Listed names that do not exist are reported in a warning and left out;
    an error is raised when nothing matches.
    """
    found: list[str] = []
    if like is not None:
        rx = re.compile(like_to_regex(like))
        found.extend(sorted(n for n in existing if rx.match(n)))
    if names is not None:
        missing = [n for n in names if n not in existing]
        if missing:
            warnings.warn(f"tables not found and skipped: {', '.join(missing)}", stacklevel=2)
        found.extend(n for n in names if n in existing and n not in found)
    if not found:
        raise ValueError(f"no table matches like={like!r} names={names!r}")
    return found


def column_inventory(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: name, Spark DDL type, 1-based position.

    Built from the schemas alone, so no table rows are read.
    """
    rows = [
        (table, field.name, field.dataType.simpleString(), pos)
        for table, df in tables.items()
        for pos, field in enumerate(df.schema.fields, start=1)
    ]
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
            T.StructField("ordinal_position", T.IntegerType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def publish_view(df: DataFrame, name: str, description: str) -> DataFrame:
    """Save ``df`` and make it a lasting, described view of the catalog, in place of an earlier one.

    The rows go to a new location, and the view moves there once they are complete.
    """
    spark = df.sparkSession
    path = fresh_location(spark, f"views/{name}")
    written = write_table(df, path)
    text = description.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` COMMENT '{text}' AS SELECT * FROM parquet.`{path}`")
    return written


def output_root(spark: SparkSession) -> str:
    """Shared folder for written tables, logs and stream checkpoints.

    ``spark.adledger.output.dir`` wins; otherwise the cluster's
    ``spark.checkpoint.dir``.  Without either, no folder is known that all
    executors share, and that is an error.
    """
    explicit = spark.conf.get("spark.adledger.output.dir", None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/adledger"
    raise ValueError("set spark.checkpoint.dir (or spark.adledger.output.dir) to a folder that all executors share")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, never-used folder for one run's output of ``name``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{name}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return a scan of what was written.

    Reading the written copy back cuts the lineage, so later steps (and a
    lost executor) never recompute the job.  A folder that exists is an error.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
