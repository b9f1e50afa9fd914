"""Join helpers with explicit, checked broadcast decisions, and saved intermediates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.sources.tables import output_root

#: Largest lookup table that is shipped to every executor.
BROADCAST_BYTE_LIMIT = 128 * 2**20
_FIXED_WIDTH = (T.NumericType, T.DateType, T.TimestampType, T.BooleanType)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the cluster's checkpoint folder; only when none is set, one under the output folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{output_root(spark)}/checkpoints")


def computed_once(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and return a scan of it.

    For an intermediate table that several later steps read: they share one
    computation, and a lost executor re-reads the saved partitions instead
    of recomputing the lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_bytes(df: DataFrame) -> int:
    """Size of all rows: 8 bytes for the row and for each column, plus the length of texts."""
    size = F.lit(8 * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH):
            size += F.coalesce(F.octet_length(F.col(f"`{field.name}`").cast("string")), F.lit(0))
    return df.agg(F.sum(size)).first()[0] or 0


def broadcast_if_small(dim: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT, materialize: bool = False) -> DataFrame:
    """Mark ``dim`` for broadcast only when its measured size is at most ``max_bytes``.

    A table derived from large inputs (an aggregate over delivery, the staged
    sheet table) is passed with ``materialize``: it is computed once into the
    checkpoint folder, so measuring it reads the small result and the join
    does not compute it a second time.  Beyond the bound the table is
    returned unmarked and the planner shuffles both sides, with AQE splitting
    skewed partitions.
    """
    dim, small = check_size(dim, max_bytes, materialize)
    return F.broadcast(dim) if small else dim


def check_size(dim: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT, materialize: bool = False
               ) -> tuple[DataFrame, bool]:
    """``(dim, whether it takes at most max_bytes)``; see ``broadcast_if_small``."""
    if materialize:
        dim = computed_once(dim)
    return dim, table_bytes(dim) <= max_bytes
