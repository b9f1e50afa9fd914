"""Mix documents of several sources to target weights by weighted fair queueing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from adledger.operators.joins import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
SEED = 31


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """How many words each source should give: ``source, source_size, target``.

    ``sizes`` has ``source, size``.  Sources in code-point order, NULL last,
    weigh 1, 2, 3, 1, 2, 3 and so on, and share as many words as all have.  No
    target exceeds ``most`` times its source's size; what that frees is shared
    out again by weight.

    Filling by weight raises a common level until all words are shared; a
    source whose limit lies below the level stays at its limit.  Sources sorted
    by the level at which they stop give the final level from running sums.
    """
    # These windows see one row for each source.
    named = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy("stops_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    stopping = (
        sources.withColumn("weight", (F.row_number().over(named) - 1) % 3 + 1)
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("stops_at", F.col("limit") / F.col("weight"))
    )
    total = F.sum("source_size").over(everything)
    stopped = F.sum("limit").over(filled) - F.col("limit")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(filled) + F.col("weight")
    # The level if exactly the sources before this one have stopped; the right one is the first that holds.
    level = (total - stopped) / open_weight
    return (
        stopping.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("stops_at"), F.col("level"))).over(everything))
        .select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))
    )


def running_total(rows: DataFrame, part: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the total of ``value`` over all earlier rows and this one.

    Rows are ordered by the columns ``part``, the last of which cuts the order
    into ranges of bounded size (the others start a new total), then by
    ``order``.  Each range is summed by itself, and range totals are summed
    over a table with one row for each.
    """
    *group, _ = part
    totals = rows.groupBy(*part).agg(F.sum(value).alias("range_total"))
    earlier = Window.partitionBy(*group).orderBy(part[-1]).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*part, F.coalesce(F.sum("range_total").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    matched = [F.col(f"r.{c}").eqNullSafe(F.col(f"b.{c}")) for c in part]
    return (
        rows.withColumn(name, F.sum(value).over(within))
        .alias("r")
        .join(before.alias("b"), matched)
        .select("r.*", "before")
        .withColumn(name, F.col(name) + F.col("before"))
        .drop("before")
    )


def mix_documents(documents: DataFrame, most: int = 3, seed: int = SEED, range_rows: int = 100_000) -> DataFrame:
    """Decide how often the mix takes each document.

    Documents of a source queue in a shuffled order, up to ``most`` times over.
    Each has a virtual finish time: the source's words so far divided by its
    target.  All queues are merged by that time and cut where the total budget,
    the sum of all targets, is reached, so every source has then given its
    share.

    Returns ``doc_id, size`` (words), ``source_size, target`` (of the document's
    source), ``times`` and ``taken`` (words taken, ``times * size``).  A NULL or
    empty text has size 0 and is taken as often as its source comes round.  NULL
    is a source of its own.  Repeated rows queue each; other columns are
    ignored.  The same rows and ``seed`` give the same mix.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    draw = F.xxhash64(F.lit(seed), "doc_id")
    sized = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source", words.alias("size"), draw.alias("draw")
    ).checkpoint()
    ranges = max(1, math.ceil(sized.count() / range_rows))
    targets = source_targets(sized.select("source", "size"), most)
    targets = targets.withColumn("budget", F.sum("target").over(Window.partitionBy()))

    # The draw is uniform, so equal slices of its scale hold about equally many rows.
    place_of_draw = F.col("draw") / 2.0**64 + 0.5
    slice_of_draw = F.floor(place_of_draw * ranges)
    queued = running_total(
        sized.withColumn("slice", slice_of_draw), ["source", "slice"], ["draw", "doc_id", "row"], "size", "queued"
    )
    rounds = (
        queued.alias("q")
        .join(targets.alias("t"), F.col("q.source").eqNullSafe(F.col("t.source")))
        .select(
            "q.*", "source_size", "target", "budget", F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("round")
        )
        .withColumn("ends", F.col("round") * F.col("source_size") + F.col("queued"))
        # Documents of a source without any word use nothing up, so they spread over the whole time.
        .withColumn(
            "finish",
            F.when(F.col("target") > 0, F.col("ends") / F.col("target")).otherwise((F.col("round") + place_of_draw) / most),
        )
    )
    # Queues that start their next document after time 1 have all given their
    # target, so the budget is spent before; those rows go last, in any order.
    late = F.col("ends") - F.col("size") > F.col("target")
    merged = running_total(
        rounds.withColumn(
            "slice",
            F.when(late, 2 * ranges * most + slice_of_draw).otherwise(
                F.floor(F.least("finish", F.lit(1.0)) * ranges * most)
            ),
        ),
        ["slice"],
        ["finish", "source", "draw", "doc_id", "row", "round"],
        "size",
        "served",
    )
    taken = F.sum(F.when(F.col("served") <= F.col("budget") + 0.5, 1).otherwise(0))
    return (
        merged.groupBy("row", "doc_id", "size", "source_size", "target")
        .agg(taken.cast("int").alias("times"))
        .select("doc_id", "size", "source_size", "target", "times", (F.col("times") * F.col("size")).alias("taken"))
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a training mix takes."""
    return mix_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("times")
