"""Link embeddings of high cosine similarity by an epsilon grid order join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.components import connected_components, local_components, matrix_components
from adledger.operators.joins import ensure_checkpoint_dir

#: Principal directions that order the vectors and bound their blocks.
LEADING = 8


def near_embeddings(
    vectors: DataFrame, cosine: float = 0.9, block_rows: int = 4096, leaf_rows: int = 512
) -> DataFrame:
    """Count each vector's neighbours of cosine similarity ``cosine`` or more, and group them.

    Unit vectors of that similarity lie at most epsilon apart.  All vectors are
    projected on their leading principal directions, cut there into cells
    epsilon wide and sorted by cell.  Blocks of the sorted sequence whose
    bounds lie more than epsilon apart are never compared; the others are
    halved and looked at again until small enough to compare in full, in
    double precision.

    Returns ``vec_id, n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable over links, its own
    included) and ``kept`` (whether that is its own).  Vectors that are NULL,
    zero, or hold NULL or non-finite components link with nothing, and so do
    vectors of different lengths.  ``vec_id`` should be unique; other columns
    are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0
    )
    sound = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.coalesce(usable, F.lit(False))
    )
    epsilon = math.sqrt(max(2 - 2 * cosine, 0)) + 1e-6
    per_length = [r[0] for r in sound.select(F.size("vector")).distinct().collect()]  # commonly one
    links = None
    for length in sorted(per_length):
        own = sound.where(F.size("vector") == length)
        found = _links(own, length, cosine, epsilon, block_rows, leaf_rows)
        links = found if links is None else links.union(found)
    if links is None:
        return vectors.select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"),
            F.lit(True).alias("kept"),
        )
    links = links.checkpoint()
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(links.select("vec_id", "linked_to")).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id").cast("long")
    return (
        vectors.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(groups, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            (component == F.col("vec_id")).alias("kept"),
        )
    )


def principal_directions(vectors: DataFrame, length: int, leading: int) -> np.ndarray:
    """The leading principal directions of all unit vectors, ``(length, leading)``.

    Every task sums products of its own vectors; Spark adds them up, so one
    ``length * length`` matrix reaches the driver.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1, length + 1))
        for batch in batches:
            x = np.hstack([_matrix(batch.column("vector"), length), np.ones((len(batch), 1))])
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    cells = vectors.mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    total = np.zeros((length + 1) ** 2)
    for cell, value in cells:
        total[cell] = value
    total = total.reshape(length + 1, length + 1)
    n = max(total[-1, -1], 1)
    mean = total[-1, :-1] / n
    _, directions = np.linalg.eigh(total[:-1, :-1] / n - np.outer(mean, mean))
    return directions[:, ::-1][:, :leading]


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    """Rows as unit vectors in double precision."""
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
    x = x / np.abs(x).max(axis=1, keepdims=True, initial=1e-300)  # keeps squares in range
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _task(first: Column, second: Column, blocks: int, tasks: int) -> Column:
    """The task that compares two blocks, ``first <= second``.

    Pairs are numbered by distance, then by their first block, and dealt in turn.  So each task gets
    as many, and the pairs around a dense block go to different tasks.
    """
    apart = (second - first).cast("long")
    number = apart * blocks - F.shiftright(apart * (apart - 1), 1) + first
    return (number % tasks).cast("int")


def _links(vectors: DataFrame, length: int, cosine: float, epsilon: float, block_rows: int, leaf_rows: int) -> DataFrame:
    directions = principal_directions(vectors, length, min(LEADING, length))
    axes = directions.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), length)
            at = x @ directions
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").cast(pa.int64()),
                    pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), length).cast(pa.list_(pa.float64())),
                    pa.FixedSizeListArray.from_arrays(pa.array(at.ravel()), axes).cast(pa.list_(pa.float64())),
                    pa.FixedSizeListArray.from_arrays(
                        pa.array(np.floor(at / epsilon).astype(np.int32).ravel()), axes
                    ).cast(pa.list_(pa.int32())),
                ],
                names=["vec_id", "vector", "at", "cell"],
            )

    # The grid order, cut into blocks.  The hash parts vectors of one cell.
    blocks = max(1, math.ceil(vectors.count() / block_rows))
    placed = (
        vectors.mapInArrow(project, "vec_id long, vector array<double>, at array<double>, cell array<int>")
        .repartitionByRange(blocks, "cell", F.xxhash64("vec_id"))
        .withColumn("block", F.spark_partition_id())
        .checkpoint()
    )
    bounds = placed.groupBy("block").agg(
        *[f(F.get("at", F.lit(i))).alias(f"{n}{i}") for i in range(axes) for n, f in (("low", F.min), ("high", F.max))]
    )
    # Blocks that may hold vectors within epsilon: their cells on the first axis
    # are equal or adjacent, and their bounds lie near on all axes together.
    def cells_of(side: str, more: int):
        low, high = F.floor(F.col("low0") / epsilon), F.floor(F.col("high0") / epsilon)
        return bounds.withColumn("cell", F.explode(F.sequence(low - more, high + more))).alias(side)

    gaps = [
        F.greatest(F.col(f"b.low{i}") - F.col(f"a.high{i}"), F.col(f"a.low{i}") - F.col(f"b.high{i}"), F.lit(0.0))
        for i in range(axes)
    ]
    near = sum((g * g for g in gaps), F.lit(0.0)) <= epsilon**2
    pairs = (
        cells_of("a", 1)
        .join(cells_of("b", 0), (F.col("a.cell") == F.col("b.cell")) & (F.col("a.block") <= F.col("b.block")) & near)
        .select(F.col("a.block").alias("first"), F.col("b.block").alias("second"))
        .distinct()
    )
    made = placed.rdd.getNumPartitions()
    shuffle_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(made, min(made * (made + 1) // 16, shuffle_partitions))  # of eight pairs and more, but for few blocks
    ends = pairs.select(
        "first", "second", _task(F.col("first"), F.col("second"), made, tasks).alias("task"),
        F.explode(F.array_distinct(F.array("first", "second"))).alias("block"),
    )

    def compare(rows: pa.Table) -> pa.Table:
        ids, block = rows.column("vec_id").to_numpy(), rows.column("block").to_numpy()
        x = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, length)
        at = rows.column("at").combine_chunks().flatten().to_numpy().reshape(-1, axes)
        order = np.lexsort([ids, *np.floor(at / epsilon).T[::-1], block])
        ids, block, x, at = ids[order], block[order], x[order], at[order]
        half = int(np.searchsorted(block, block[0], side="right"))
        count = np.zeros(len(ids), np.int64)
        found = [np.zeros((2, 0), np.int64)]

        def join(a: int, b: int, c: int, d: int) -> None:
            """Compare the intervals ``a..b`` and ``c..d`` of the sequence, which are equal or apart."""
            if a == b or c == d:
                return
            gap = np.maximum(at[c:d].min(0) - at[a:b].max(0), at[a:b].min(0) - at[c:d].max(0))
            if (np.maximum(gap, 0) ** 2).sum() > epsilon**2:
                return
            if max(b - a, d - c) > leaf_rows:
                m, n = (a + b) // 2, (c + d) // 2
                join(a, m, c, n)
                join(m, b, n, d)
                join(a, m, n, d)
                if a != c:
                    join(m, b, c, n)
                return
            linked = x[a:b] @ x[c:d].T >= cosine
            if a == c:
                linked = np.triu(linked, 1)
            if not linked.any():
                return
            count[a:b] += linked.sum(axis=1)
            count[c:d] += linked.sum(axis=0)
            label = matrix_components(linked)
            place = np.append(np.arange(a, b), np.arange(c, d))
            moved = np.flatnonzero(label != np.arange(len(label)))
            found.append(np.stack([place[moved], place[label[moved]]]))

        if half == len(ids):
            join(0, half, 0, half)
        else:
            join(0, half, half, len(ids))
        a, b = np.concatenate(found, axis=1)
        label = local_components(len(ids), a, b)
        linked = np.flatnonzero(count)
        return pa.table({"vec_id": ids[linked], "n_links": count[linked], "linked_to": ids[label[linked]]})

    return (
        placed.drop("cell")
        .join(ends, "block")
        .repartitionById(tasks, "task")
        .groupBy("task", "first", "second")
        .applyInArrow(compare, "vec_id long, n_links long, linked_to long")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
