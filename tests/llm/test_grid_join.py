from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from adledger.llm.grid_join import _task, near_embeddings


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 8))
    x = np.concatenate([centres[rng.integers(0, 60, 400)] + rng.normal(0, 0.25, (400, 8)), centres[:1].repeat(30, 0)])
    x *= rng.uniform(0.01, 100, (len(x), 1))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [], [1.0, 0.0], [2.0, 0.1]]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")

    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(len(x))
    for _ in range(len(x)):
        label = np.minimum(label, np.where(linked, label, len(x)).min(axis=1))
    found = {r.vec_id: r for r in near_embeddings(vectors, block_rows=64, leaf_rows=9).collect()}
    assert len(found) == len(rows)
    for i in range(len(x)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (linked[i].sum(), label[i], label[i] == i)
    for i in range(6):
        assert (found[1000 + i].n_links, found[1000 + i].component_id, found[1000 + i].kept) == (0, 1000 + i, True)
    assert found[1007].component_id == 1006


def test_no_vectors(spark):
    assert near_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


def test_every_task_compares_as_many_blocks(spark):
    for blocks, tasks in ((1, 1), (13, 13), (13, 5), (40, 51)):
        pairs = [(i, j) for i in range(blocks) for j in range(i, blocks)]
        dealt = spark.createDataFrame(pairs, "a int, b int").select(_task(F.col("a"), F.col("b"), blocks, tasks)).collect()
        per_task = Counter(r[0] for r in dealt)
        assert set(per_task) == set(range(tasks))
        assert max(per_task.values()) - min(per_task.values()) <= 1


def test_repeated_rows_count_each(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (4, None), (4, None)]
    found = near_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block_rows=2).collect()
    assert sorted(map(tuple, found)) == [
        (1, 4, 1, True), (1, 4, 1, True), (2, 2, 1, False), (3, 0, 3, True), (4, 0, 4, True), (4, 0, 4, True)
    ]
