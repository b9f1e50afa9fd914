"""Connected components of a link table, distributed and within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.operators.joins import ensure_checkpoint_dir


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes ``0 .. size-1`` and links ``a[i]-b[i]``: the smallest node each one reaches."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if np.array_equal(after, label):
            return label
        label = after


def matrix_components(linked: np.ndarray) -> np.ndarray:
    """As ``local_components``, for a matrix of links; its nodes are the rows, then the columns.

    In a dense group nearly all links join nodes that are connected anyway.  So the first link of
    each row and column comes first, and then only links between groups which those leave apart.
    """
    rows, size = len(linked), sum(linked.shape)
    i, j = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    a = np.append(i, linked[:, j].argmax(axis=0))
    b = np.append(linked[i].argmax(axis=1), j) + rows
    label = local_components(size, a, b)
    i, j = np.nonzero(linked & (label[:rows, None] != label[rows:]))
    return local_components(size, np.append(a, i), np.append(b, j + rows)) if len(i) else label


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it reaches.

    ``links`` has two long columns, in any order and with repeats; links of a
    node to itself and links with NULL are ignored.  Returns ``node,
    component`` for every node that reaches a smaller one.

    Each pass points every node's larger neighbours, then every node and its
    smaller neighbours, at the smallest one around, until nothing moves.  The
    number of links never grows, and a node with very many links is handled by
    map-side minima and a join that Spark can split.  Every pass is
    checkpointed, so a lost executor costs one pass at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns[:2]
    stars = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).cast("long").alias("node"), F.least(a, b).cast("long").alias("component"))
        .distinct()
        .checkpoint()
    )
    before = _fingerprint(stars)
    while before[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    return stars


def _fingerprint(stars: DataFrame) -> tuple[int, int]:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def _large_star(stars: DataFrame) -> DataFrame:
    around = stars.union(stars.select("component", "node")).toDF("node", "near")
    least = around.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    return (
        around.join(least, "node")
        .where(F.col("near") > F.col("node"))
        .select(F.col("near").alias("node"), F.col("least").alias("component"))
        .distinct()
    )


def _small_star(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("node").agg(F.min("component").alias("least"))
    moved = stars.join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component"))
    return moved.where("node != component").union(least).distinct()
