"""Delivery profiling, a reproducible train/test split and an exact click regression."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators.joins import computed_once


def profile(df: DataFrame, by: str, measures: dict[str, str]) -> DataFrame:
    """Row count and means of numeric measures per ``by`` value (NULL its own group)."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(src).alias(dst) for dst, src in measures.items()]
    )


def hash_split(df: DataFrame, test_share: float = 0.2, label: str = "split", buckets: int = 16_384) -> DataFrame:
    """Tag rows 'train' or 'test' from a hash of their values.

    Rows are counted by hash bucket, and the first buckets that together hold
    ``test_share`` of all rows are the test set.  The counts are exact, so the
    split depends on the rows alone, and identical rows always land together.
    """
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(buckets))
    counts = np.zeros(buckets, np.int64)
    for row in df.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    cut = int(np.searchsorted(np.cumsum(counts), test_share * counts.sum()))
    return df.withColumn(label, F.when(bucket < cut, "test").otherwise("train"))


@dataclass(frozen=True)
class LinearModel:
    """A constant, a weight for each level of the categories and one for each number."""

    constant: float
    levels: dict[str, dict[str, float]]
    numbers: dict[str, float]

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the prediction; a level without a weight counts as none of the known ones."""
        out = rows.withColumn(name, F.lit(self.constant) + sum(
            (F.col(c) * F.lit(w) for c, w in self.numbers.items()), F.lit(0.0)))
        for column, weights in self.levels.items():
            table = rows.sparkSession.createDataFrame(list(weights.items()), "level string, weight double")
            out = out.join(table, F.col(column).cast("string") == F.col("level"), "left").withColumn(
                name, F.col(name) + F.coalesce("weight", F.lit(0.0))).drop("level", "weight")
        return out


def least_squares(train: DataFrame, categorical: list[str], numeric: list[str], label: str) -> LinearModel:
    """Least-squares fit of ``label`` on one-hot levels and numbers, all standardized, without intercept.

    Rows are summed by combination of levels first, and the normal equations
    follow from those sums, so no row is turned into a vector.  The driver
    solves a system of the size of the feature count, with a pseudo-inverse, as
    the levels of a column always add up to one.
    """
    values = [F.col(c).cast("double") for c in [*numeric, label]]
    sums = [f"_s{i}" for i in range(len(values))]
    pairs = [(i, j) for i in range(len(values)) for j in range(i, len(values))]
    cells = computed_once(train.groupBy(*[F.col(c).cast("string").alias(c) for c in categorical]).agg(
        F.count("*").cast("double").alias("_n"),
        *[F.sum(v).alias(s) for v, s in zip(values, sums, strict=True)],
        *[F.sum(values[i] * values[j]).alias(f"_p{i}_{j}") for i, j in pairs]))
    whole = cells.agg(*[F.sum(c).alias(c) for c in cells.columns if c not in categorical]).first()

    place: dict[str, dict[str, int]] = {}
    level_rows = []
    for c in categorical:
        rows = cells.dropna(subset=[c]).groupBy(c).agg(*[F.sum(x).alias(x) for x in ["_n", *sums]]).orderBy(c).collect()
        place[c] = {r[c]: len(level_rows) + i for i, r in enumerate(rows)}
        level_rows += rows
    levels, size = len(level_rows), len(level_rows) + len(values)
    gram, total = np.zeros((size, size)), np.zeros(size)
    for i, r in enumerate(level_rows):
        gram[i, i] = total[i] = r["_n"]
        gram[i, levels:] = gram[levels:, i] = [r[s] for s in sums]
    for a, b in combinations(categorical, 2):
        for r in cells.dropna(subset=[a, b]).groupBy(a, b).agg(F.sum("_n").alias("_n")).collect():
            i, j = place[a][r[a]], place[b][r[b]]
            gram[i, j] = gram[j, i] = r["_n"]
    total[levels:] = [whole[s] for s in sums]
    for i, j in pairs:
        gram[levels + i, levels + j] = gram[levels + j, levels + i] = whole[f"_p{i}_{j}"]

    mean = total / whole["_n"]
    centred = gram - whole["_n"] * np.outer(mean, mean)
    spread = np.sqrt(np.maximum(np.diag(centred)[:-1], 0) / max(whole["_n"] - 1, 1))
    varies = spread > 1e-9 * np.abs(mean[:-1])
    scale = np.where(varies, 1 / np.where(varies, spread, 1), 0)
    normal = centred[:-1, :-1] * np.outer(scale, scale)
    weights = scale * (np.linalg.pinv(normal, rcond=1e-10, hermitian=True) @ (scale * centred[:-1, -1]))
    return LinearModel(
        -float(weights @ mean[:-1]),
        {c: {level: float(weights[i]) for level, i in at.items()} for c, at in place.items()},
        {c: float(weights[levels + i]) for i, c in enumerate(numeric)})


def fit_and_score(spark: SparkSession, train: DataFrame, test: DataFrame, categorical: list[str], numeric: list[str],
                  label: str) -> DataFrame:
    """Fit on ``train``, score on ``test``: rows (metric, value) for rmse, mae, r2 and n_test.

    r2 is 1 - residual / total sum of squares around the test mean.
    """
    scored = least_squares(train, categorical, numeric, label).predict(test, "_predicted")
    y = F.col(label).cast("double")
    error = y - F.col("_predicted")
    s = scored.agg(F.count("*").alias("n"), F.sum(error * error).alias("sse"), F.sum(F.abs(error)).alias("sae"),
                   F.var_pop(y).alias("variance")).first()
    n = s["n"]
    rows = [
        ("rmse", math.sqrt(s["sse"] / n) if n else None),
        ("mae", s["sae"] / n if n else None),
        ("r2", 1.0 - s["sse"] / (s["variance"] * n) if n and s["variance"] else None),
        ("n_test", float(n)),
    ]
    return spark.createDataFrame(rows, "metric string, value double")
