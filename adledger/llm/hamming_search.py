"""Exact nearest binary codes by incremental multi-index hashing."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from adledger.llm.arrow_text import ranges

WORD_BITS = 64


def sign_codes(vectors: DataFrame) -> DataFrame:
    """A binary code for each vector: bit ``i`` says whether component ``i`` is positive.

    ``vec_id, code``, where ``code`` holds the bits in 64-bit words, as many as the
    longest vector needs.  Missing and NULL components count as not positive; a
    NULL vector has no code.
    """
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    starts = F.array(*[F.lit(first) for first in range(1, max(longest, 1) + 1, WORD_BITS)])
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def word(start: Column) -> Column:
        bits = F.transform(F.slice("embedding", start, WORD_BITS),
                           lambda x, i: F.when(x > 0, F.call_function("shiftleft", one, i)).otherwise(zero))
        return F.aggregate(bits, zero, lambda a, b: a.bitwiseOR(b))

    return vectors.where(F.col("embedding").isNotNull()).select("vec_id", F.transform(starts, word).alias("code"))


def block_top_k(codes: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple:
    """Nearest ``k`` of ``codes`` for each query: query number, place in ``codes``, distance.

    Codes and queries have a row each, with a column for each 64-bit word.  Codes are filed by each of several segments.  Two codes at distance
    ``segments * (r + 1) - 1`` or less agree in some segment up to ``r`` bits.  So the
    search looks up segments at distance 0, 1, 2 and so on, compares the codes
    it finds, and ends for a query once its ``k``-th distance is covered.
    """
    width = 16 if len(codes) > 20_000 else 8  # a segment value should hold few codes
    bits = codes.shape[1] * WORD_BITS
    segments = [(word, np.uint64(shift)) for word in range(codes.shape[1]) for shift in range(0, WORD_BITS, width)]
    top = np.uint64((1 << width) - 1)
    filed = []
    for word, shift in segments:
        value = (codes[:, word] >> shift & top).astype(np.int64)
        order = np.argsort(value, kind="stable")
        filed.append((order, np.searchsorted(value[order], np.arange((1 << width) + 1))))
    found = []
    for first in range(0, len(queries), 32):
        open_ = np.arange(first, min(first + 32, len(queries)))
        distance = np.full((len(open_), len(codes)), bits + 1, np.int32)
        row_of = {q: i for i, q in enumerate(open_.tolist())}
        for radius in range(width + 1):
            flips = np.array([sum(1 << b for b in c) for c in combinations(range(width), radius)], np.int64)
            rows = np.array([row_of[q] for q in open_.tolist()])
            for (word, shift), (order, starts) in zip(segments, filed, strict=True):
                value = (queries[open_, word] >> shift & top).astype(np.int64)[:, None] ^ flips
                size = starts[value + 1] - starts[value]
                near = order[ranges(starts[value].ravel(), size.ravel())]
                row = np.repeat(rows, size.sum(axis=1))
                distance[row, near] = np.bitwise_count(codes[near] ^ queries[first + row]).sum(axis=1)
            covered = len(segments) * (radius + 1) - 1
            # The query itself may be among the codes, so one more is needed.
            enough = (distance[rows] <= covered).sum(axis=1) >= min(k + 1, len(codes))
            open_ = open_[~enough]
            if not len(open_):
                break
        for i, row in enumerate(distance):
            q = first + i
            row = np.where(ids == query_ids[q], bits + 1, row)
            limit = np.partition(row, min(k, len(row)) - 1)[min(k, len(row)) - 1]
            near = np.flatnonzero(row <= min(limit, bits))
            near = near[np.lexsort((ids[near], row[near]))][:k]
            found.append((np.full(len(near), q), near, row[near]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def nearest_codes(
    codes: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 65_536, query_rows: int = 4_096
) -> DataFrame:
    """The ``k`` codes nearest to each query by Hamming distance, exactly.

    Both tables have ``vec_id, code``: an array of 64-bit words, equally many in all
    rows, or a single one as a long.  A query does not find rows of its
    own id, and ties go to the smaller id.  Returns ``query_id, rank, vec_id,
    distance``.  Rows with a NULL are left out; with fewer than ``k`` other
    codes, all are returned.  Repeated rows count once, and of several codes
    under one id the smallest does.

    Codes and queries are cut into blocks of bounded size that meet once each;
    every meeting is searched by itself, and the best of all are kept.
    """
    def distinct_codes(rows: DataFrame) -> DataFrame:
        words = F.array("code") if rows.schema["code"].dataType == T.LongType() else F.col("code")
        return rows.dropna(subset=["vec_id", "code"]).groupBy("vec_id").agg(F.min(words).alias("code"))

    codes, queries = distinct_codes(codes), distinct_codes(queries)
    blocks = max(1, math.ceil(codes.count() / block_rows))
    parts = max(1, math.ceil(queries.count() / query_rows))
    draw = F.xxhash64("vec_id")

    def place(rows: DataFrame, own: int, other: int, is_query: bool) -> DataFrame:
        spread = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        names = ("part", "block") if is_query else ("block", "part")
        return rows.select(
            F.pmod(draw, F.lit(own)).cast("int").alias(names[0]), spread.alias(names[1]), F.lit(is_query).alias("is_query"),
            "vec_id", "code",
        ).select("block", "part", "is_query", "vec_id", "code")

    def search(rows: pa.Table) -> pa.Table:
        asks = rows.column("is_query").to_numpy().astype(bool)
        ids = rows.column("vec_id").to_numpy()
        names = ["query_id", "vec_id", "distance"]
        if not asks.any() or asks.all():
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        words = rows.column("code").combine_chunks().flatten().to_numpy()
        code = words.view(np.uint64).reshape(len(ids), -1)
        query, near, distance = block_top_k(code[~asks], ids[~asks], code[asks], ids[asks], k)
        return pa.table([ids[asks][query], ids[~asks][near], distance.astype(np.int64)], names=names)

    best = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (
        place(codes, blocks, parts, False)
        .union(place(queries, parts, blocks, True))
        .groupBy("block", "part")
        .applyInArrow(search, "query_id long, vec_id long, distance long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "distance")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest sign codes of every hundredth embedding, searched among all."""
    codes = sign_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return nearest_codes(codes, codes.where("vec_id % 100 = 0"))
