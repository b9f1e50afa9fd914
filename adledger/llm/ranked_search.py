"""Rank all documents for given queries by their words, exactly, without scoring most of them."""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.llm.arrow_text import ranges, release_memory, row_slices, text_bytes
from adledger.llm.shingle_sets import word_hashes
from adledger.operators.joins import computed_once

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_code = np.arange(256)
BETWEEN_TERMS = (_code < 0x80) & ~np.isin(_code, [ord(c) for c in "0123456789"] + [*range(65, 91), *range(97, 123)])

#: A segment of the index holds about this many postings.
SEGMENT_POSTINGS = 1_000_000
#: Intervals with so few postings are scored whole.
SCAN_POSTINGS = 2_000
#: Queries are answered in blocks of about this many bytes of text.
QUERY_BYTES = 32 << 20
NO_ID = np.iinfo(np.int64).max


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for each query: ``item_id, rank, doc_id, score``.

    ``documents`` has ``doc_id, text``, ``queries`` has ``item_id, text``.  A-Z
    count as a-z.  Scores follow BM25 in whole numbers (``term_weights``,
    ``impacts``), summed over the query's terms with repeats; only scores above 0
    count.  Equal scores follow by ``doc_id``, NULL last.  NULL and empty texts
    have no terms.  Repeated documents are ranked each, repeated queries once;
    other columns are ignored.

    1. One pass over the documents stores the queries' terms in segments of
       posting lists, ordered by document length.
    2. Each segment is searched for its best documents (``Segment.best``).
    3. The best of all segments are ranked.

    Segments grow in number, not in size, and no posting is shuffled.  Queries
    come in blocks of bounded size, each with its own pass over the documents.
    """
    asked = queries.select("item_id", "text").where("text IS NOT NULL").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_best_of_segments(documents, asked.where(block == i), k) for i in range(blocks)]
    best = found[0].withColumn("block", F.lit(0))
    for i, more in enumerate(found[1:], 1):
        best = best.union(more.withColumn("block", F.lit(i)))
    order = Window.partitionBy("item_id", "block", "query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score"
    )


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """Weight of terms that so many of the documents hold."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)


def impacts(weights: np.ndarray, count: np.ndarray, length: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What a term adds to a document's score, from its count there and the document's length in terms."""
    long = 75 + 25 * length * documents // max(terms, 1)
    return weights * (1_000_000_000 * count // (1000 * count + 12 * long))


def _best_of_segments(documents: DataFrame, block: DataFrame, k: int) -> DataFrame:
    asked = block.collect()  # at most a block
    raw, offsets = text_bytes(pa.array([q.text for q in asked], pa.string()))
    hashes, sizes = word_hashes(raw, offsets, BETWEEN_TERMS)
    vocabulary, term = np.unique(hashes, return_inverse=True)
    ends = np.cumsum(sizes)
    terms = [np.unique(term[a:b], return_counts=True) for a, b in zip(ends - sizes, ends, strict=True)]

    segments = computed_once(
        documents.select("doc_id", "text").mapInArrow(
            _segments(vocabulary),
            "ids array<long>, lengths array<long>, terms array<int>, held array<int>, documents binary, counts binary",
        )
    )
    total = segments.select(
        F.expr("aggregate(lengths, 0L, (a, n) -> a + if(n > 0, 1, 0))").alias("n"),
        F.expr("aggregate(lengths, 0L, (a, n) -> a + n)").alias("length"),
    ).agg(F.sum("n"), F.sum("length")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    lists = segments.select(F.inline(F.arrays_zip("terms", "held"))).groupBy("terms").agg(F.sum("held").alias("held"))
    for row in lists.collect():  # no more than the block's terms
        holding[row.terms] = row.held
    weights = term_weights(total[0] or 0, holding)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What k documents of earlier segments reach, later ones need to reach too.
        reached = np.ones(len(terms), np.int64)
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                segment = Segment(row, weights, total[0], total[1])
                found = []
                for query, (own, times) in enumerate(terms):
                    ids, scores = segment.best(own, times, k, int(reached[query]))
                    if len(ids) == k:
                        reached[query] = max(reached[query], scores[-1])
                    found.append((np.full(len(ids), query), ids, scores))
                query, ids, scores = (np.concatenate(column) for column in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query, pa.int64()), pa.array(ids, mask=ids == NO_ID), pa.array(scores, pa.int64())],
                    names=["query", "doc_id", "score"],
                )
        release_memory()

    names = documents.sparkSession.createDataFrame(
        [(i, q.item_id) for i, q in enumerate(asked)], f"query long, item_id {dict(block.dtypes)['item_id']}"
    )
    if not asked:
        run = _nothing
    # The names are as few as the block's queries.
    return segments.mapInArrow(run, "query long, doc_id long, score long").join(F.broadcast(names), "query").select(
        "item_id", "query", "doc_id", "score"
    )


def _nothing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from ()


def _segments(vocabulary: np.ndarray):
    """Index documents by the terms of ``vocabulary`` (sorted hashes), some at a time."""

    def segment(parts: list[tuple]) -> pa.RecordBatch:
        ids, lengths, sizes, term, count = (np.concatenate(column) for column in zip(*parts, strict=True))
        by_length = np.argsort(lengths, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[by_length] = np.arange(len(ids))
        holder = np.repeat(place, sizes)
        order = np.argsort(term * len(ids) + holder)
        terms, held = np.unique(term, return_counts=True)
        columns = {
            "ids": pa.array([ids[by_length]], pa.list_(pa.int64())),
            "lengths": pa.array([lengths[by_length]], pa.list_(pa.int64())),
            "terms": pa.array([terms], pa.list_(pa.int32())),
            "held": pa.array([held], pa.list_(pa.int32())),
            "documents": pa.array([holder[order].astype("<i4").tobytes()], pa.binary()),
            "counts": pa.array([count[order].astype("<i4").tobytes()], pa.binary()),
        }
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, postings = [], 0
        for batch in batches:
            raw, offsets = text_bytes(batch.column("text"))
            ids = batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy()
            for first, last in row_slices(offsets, 1 << 20):
                part = offsets[first : last + 1]
                hashes, lengths = word_hashes(raw[part[0] : part[-1]], part - part[0], BETWEEN_TERMS)
                term = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
                known = vocabulary[term] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
                holder = np.repeat(np.arange(last - first), lengths)[known]
                pairs, count = np.unique(holder * (len(vocabulary) + 1) + term[known], return_counts=True)
                holder, term = np.divmod(pairs, len(vocabulary) + 1)
                sizes = np.bincount(holder, minlength=last - first)
                parts.append((ids[first:last], lengths, sizes, term, count))
                postings += len(pairs) + last - first
                if postings >= SEGMENT_POSTINGS:
                    yield segment(parts)
                    parts, postings = [], 0
        if parts:
            yield segment(parts)
        release_memory()

    return run


class Segment:
    """Posting lists of some documents, laid end to end, with the range maxima of what each posting adds.

    ``largest[j][i]`` is the place of the largest of the ``2 ** j`` postings from
    ``i`` on.  Two such places give the maximum of any range of a list.
    """

    def __init__(self, row: dict, weights: np.ndarray, documents: int, all_terms: int):
        self.ids = row["ids"].values.to_numpy()
        lengths = row["lengths"].values.to_numpy()
        terms = row["terms"].values.to_numpy()
        held = row["held"].values.to_numpy()
        self.holders = np.frombuffer(row["documents"].as_buffer(), "<i4")
        counts = np.frombuffer(row["counts"].as_buffer(), "<i4").astype(np.int64)
        self.ends = np.zeros(len(weights) + 1, np.int64)
        self.ends[terms + 1] = held
        np.cumsum(self.ends, out=self.ends)
        self.adds = impacts(np.repeat(weights[terms], held), counts, lengths[self.holders], documents, all_terms)
        self.coded = np.repeat(terms.astype(np.int64) << 32, held) | self.holders  # sorted: finds (term, document)
        self.largest = [np.arange(len(self.adds), dtype=np.int32)]
        half = 1
        while 2 * half <= held.max(initial=0):
            a, b = self.largest[-1][:-half], self.largest[-1][half:]
            self.largest.append(np.where(self.adds[a] >= self.adds[b], a, b))
            half *= 2

    def _maxima(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Places of the largest postings in non-empty ranges."""
        out = np.empty(len(start), np.int64)
        level = np.frexp(end - start)[1] - 1
        for j in set(level.tolist()):
            own = level == j
            a, b = self.largest[j][start[own]], self.largest[j][end[own] - (1 << j)]
            out[own] = np.where(self.adds[a] >= self.adds[b], a, b)
        return out

    def best(self, terms: np.ndarray, times: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents that score ``least`` or more, best first.

        Intervals of documents wait in order of what their documents could score
        at most: the sum of their lists' maxima.  The first one is split at the
        document with the largest posting, which is scored; small intervals are
        scored whole.  The search ends when no interval can reach the ``k`` best.
        """
        best_ids, best_scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting: list[tuple] = []

        def keep(documents: np.ndarray, scores: np.ndarray) -> None:
            nonlocal best_ids, best_scores, least
            good = scores >= least
            if not good.any():
                return
            ids = np.append(best_ids, self.ids[documents[good]])
            scores = np.append(best_scores, scores[good])
            order = np.lexsort((ids, -scores))[:k]
            best_ids, best_scores = ids[order], scores[order]
            if len(order) == k:
                least = max(least, int(best_scores[-1]))

        def wait(terms: np.ndarray, times: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
            filled = end > start
            if not filled.all():
                terms, times, start, end = terms[filled], times[filled], start[filled], end[filled]
            if len(start):
                place = self._maxima(start, end)
                adds = times * self.adds[place]
                most = int(adds.sum())
                if most >= least:
                    # The number keeps arrays from being compared.
                    top = int(self.holders[place[adds.argmax()]])
                    heappush(waiting, (-most, next(number), top, terms, times, start, end))

        number = iter(range(1 << 62))
        wait(terms, times, self.ends[terms], self.ends[terms + 1])
        while waiting and -waiting[0][0] >= least:
            _, _, top, terms, times, start, end = heappop(waiting)
            sizes = end - start
            if sizes.sum() <= SCAN_POSTINGS:
                place = ranges(start, sizes)
                documents, of = np.unique(self.holders[place], return_inverse=True)
                # Sums stay far below 2 ** 53, so doubles hold them exactly.
                scores = np.bincount(of, np.repeat(times, sizes) * self.adds[place]).astype(np.int64)
                keep(documents, scores)
                continue
            key = terms.astype(np.int64) << 32 | top
            middle = np.searchsorted(self.coded, key)
            has = self.coded[np.minimum(middle, len(self.coded) - 1)] == key
            keep(np.array([top]), np.array([(times[has] * self.adds[middle[has]]).sum()]))
            wait(terms, times, start, middle)
            wait(terms, times, middle + has, end)
        return best_ids, best_scores


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents whose words are closest to each benchmark item."""
    tables = [spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")]
    return rank_documents(*tables)
