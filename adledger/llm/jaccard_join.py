"""Link texts whose word shingles overlap, and group them, by an exact Jaccard join."""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.arrow_text import release_memory, text_bytes
from adledger.llm.components import connected_components, local_components
from adledger.llm.shingle_sets import MeetingKeys, flat_lists, linked_by_keys, mix, parity_bits, shingle_sets
from adledger.operators.joins import ensure_checkpoint_dir


#: How many of its shared keys each set puts first.
FIRST_KEYS = 3


class OverlapSearch:
    """Find, among sets, those that share enough elements with a given one (DivideSkip).

    Sets are numbered by size.  For each element an inverted list holds the
    sets that have it.  A set must stand on at least T of a query's lists.  Its
    L longest lists are put aside; the short rest is merged with a heap, and
    sets found there at least T - L times are looked for in the long lists by
    binary search.
    """

    #: Cost of a look-up in a long list against merging one entry, as DivideSkip tunes it.
    SKIP = 0.0085

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        flat, offsets = flat_lists(sets)
        _, element = np.unique(flat, return_inverse=True)
        self.elements = [element[a:b] for a, b in zip(offsets, offsets[1:], strict=False)]
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(element, kind="stable")
        self.entries = owner[order]
        self.starts = np.append(0, np.cumsum(np.bincount(element))) if len(element) else np.zeros(1, np.int64)
        self.coded = element[order].astype(np.int64) << 32 | self.entries  # sorted: one search finds (list, set)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Enough pairs of linked sets to connect all that are linked directly or through others."""
        group = np.arange(len(self.sizes))  # smallest known member, kept by path halving
        pairs = []

        def root(i: int) -> int:
            while group[i] != i:
                group[i] = group[group[i]]
                i = group[i]
            return int(i)

        for query in range(len(self.sizes)):
            near = self._short_list_candidates(query)
            tried = 1
            while len(near):
                # Sets already connected need no comparison.  One of each group is
                # tried first, then ever more at once.
                roots = np.array([root(i) for i in near.tolist()])
                other = roots != root(query)
                near, roots = near[other], roots[other]
                if not len(near):
                    break
                first = np.unique(roots, return_index=True)[1]
                picked = np.union1d(first, np.arange(min(tried, len(near))))
                tried *= 8
                for i in near[picked][self._linked(query, near[picked])].tolist():
                    pairs.append((query, i))
                    a, b = sorted((root(query), root(i)))
                    group[b] = a
                near = np.delete(near, picked)
        found = np.array(pairs, np.int64).reshape(-1, 2)
        return found[:, 0], found[:, 1]

    def _short_list_candidates(self, query: int) -> np.ndarray:
        size = int(self.sizes[query])
        need = -(-size * self.percent // 100)
        smallest = int(np.searchsorted(self.sizes, need))
        if not size or smallest >= query:
            return np.zeros(0, np.int64)
        lists = self.elements[query]
        lengths = self.starts[lists + 1] - self.starts[lists]
        by_length = np.argsort(lengths, kind="stable")
        longest = int(lengths[by_length[-1]])
        aside = min(need - 1, int(need / (self.SKIP * math.log2(longest) + 1))) if longest > 1 else need - 1
        short = lists[by_length[: size - aside]]
        short = short[self.starts[short + 1] - self.starts[short] > 1]
        merged = []
        for a, b in zip(self.starts[short].tolist(), self.starts[short + 1].tolist(), strict=True):
            entries = self.entries[a:b].tolist()
            merged.append(entries[bisect_left(entries, smallest) : bisect_left(entries, query)])
        counts = Counter(heapq.merge(*merged))
        return np.array([i for i, n in counts.items() if n >= need - aside], np.int64)

    def _linked(self, query: int, near: np.ndarray) -> np.ndarray:
        """Which of ``near`` reach the overlap they need, looked up list by list."""
        lists = self.elements[query].astype(np.int64)[:, None] << 32
        overlap = np.empty(len(near), np.int64)
        step = max(1, 200_000 // len(lists))  # bounds the table of look-ups
        for i in range(0, len(near), step):
            keys = lists | near[i : i + step]
            found = np.minimum(np.searchsorted(self.coded, keys), len(self.coded) - 1)
            overlap[i : i + step] = (self.coded[found] == keys).sum(axis=0)
        return 100 * overlap >= self.percent * (self.sizes[query] + self.sizes[near] - overlap)


def near_duplicate_groups(
    documents: DataFrame, width: int = 3, percent: int = 90, search_elements: int = 2_000_000
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` % or more.

    A set holds the distinct runs of ``width`` words, with A-Z read as a-z; a
    text of fewer words has one, all its words.  The join is exact up to
    collisions of 64-bit hashes.

    Returns ``doc_id, n_shingles, component_id``: the size of the set and the
    smallest ``doc_id`` reachable over links, the document's own included.
    NULL texts and texts without words have no shingles and link with nothing.
    Rows that repeat a ``doc_id`` are reported each and count as one document.
    Other columns are ignored.

    1. Every set gives keys such that similar sets share one (``MeetingKeys``).
       Keys travel packed, and sets that share one are linked if their parity
       bits allow the similarity (``parity_bits``).  Linked sets form
       families.  Equal sets count once and are represented by one document.
    2. Families are packed into searches of about ``search_elements`` shingles
       (``OverlapSearch``).  A larger family is cut into chunks, and all pairs of
       chunks are searched.
    3. The links found give the groups.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    described = texts.mapInArrow(
        _described(width), "doc_id long, n_shingles long, set_key long, parity binary"
    ).checkpoint()

    # Equal sets: the smallest id stands for all.
    same = (
        described.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n_shingles"), F.max("parity").alias("parity"))
    )

    elements = described.agg(F.sum("n_shingles")).first()[0] or 0
    slices = max(1, math.ceil(elements / (2 * search_elements)))
    shared = (
        texts.mapInArrow(_packed_keys(width, percent, slices), "slice int, sets array<long>, counts array<int>, keys array<int>")
        .groupBy("slice")
        .applyInArrow(_shared_keys, "slice int, key int, set_key long")
        .checkpoint()
    )
    # Similar sets share many keys.  Most meet in the few that each set puts first, so
    # only keys whose sets are not connected by then are looked at again.
    order = [F.struct(F.xxhash64("slice", "key", F.lit(i)).alias("draw"), "slice", "key") for i in range(FIRST_KEYS)]
    first_keys = (
        shared.groupBy("set_key")
        .agg(F.array_distinct(F.array(*[F.min(o) for o in order])).alias("first"))
        .select("set_key", F.inline("first"))
        .select("slice", "key", "set_key", F.col("set_key").alias("label"))
    )
    labels = connected_components(_near(first_keys, same, percent))
    apart = (
        shared.join(labels, F.col("set_key") == F.col("node"), "left")
        .select("slice", "key", "set_key", F.coalesce("component", "set_key").alias("label"))
        .groupBy("slice")
        .applyInArrow(_keys_apart, "slice int, key int, set_key long, label long")
        .checkpoint()
    )
    families = connected_components(labels.union(_near(apart, same, percent)))
    families = families.union(families.select("component", "component")).distinct()

    members = same.join(families.withColumnRenamed("node", "set_key"), "set_key").select(
        F.col("first_id").alias("doc_id"), "n_shingles", "component"
    ).distinct()
    weights = members.groupBy("component").agg(F.sum("n_shingles").alias("weight"), F.count("*").alias("n")).where("n > 1")
    total = weights.agg(F.sum("weight")).first()[0] or 0
    searches = max(1, math.ceil(total / search_elements))
    chunks = F.ceil(2 * F.col("weight") / search_elements)
    small = F.col("weight") <= search_elements
    chunk = F.pmod(F.xxhash64("doc_id"), F.col("chunks"))
    placed = (
        members.join(weights, "component")
        .withColumn("chunks", F.when(small, 1).otherwise(chunks))
        .withColumn("chunk", chunk)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .where("chunks = 1 OR chunk != other")
        .select(
            "doc_id",
            F.when(small, F.pmod(F.xxhash64("component"), F.lit(searches))).otherwise(-1 - F.col("component")).alias("search"),
            F.least("chunk", "other").alias("low"),
            F.greatest("chunk", "other").alias("high"),
        )
    )
    links = (
        documents.select("doc_id", "text")
        .join(placed, "doc_id")
        .mapInArrow(_sets(width), "search long, low long, high long, doc_id long, elements array<long>")
        .groupBy("search", "low", "high")
        .applyInArrow(_search(percent), "a long, b long")
    )
    groups = connected_components(links)
    return (
        described.select("doc_id", "n_shingles", "set_key")
        .join(same.select("set_key", "first_id"), "set_key", "left")
        .withColumn("first_id", F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id")))
        .join(groups, F.col("first_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    )


def _described(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, set_keys, parity = [], [], []
            for elements in shingle_sets(*text_bytes(batch.column("text")), width):
                sizes.append(len(elements))
                set_keys.append(mix(elements).sum(dtype=np.uint64))
                parity.append(parity_bits(elements).tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(set_keys, np.uint64).view(np.int64)),
                    pa.array(parity, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_key", "parity"],
            )
        release_memory()

    return run


def _packed_keys(width: int, percent: int, slices: int):
    """Keys of each batch's distinct sets, one row for each slice of the keys.

    A slice lists its sets, how many keys each has there, and 32 bits of the keys.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meeting = MeetingKeys(percent)
        for batch in batches:
            keys = {}
            for elements in shingle_sets(*text_bytes(batch.column("text")), width):
                name = int(mix(elements).sum(dtype=np.uint64))
                if len(elements) and name not in keys:
                    keys[name] = meeting(elements)
            flat, offsets = flat_lists(list(keys.values()))
            names = np.array(list(keys), np.uint64).view(np.int64)
            owner = np.repeat(np.arange(len(names)), np.diff(offsets))
            part = ((flat >> np.uint64(32)) % np.uint64(slices)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(slices + 1))
            rows = {"slice": [], "sets": [], "counts": [], "keys": []}
            for i in np.flatnonzero(np.diff(ends)).tolist():
                own = order[ends[i] : ends[i + 1]]
                held, counts = np.unique(owner[own], return_counts=True)
                rows["slice"].append(i)
                rows["sets"].append(names[held])
                rows["counts"].append(counts.astype(np.int32))
                rows["keys"].append(flat[own].astype(np.uint32).view(np.int32))
            types = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(rows.values(), types, strict=True)], names=list(rows)
            )
        release_memory()

    return run


def _shared_keys(rows: pa.Table) -> pa.Table:
    """The keys of a slice that several sets have, with those sets."""
    sets, counts, keys = (rows.column(n).combine_chunks().flatten().to_numpy() for n in ("sets", "counts", "keys"))
    owner = np.repeat(sets, counts)
    order = np.argsort(keys, kind="stable")
    keys, owner = keys[order], owner[order]
    again = keys[1:] == keys[:-1]
    several = np.flatnonzero(np.append(again, False) | np.append(False, again))
    keys, owner = keys[several], owner[several]
    order = np.lexsort((owner, keys))
    keys, owner = keys[order], owner[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))[: len(keys)]
    keys, owner = keys[new], owner[new]
    again = keys[1:] == keys[:-1]
    several = (np.append(again, False) | np.append(False, again))[: len(keys)]
    slice_ = np.full(several.sum(), rows.column("slice")[0].as_py(), np.int32)
    release_memory()
    return pa.table({"slice": slice_, "key": keys[several], "set_key": owner[several]})


def _keys_apart(rows: pa.Table) -> pa.Table:
    """The keys of a slice whose sets have several labels, with all their sets."""
    order = np.lexsort((rows.column("label").to_numpy(), rows.column("key").to_numpy()))
    keys, labels = (rows.column(n).to_numpy()[order] for n in ("key", "label"))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    counts = np.diff(np.append(starts, len(keys)))
    return rows.take(pa.array(order[np.repeat(labels[starts] != labels[starts + counts - 1], counts)]))


def _near(shared: DataFrame, same: DataFrame, percent: int) -> DataFrame:
    """Links between sets that share a key, may reach the similarity and have different labels."""
    sketches = shared.select("slice", "set_key").distinct().join(same.drop("first_id"), "set_key")
    return (
        shared.groupBy("slice")
        .cogroup(sketches.toDF("set", "part", "size", "bits").groupBy("part"))
        .applyInArrow(_near_sets(percent), "a long, b long")
    )


def _near_sets(percent: int):
    def run(shared: pa.Table, sketches: pa.Table) -> pa.Table:
        names = sketches.column("set").to_numpy()
        order = np.argsort(names)
        names = names[order]
        sizes = sketches.column("size").to_numpy()[order]
        parity = [np.frombuffer(x, np.uint64) for x in sketches.column("bits").take(pa.array(order)).to_pylist()]
        place = np.searchsorted(names, shared.column("set_key").to_numpy())
        a, b = linked_by_keys(shared.column("key").to_numpy(), place, sizes, parity, percent)
        # One link for each label is enough to connect what these connect.
        label = np.empty(len(names), np.int64)
        label[place] = shared.column("label").to_numpy()
        known, label = np.unique(label, return_inverse=True)
        reached = local_components(len(known), label[a], label[b])
        moved = np.flatnonzero(reached != np.arange(len(known)))
        return pa.table({"a": known[moved], "b": known[reached[moved]]})

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, offsets = flat_lists(list(shingle_sets(*text_bytes(batch.column("text")), width)))
            elements = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))
            names = ["search", "low", "high", "doc_id"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n).cast(pa.int64()) for n in names], elements], names=[*names, "elements"]
            )
        release_memory()

    return run


def _search(percent: int):
    def run(rows: pa.Table) -> pa.Table:
        ids = rows.column("doc_id").to_numpy()
        elements = rows.column("elements").combine_chunks()
        sizes = elements.value_lengths().to_numpy(zero_copy_only=False)
        flat = elements.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        starts = np.cumsum(sizes) - sizes
        order = np.lexsort((ids, sizes))
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])]
        a, b = OverlapSearch([flat[starts[i] : starts[i] + sizes[i]] for i in order], percent).links()
        ids = ids[order]
        label = local_components(len(ids), a, b)
        moved = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"a": ids[moved], "b": ids[label[moved]]})

    return run


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
