"""Byte-level BPE encoding and decoding, vectorised over whole batches of text."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.arrow_text import distinct_slices, ranges, release_memory, row_slices, text_bytes

# Classes of code points, as far as they matter for where a piece of text ends.
LETTER, NUMBER, OTHER, QUOTE, SPACE, BLANK, SUFFIX, SUFFIX2 = range(8)
# What the text read so far ends with.
FRESH, WORD, DIGITS, SIGNS, AFTER_QUOTE, IN_SUFFIX, AFTER_SPACE, AFTER_BLANK = range(8)
#: Longest piece merged together with others; longer ones are merged one by one with a heap.
LONG_PIECE = 256
#: Bytes of whole texts encoded at once: the arrays that this takes are some 60 times as large.
SLICE_BYTES = 1 << 18


@lru_cache(1)
def codepoint_classes() -> np.ndarray:
    """The class of every code point, by the letter, number and white-space properties tiktoken uses."""
    points = np.arange(0x110000, dtype=np.uint32)
    points = points[(points < 0xD800) | (points > 0xDFFF)]
    text = points.tobytes().decode("utf-32-le")
    classes = np.full(0x110000, OTHER, np.uint8)
    single_bytes = {bytes([i]): i for i in range(256)}
    for code, name in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")):
        having = tiktoken.Encoding(name, pat_str=name, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(having.encode_ordinary(text)).decode().encode("utf-32-le")
        classes[np.frombuffer(found, np.uint32)] = code
    classes[ord(" ")] = SPACE
    classes[ord("'")] = QUOTE
    return classes


def _next_state(state: int, kind: int) -> int:
    if kind == SPACE:
        return AFTER_SPACE
    if kind == BLANK:
        return AFTER_BLANK
    if state == IN_SUFFIX or (state == AFTER_QUOTE and kind == SUFFIX):
        return FRESH
    if state == AFTER_QUOTE and kind == SUFFIX2:
        return IN_SUFFIX
    if kind == NUMBER:
        return DIGITS
    if kind == QUOTE and state not in (SIGNS, AFTER_QUOTE, AFTER_SPACE):
        return AFTER_QUOTE
    return SIGNS if kind in (OTHER, QUOTE) else WORD


def _begins_piece(state: int, kind: int) -> bool:
    """Whether a visible character starts a piece; the second blank of a run needs a look ahead instead."""
    if kind in (SPACE, BLANK):
        return state not in (AFTER_SPACE, AFTER_BLANK)
    if state == AFTER_QUOTE:
        return kind in (LETTER, NUMBER)
    if state == IN_SUFFIX or state == AFTER_SPACE:
        return False
    continued = {WORD: (LETTER, SUFFIX, SUFFIX2), DIGITS: (NUMBER,), SIGNS: (OTHER, QUOTE)}
    return kind not in continued.get(state, ())


@lru_cache(1)
def _scan_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All transition functions that character classes generate, and how they compose.

    Returns the function of each class (plus 8: at the start of a text), the
    composition table, each function's values and where pieces begin.
    """
    singles = [tuple(_next_state(s, k) for s in range(8)) for k in range(8)]
    singles += [(f[FRESH],) * 8 for f in singles]
    functions = list(dict.fromkeys([tuple(range(8)), *singles]))
    for f in functions:  # grows until closed under composition
        functions += dict.fromkeys(h for g in singles if (h := tuple(g[s] for s in f)) not in functions)
    number = {f: i for i, f in enumerate(functions)}
    composed = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint16)
    begins = np.array([[_begins_piece(s, k) for k in range(8)] for s in range(8)])
    return np.array([number[f] for f in singles], np.uint16), composed, np.array(functions, np.uint8), begins


def _prefix_compositions(functions: np.ndarray, composed: np.ndarray, width: int = 64) -> np.ndarray:
    """Composition of each function with all before it.

    Composition is associative, so rows of ``width`` are scanned side by side,
    then their totals, then each row is joined to what precedes it.
    """
    rows = -(-len(functions) // width)
    grid = np.zeros(rows * width, np.uint16)  # function 0 changes nothing
    grid[: len(functions)] = functions
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    for i in range(1, width):
        grid[i] = composed[grid[i - 1], grid[i]]
    if rows > 1:
        before = _prefix_compositions(grid[-1], composed, width)
        grid[:, 1:] = composed[before[:-1], grid[:, 1:]]
    return grid.T.reshape(-1)[: len(functions)]


def piece_starts(points: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the pieces begin that are encoded separately.

    ``points`` are code points of texts laid end to end, ``texts`` the places
    where non-empty texts start.
    """
    kind = codepoint_classes()[points]
    following = np.append(points[1:], 0)
    single = (points == ord("s")) | (points == ord("t")) | (points == ord("m")) | (points == ord("d"))
    double = ((points == ord("r")) | (points == ord("v"))) & (following == ord("e"))
    double |= (points == ord("l")) & (following == ord("l"))
    first = np.zeros(len(points) + 1, bool)
    first[texts] = True
    first[-1] = True
    double &= ~first[1:]
    kind[single] = SUFFIX
    kind[double] = SUFFIX2

    functions, composed, values, begins = _scan_tables()
    reached = _prefix_compositions(functions[kind + 8 * first[:-1]], composed)
    state = np.empty(len(points), np.uint8)
    state[0] = FRESH
    state[1:] = values[reached[:-1], FRESH]
    blank = (kind == SPACE) | (kind == BLANK)
    # The last of several blanks goes with the word behind it.
    before_word = np.append(~blank[1:], False) & ~first[1:]
    in_run = blank & ((state == AFTER_SPACE) | (state == AFTER_BLANK))
    return np.flatnonzero(first[:-1] | np.where(in_run, before_word, begins[state, kind]))


class BytePairVocabulary:
    """Token bytes by id, and which neighbouring tokens merge into which."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = sorted(ranks, key=ranks.get)
        self.length = np.zeros(max(ranks.values()) + 1, np.int64)
        self.length[[ranks[t] for t in tokens]] = [len(t) for t in tokens]
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = rank
        self.pair = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pair.tolist()], np.int64)

    @classmethod
    def read(cls, path: str) -> BytePairVocabulary:
        """Read a ``.tiktoken`` file: base64 token and rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces end to end, and how many each piece has.

        All pieces merge at once; in every pass each one merges its lowest pair
        wherever that stands.
        """
        sizes = np.array([len(p) for p in pieces], np.int64)
        ids = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        done_ids, done_owners = [], []
        long = sizes > LONG_PIECE
        for i in np.flatnonzero(long):
            merged = self._merge_long(ids[owner == i].tolist())
            done_ids.append(np.array(merged, np.int64))
            done_owners.append(np.full(len(merged), i))
        if long.any():
            short = ~long[owner]
            ids, owner = ids[short], owner[short]
        none = np.iinfo(np.int64).max
        while len(ids):
            keys = ids[:-1] << 32 | ids[1:]
            found = np.minimum(np.searchsorted(self.pair, keys), len(self.pair) - 1)
            rank = np.append(
                np.where((self.pair[found] == keys) & (owner[:-1] == owner[1:]), self.merged[found], none), none
            )
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            counts = np.diff(np.append(starts, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), counts)
            finished = lowest == none
            merging = (rank == lowest) & ~finished
            # Of overlapping pairs, as in "aaa", every other one merges, from the left.
            overlaps = np.flatnonzero(merging[1:] & merging[:-1]) + 1
            if len(overlaps):
                place = np.arange(len(merging))
                run = np.where(merging & ~np.append(False, merging[:-1]), place, 0)
                merging &= (place - np.maximum.accumulate(run)) % 2 == 0
            ids = np.where(merging, rank, ids)
            kept = ~np.append(False, merging[:-1])
            if finished.any():
                done_ids.append(ids[finished])
                done_owners.append(owner[finished])
                kept &= ~finished
            ids, owner = ids[kept], owner[kept]
        ids, owner = np.concatenate([*done_ids, ids]), np.concatenate([*done_owners, owner])
        order = np.argsort(owner, kind="stable")
        return ids[order], np.bincount(owner, minlength=len(pieces))

    def _merge_long(self, ids: list[int]) -> list[int]:
        """One long piece: a heap of its pairs by rank and place over a linked list of tokens."""
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]

        def rank_at(i: int) -> int | None:
            if i < 0 or after[i] < 0:
                return None
            key = ids[i] << 32 | ids[after[i]]
            at = int(np.searchsorted(self.pair, key))
            return int(self.merged[at]) if at < len(self.pair) and self.pair[at] == key else None

        heap = [(r, i) for i in range(len(ids)) if (r := rank_at(i)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if ids[i] < 0 or rank_at(i) != rank:
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = rank, -1, after[gone]
            if after[gone] >= 0:
                before[after[gone]] = i
            for j in (i, before[i]):
                if (r := rank_at(j)) is not None:
                    heapq.heappush(heap, (r, j))
        return [x for x in ids if x >= 0]


class PieceCache:
    """Token ids of pieces already merged; emptied when ``limit`` pieces are held."""

    def __init__(self, limit: int = 120_000):
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.slot: dict[bytes, int] = {}
        self.start, self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(
        self, raw: np.ndarray, starts: np.ndarray, vocabulary: BytePairVocabulary
    ) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the pieces of ``raw`` end to end, and how many each piece has."""
        if len(self.slot) > self.limit:
            self.clear()
        number, pieces = distinct_slices(raw, starts)
        slots = np.fromiter(map(self.slot.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(slots < 0)
        if len(missing):
            new = [pieces[i] for i in missing.tolist()]
            ids, count = vocabulary.merge(new)
            slots[missing] = np.arange(len(self.start), len(self.start) + len(new))
            self.slot.update(zip(new, slots[missing].tolist(), strict=True))
            self.start = np.append(self.start, len(self.ids) + np.cumsum(count) - count)
            self.count = np.append(self.count, count)
            self.ids = np.append(self.ids, ids)
        slots = slots[number]
        count = self.count[slots]
        return self.ids[ranges(self.start[slots], count)], count


@lru_cache(4)
def shared_cache(vocabulary_size: int, pairs: int) -> PieceCache:
    """One cache for all tasks that a Python worker runs with a vocabulary, so that pieces stay known."""
    return PieceCache()


def encode_texts(texts: pa.Array, vocabulary: BytePairVocabulary, cache: PieceCache) -> tuple[pa.Array, pa.Array]:
    """Token ids of each text, and each token's byte offset in it."""
    raw, offsets = text_bytes(texts)
    # A text starts wherever a byte offset falls; bytes 128-191 continue a code point.
    head = (raw & 0xC0) != 0x80
    place = np.append(0, np.cumsum(head))[offsets]
    per_text = np.zeros(len(texts), np.int64)
    ids = np.zeros(0, np.int64)
    if len(raw):
        points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
        filled = np.flatnonzero(np.diff(place))
        starts = piece_starts(points, place[filled])
        ids, count = cache.encode(raw, np.flatnonzero(head)[starts], vocabulary)
        per_text[filled] = np.add.reduceat(count, np.searchsorted(starts, place[filled]))
    length = vocabulary.length[ids]
    lists = np.append(0, np.cumsum(per_text)).astype(np.int32)
    at = np.cumsum(length) - length - np.repeat(offsets[:-1], per_text)
    return tuple(
        pa.ListArray.from_arrays(pa.array(lists), pa.array(values.astype(np.int32))) for values in (ids, at)
    )


def encode(documents: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Encode every whole text: ``doc_id, ids, offsets``.

    ``offsets`` holds the byte at which each token starts in the text.  NULL
    counts as empty text, which has no tokens.  Repeated rows are encoded each;
    other columns are ignored.
    """
    kind = dict(documents.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = shared_cache(len(vocabulary.length), len(vocabulary.pair))
        for batch in batches:
            offsets = text_bytes(batch.column("text"))[1]
            for first, last in row_slices(offsets, SLICE_BYTES):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *encode_texts(part.column("text"), vocabulary, cache)],
                    names=["doc_id", "ids", "offsets"],
                )
        release_memory()

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, offsets array<int>")


def _token_bytes(ids: pa.Array, vocabulary: BytePairVocabulary) -> pa.Array:
    token = ids.flatten().to_numpy(zero_copy_only=False)
    lists = np.append(0, np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False)))
    length = vocabulary.length[token]
    text = np.append(0, np.cumsum(length))[lists]
    out = vocabulary.bytes[ranges(vocabulary.start[token], length)]
    whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(text), pa.py_buffer(out)])
    return whole.cast(pa.binary())


def decode(encoded: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Replace ``ids`` and ``offsets`` by ``decoded``, the bytes they stand for; other columns stay.

    The ids alone say what the bytes are, so ``offsets`` may be missing, and
    workers don't receive them.  The token bytes of many texts are copied at once.
    """
    kept = [c for c in encoded.columns if c not in ("ids", "offsets", "decoded")]
    kinds = dict(encoded.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.append(0, np.cumsum(batch.column("ids").value_lengths().to_numpy(zero_copy_only=False)))
            for first, last in row_slices(tokens, 200_000):
                part = batch.slice(first, last - first)
                decoded = _token_bytes(part.column("ids"), vocabulary)
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], decoded], names=[*kept, "decoded"])
        release_memory()

    return encoded.select(*[f"`{c}`" for c in kept], "ids").mapInArrow(run, ", ".join([*[f"`{c}` {kinds[c]}" for c in kept], "decoded binary"]))


def encoded_digests(documents: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode every text and return counts and checksums of both.

    ``ids_sha256`` is taken of the decimal ids joined by a space,
    ``decoded_sha256`` of the decoded bytes.  ``vocabulary_path`` defaults to
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vocabulary = BytePairVocabulary.read(path)
    encoded = encode(documents, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        "ids",
    )
    return decode(encoded, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and round-trip checksums of every document."""
    return encoded_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
