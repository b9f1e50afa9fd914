"""Write documents as files of packed token ids, and read them back."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from adledger.llm.arrow_text import distinct_slices, ranges, row_slices, text_bytes
from adledger.llm.simple8b import pack, unpack
from adledger.sources.tables import fresh_location

END_ID = 2


#: ASCII letters, digits and signs.  The tokenizer parts unlike neighbours of
#: these; the apostrophe, controls and bytes of other characters may go with either.
_KIND = np.zeros(256, np.uint8)
_KIND[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = 3
_KIND[ord("0") : ord("9") + 1] = 2
_KIND[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = 1
_KIND[ord("'")] = 0
_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])


class WordEncoder:
    """A tokenizer applied to each different word once.

    The tokenizer drops white space and never joins what it parts, so the ids
    of a text are those of its words in turn.  At most about ``limit`` words are
    remembered.
    """

    def __init__(self, definition: str, limit: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # in a text, their names are text
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.slot: dict[bytes, int] = {}
        self.start, self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encode(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each text has."""
        if len(self.slot) > self.limit:
            self.clear()
        raw, starts, per_text = self._split(raw, offsets)
        number, words = distinct_slices(raw, starts)
        slots = np.fromiter(map(self.slot.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(slots < 0)
        if len(missing):
            slots[missing] = self._learn([words[i] for i in missing.tolist()])
        slots = slots[number]
        count = self.count[slots]
        ends = np.append(0, np.cumsum(count))[np.append(0, np.cumsum(per_text))]
        return self.ids[ranges(self.start[slots], count)], np.diff(ends)

    @staticmethod
    def _split(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All words end to end, where each starts, and how many each text has."""
        text = raw.tobytes()
        if b"\xcc" not in text and b"\xcd" not in text:
            # The tokenizer lower-cases anyway.  Doing so first spares repeated
            # words; with combining accents (lead bytes CC, CD) the order matters.
            raw = np.frombuffer(text.lower(), np.uint8)
        kind = _KIND[raw]
        cut = np.zeros(len(raw) + 1, bool)
        cut[1:-1] = (kind[1:] != kind[:-1]) & (kind[1:] != 0) & (kind[:-1] != 0)
        cut[offsets] = True
        visible = ~_BLANK[raw]
        starts = visible & cut[:-1]
        starts[1:] |= visible[1:] & ~visible[:-1]
        per_text = np.diff(np.append(0, np.cumsum(starts))[offsets])
        return raw[visible], np.flatnonzero(starts[visible]), per_text

    def _learn(self, words: list[bytes]) -> np.ndarray:
        """Encode new words; returns their slots.

        Words of letters are encoded many at a time, as one text: each gives
        ids up to one that ends a word.  The others may give several such ids.
        """
        texts = [w.decode() for w in words]
        letters = np.array([t.isalpha() if t.isascii() else normalize("NFC", t).lower().isalpha() for t in texts])
        ids, counts = [], np.zeros(len(words), np.int64)
        plain = np.flatnonzero(letters)
        for i in range(0, len(plain), 2000):
            part = plain[i : i + 2000]
            encoded = self.tokenizer.encode(" ".join([texts[j] for j in part.tolist()]), add_special_tokens=False)
            found = np.array(encoded.ids, np.uint32)
            ends = np.flatnonzero(self.ends_word[found]) + 1
            counts[part] = np.diff(ends, prepend=0)
            ids.append(found)
        other = np.flatnonzero(~letters)
        for i in range(0, len(other), 20_000):
            part = [texts[j] for j in other[i : i + 20_000].tolist()]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            counts[other[i : i + 20_000]] = [len(x) for x in found]
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        order = np.append(plain, other)
        slots = np.empty(len(words), np.int64)
        slots[order] = np.arange(len(self.start), len(self.start) + len(words))
        self.slot.update(zip(words, slots.tolist(), strict=True))
        self.start = np.append(self.start, len(self.ids) + np.cumsum(counts[order]) - counts[order])
        self.count = np.append(self.count, counts[order])
        self.ids = np.concatenate([self.ids, *ids])
        return slots


@lru_cache(1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that words stay known."""
    return WordEncoder(definition)


def write_token_files(documents: DataFrame, definition: str, path: str, end_id: int = END_ID) -> DataFrame:
    """Encode all texts and write their ids in ascending ``doc_id`` order; return a scan of the files.

    ``definition`` is the JSON text of a ``tokenizers`` tokenizer.  Every
    document ends with ``end_id``; a NULL or empty text is that id alone.
    Repeated rows are written each, NULL ids come first, other columns are
    ignored.

    Each file holds a range of documents.  Its records hold some megabytes of
    text each: ``doc_ids`` and ``sizes`` list the documents, ``words`` their ids
    in Simple-8b, ``block_word`` the word at which each block of ids starts,
    ``file`` and ``start`` the file's number and how many of its ids come before.
    """
    kind = dict(documents.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        file, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            raw, offsets = text_bytes(batch.column("text"))
            for first, last in row_slices(offsets, 2 << 20):
                part = offsets[first : last + 1]
                ids, sizes = encoder.encode(raw[part[0] : part[-1]], part - part[0])
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                words, block_word = pack(ids)
                sizes = sizes + 1
                columns = {
                    "file": pa.array([file], pa.int32()),
                    "start": pa.array([start], pa.int64()),
                    "doc_ids": _one_list(batch.column("doc_id").slice(first, last - first)),
                    "sizes": _one_list(pa.array(sizes.astype(np.int64))),
                    "block_word": _one_list(pa.array(block_word.astype(np.int32))),
                    "words": pa.array([words.astype("<u8").tobytes()], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(columns)
                start += len(ids)

    # The text's hash parts rows of one id that no range could hold.
    order = ["doc_id", F.xxhash64("text")]
    packed = (
        documents.select("doc_id", "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(
            run,
            f"file int, start long, doc_ids array<{kind}>, sizes array<long>, block_word array<int>, words binary",
        )
    )
    packed.write.parquet(path)
    return documents.sparkSession.read.schema(packed.schema).parquet(path)


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def read_token_files(files: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id, start, ids``; ``start`` counts the ids of all documents before it."""
    kind = dict(files.dtypes)["doc_ids"][len("array<") : -1]
    # One row for each file.
    in_order = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files_start = (
        files.select("file", F.expr("aggregate(sizes, 0L, (a, b) -> a + b)").alias("size"))
        .groupBy("file")
        .agg(F.sum("size").alias("size"))
        .select("file", F.coalesce(F.sum("size").over(in_order), F.lit(0)).alias("files_start"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                sizes = row["sizes"].values.to_numpy(zero_copy_only=False)
                ends = np.cumsum(sizes)
                words = np.frombuffer(row["words"].as_py(), "<u8")
                ids = unpack(words, row["block_word"].values.to_numpy(zero_copy_only=False), int(ends[-1]))
                begin = row["files_start"].as_py() + row["start"].as_py()
                lists = pa.array(np.append(0, ends).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        row["doc_ids"].values,
                        pa.array(begin + ends - sizes),
                        pa.ListArray.from_arrays(lists, pa.array(ids.astype(np.int64))),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    return files.join(F.broadcast(files_start), "file").mapInArrow(run, f"doc_id {kind}, start long, ids array<long>")


def id_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by their number and the CRC-32 of the ids as little-endian 32-bit integers."""
    kinds = dict(tokens.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            size = ids.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            ends = 4 * np.cumsum(size)
            raw = memoryview(ids.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes())
            sums = [zlib.crc32(raw[a:b]) for a, b in zip((ends - 4 * size).tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(size), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.mapInArrow(run, f"doc_id {kinds['doc_id']}, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files and report, from the files, where each document's ids stand.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in the folder that
    ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    files = write_token_files(documents, definition, fresh_location(spark, "token_files"))
    return id_checksums(read_token_files(files))
