"""Identify the language of whole texts with a small byte-level convolutional network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.arrow_text import release_memory, row_slices, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Filters of several widths over bytes, each filter's maximum over the window, then softmax."""

    languages: list[str]
    filters: list[np.ndarray]  # for each width: (width, 256, filters)
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def pair_tables(self) -> list[tuple[int, np.ndarray]]:
        """Each width's filters as ``(position, table)`` over pairs of neighbouring bytes.

        A filter's response is a sum over its bytes, so two positions at a time
        can be read from one table.
        """
        tables = []
        for taps in self.filters:
            parts = []
            for k in range(0, len(taps), 2):
                second = taps[k + 1] if k + 1 < len(taps) else np.zeros_like(taps[k])
                parts.append((k, (taps[k][:, None] + second[None]).reshape(65536, -1)))
            tables.append(parts)
        return tables

    def probabilities(self, windows: np.ndarray, tables: list, step: int = 128) -> np.ndarray:
        """Language probabilities of each window (rows of ``WINDOW`` bytes)."""
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for i in range(0, len(windows), step):
            part = windows[i : i + step].astype(np.uint16)
            pairs = part << 8
            pairs[:, :-1] |= part[:, 1:]
            peaks = []
            for width, parts in zip(WIDTHS, tables, strict=True):
                span = WINDOW - width + 1
                response = np.take(parts[0][1], pairs[:, :span], axis=0)
                for k, table in parts[1:]:
                    response += np.take(table, pairs[:, k : k + span], axis=0)
                peaks.append(response.max(axis=1))
            out[i : i + step] = self._softmax(np.maximum(np.concatenate(peaks, axis=1) + self.bias, 0))
        return out

    def _softmax(self, peaks: np.ndarray) -> np.ndarray:
        z = peaks @ self.weights + self.offset
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def train_network(
    texts: list[str], labels: list[str], filters: int = 16, epochs: int = 14, seed: int = 7, rate: float = 0.01
) -> ByteNetwork:
    """Fit a network on labelled pieces of text (Adam on the cross-entropy, in numpy).

    Half of each batch is cut to random lengths, so that short texts are
    recognised too.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    x = np.zeros((len(texts), WINDOW), np.uint8)
    for row, t in zip(x, texts, strict=True):
        raw = np.frombuffer(t.lower().encode()[:WINDOW], np.uint8)
        row[: len(raw)] = raw
    filled = np.maximum((x != 0).sum(axis=1), 1)

    net = ByteNetwork(
        languages,
        [rng.normal(0, 0.1, (w, 256, filters)).astype(np.float32) for w in WIDTHS],
        np.zeros(filters * len(WIDTHS), np.float32),
        rng.normal(0, 0.1, (filters * len(WIDTHS), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    values = [*net.filters, net.bias, net.weights, net.offset]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    each = np.arange(filters)
    for epoch in range(epochs):
        order = rng.permutation(len(x))
        for start in range(0, len(x), 64):
            rows = order[start : start + 64]
            batch = x[rows]
            cut = np.where(rng.random(len(rows)) < 0.5, rng.integers(6, WINDOW + 1, len(rows)), WINDOW)
            batch = np.where(np.arange(WINDOW) < np.minimum(cut, filled[rows])[:, None], batch, 0)
            places, peaks = [], []
            for taps in net.filters:
                span = WINDOW - len(taps) + 1
                response = sum(taps[k][batch[:, k : k + span]] for k in range(len(taps)))
                places.append(response.argmax(axis=1))
                peaks.append(response.max(axis=1))
            hidden = np.maximum(np.concatenate(peaks, axis=1) + net.bias, 0)
            error = net._softmax(hidden)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = (error @ net.weights.T) * (hidden > 0)
            slopes = [np.zeros_like(t) for t in net.filters]
            for i, (place, slope) in enumerate(zip(places, slopes, strict=True)):
                for k in range(len(slope)):
                    seen = np.take_along_axis(batch, place + k, axis=1)
                    np.add.at(slope[k], (seen, each), back[:, i * filters : (i + 1) * filters])
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            now = rate * 0.5 * (1 + np.cos(np.pi * epoch / epochs))
            for v, g, m, s in zip(values, slopes, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= now * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def labelled_sample(
    documents: DataFrame, each: int = 1500, most_pieces: int = 300_000, seed: int = 11
) -> tuple[list[str], list[str]]:
    """Random pieces of labelled texts: about ``each`` documents of every language.

    Every label is learned.  With so many labels that this would make more than
    ``most_pieces`` pieces, each has fewer.  About twice that reaches the driver at most.
    """
    labelled = documents.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = labelled.groupBy("lang").count().orderBy("lang").collect()
    if not counts:
        return [], []
    each = max(1, min(each, most_pieces // len(counts)))
    share = F.create_map(*[F.lit(v) for r in counts for v in (r["lang"], min(1.0, each / r["count"]))])
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) / 1_000_000
    start = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.greatest(F.length("text") - WINDOW, F.lit(1)))
    sample = (
        labelled.where(draw < share[F.col("lang")])
        .select("doc_id", "lang", F.substr("text", (start + 1).cast("int"), F.lit(WINDOW)).alias("piece"))
        .orderBy("doc_id", "piece")
        .limit(2 * each * len(counts))
        .collect()
    )
    return [r["piece"] for r in sample], [r["lang"] for r in sample]


def windows_of(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut rows into windows of ``WINDOW`` bytes that cover them whole; returns windows and row numbers.

    The last window of a long row is moved back to end with it; a short row is
    filled up with zeros.
    """
    length = np.diff(offsets)
    count = np.maximum(-(-length // WINDOW), 1)
    row = np.repeat(np.arange(len(length)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    start = np.minimum(nth * WINDOW, np.maximum(length[row] - WINDOW, 0))
    place = (offsets[row] + start)[:, None] + np.arange(WINDOW)
    windows = raw[np.minimum(place, max(len(raw) - 1, 0))] if len(raw) else np.zeros(place.shape, np.uint8)
    short = length[row] < WINDOW
    windows[short] = np.where(np.arange(WINDOW) < length[row][short][:, None], windows[short], 0)
    return windows, row


def identify_language(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id, lang_pred, score``: the language whose probability,
    averaged over all windows of the text, is highest, and that average.  A
    NULL text or one without a letter gives ``und`` and 0.  Repeated rows are
    predicted each; other columns are ignored.
    """
    kind = dict(documents.dtypes)["doc_id"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = network.pair_tables()
        names = np.array(network.languages, dtype=object)
        for batch in batches:
            raw, offsets = text_bytes(pc.utf8_lower(batch.column("text")))
            language, score = [], []
            for first, last in row_slices(offsets, 1 << 20):
                part = offsets[first : last + 1]
                windows, row = windows_of(raw[part[0] : part[-1]], part - part[0])
                starts = np.flatnonzero(np.diff(row, prepend=-1))
                total = np.add.reduceat(network.probabilities(windows, tables), starts, axis=0, dtype=np.float64)
                mean = total / np.diff(np.append(starts, len(row)))[:, None]
                language.append(names[mean.argmax(axis=1)])
                score.append(mean.max(axis=1))
            known = batch.column("letters").to_numpy(zero_copy_only=False).astype(bool)
            language = np.where(known, np.concatenate([*language, []]), UNKNOWN)
            score = np.where(known, np.minimum(np.concatenate([*score, []]), 1.0), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(language, pa.string()), pa.array(score, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )
        release_memory()

    if not network.languages:
        return documents.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return documents.select("doc_id", "text", letters).mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double"
    )


def fit_on_documents(documents: DataFrame) -> ByteNetwork:
    """Train on labelled documents, leaving out the held-out quarter."""
    texts, labels = labelled_sample(documents.where(~held_out()))
    return train_network(texts, labels) if texts else ByteNetwork([], [], *[np.zeros(0)] * 3)


def held_out():
    """A fixed quarter of the documents that training never sees, kept for measuring accuracy."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    predicted = identify_language(documents, fit_on_documents(documents))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
