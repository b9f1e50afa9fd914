"""Zero-copy views of Arrow text columns for vectorised work inside tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows in one array, and each row's start plus the end of the last.

    NULL counts as empty text.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Runs of whole rows holding at most ``most`` bytes; a longer row is a run of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenated index ranges ``start .. start + length - 1``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - ends + lengths, lengths)


def distinct_slices(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Cut ``raw`` at ``starts`` (the first is 0); returns each slice's number and the distinct slices."""
    if not len(starts):
        return np.zeros(0, np.int32), []
    offsets = np.append(starts, len(raw)).astype(np.int64)
    slices = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(raw))]
    ).dictionary_encode()
    return slices.indices.to_numpy(), slices.dictionary.to_pylist()


def release_memory() -> None:
    """Give freed memory back to the system.

    Spark keeps Python workers for later tasks.  Without this, idle ones hold
    on to all that their largest batch took, beside the workers in use.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in glibc
    if trim:
        trim(0)
