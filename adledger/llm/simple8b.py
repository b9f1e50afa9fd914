"""Simple-8b: whole numbers packed into 64-bit words, in blocks that decode independently.

The top four bits of a word select how many values it holds and how wide they
are; the first value stands lowest.  Selector 0 is an escape: the next word is
one value as it is.  Every ``BLOCK`` values start a new word, filled up with
zeros if need be.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
#: Values for each word, and bits for each value, by selector.
COUNT = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack unsigned values; returns the words and the word at which each block starts."""
    values = values.astype(np.uint64)
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    end = np.minimum((np.arange(n) // BLOCK + 1) * BLOCK, n)
    blocks = -(-n // BLOCK)
    top = values.max()
    width = np.zeros((blocks, BLOCK), np.uint32 if top >> np.uint64(32) == 0 else np.uint64)
    width.reshape(-1)[:n] = values
    selector = np.zeros((blocks, BLOCK), np.uint8)
    for s in range(15, 0, -1):
        if top >> BITS[s] == 0:
            selector[:] = s
            continue
        # Whether this value and those behind it, up to the count, are narrow
        # enough; beyond the block's end all are.
        narrow = width < width.dtype.type(1 << int(BITS[s]))
        reach = 1
        while reach < min(COUNT[s], BLOCK):
            step = min(reach, int(COUNT[s]) - reach)
            narrow[:, :-step] &= narrow[:, step:]
            reach += step
        selector[narrow] = s
    selector = selector.reshape(-1)[:n].astype(np.int64)

    # All blocks side by side: each step packs one word of every open block.
    at, starts = np.arange(0, n, BLOCK), []
    while len(at):
        starts.append(at)
        after = at + COUNT[selector[at]]
        at = after[after < end[at]]
    at = np.sort(np.concatenate(starts))
    chosen = selector[at]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen[chosen > 0]):
        rows = np.flatnonzero(chosen == s)
        for j in range(COUNT[s]):
            source = at[rows] + j
            held = source < end[at[rows]]
            words[rows[held]] |= values[source[held]] << np.uint64(j * int(BITS[s]))
    escaped = np.flatnonzero(chosen == 0)
    block_word = np.searchsorted(at, np.arange(0, n, BLOCK))
    block_word += np.searchsorted(escaped, block_word)
    return np.insert(words, escaped + 1, values[at[escaped]]), block_word


def unpack(words: np.ndarray, block_word: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that were packed, all blocks at once."""
    if not n:
        return np.zeros(0, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    # A word is a bare value if an odd number of escapes stands right before it.
    place = np.arange(len(words))
    last_plain = np.maximum.accumulate(np.where(selector != 0, place, -1))
    escapes_before = np.append(0, (place - last_plain)[:-1])
    bare = escapes_before % 2 == 1
    escape = (selector == 0) & ~bare
    count = np.where(escape, 0, np.where(bare, 1, COUNT[selector]))
    block = np.searchsorted(block_word, place, side="right") - 1
    before = np.cumsum(count) - count
    before -= before[block_word][block]
    size = np.minimum(BLOCK, n - np.arange(len(block_word)) * BLOCK)
    count = np.clip(size[block] - before, 0, count)
    nth = np.arange(n) - np.repeat(np.cumsum(count) - count, count)
    bits = np.repeat(np.where(bare, 0, BITS[selector]), count).astype(np.uint64)
    word = np.repeat(words, count)
    mask = (np.uint64(1) << bits) - np.uint64(1)
    return np.where(np.repeat(bare, count), word, word >> (nth.astype(np.uint64) * bits) & mask)
