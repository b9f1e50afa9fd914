"""Hashed word shingles of texts, and keys under which near-equal sets meet."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from adledger.llm.arrow_text import row_slices

_random = np.random.default_rng(20240701)
_LETTER = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNDO = np.uint64(pow(int(_BASE), -1, 2**64))
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(raw: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of texts laid end to end, and the number of words of each text.

    Words are runs of bytes that are not ``between`` words, by default ASCII
    white space; A-Z count as a-z.  The
    bytes times rising powers are summed once for all; a word's hash is the
    difference of two sums, brought back to the first power.
    """
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    visible = ~between[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(visible & (edge[:-1] | ~np.append(False, visible[:-1])))
    ends = np.flatnonzero(visible & (edge[1:] | ~np.append(visible[1:], False))) + 1
    power = np.full(len(raw), _BASE)
    power[0] = 1
    np.cumprod(power, out=power)
    power *= _LETTER[raw]
    sums = np.append(np.uint64(0), np.cumsum(power, out=power))
    del power
    back = np.full(len(raw), _UNDO)
    back[0] = 1
    np.cumprod(back, out=back)
    hashes = mix((sums[ends] - sums[starts]) * back[starts])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words has one shingle, all its words; one without words
    has none.
    """
    for first, last in row_slices(offsets, 1 << 20):
        part = offsets[first : last + 1]
        words, count = word_hashes(raw[part[0] : part[-1]], part - part[0])
        runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for i in range(width):
            runs = mix(runs + words[i : len(words) - width + 1 + i]) if len(runs) else runs
        start = np.cumsum(count) - count
        for a, n in zip(start.tolist(), count.tolist(), strict=True):
            if n >= width:
                yield np.unique(runs[a : a + n - width + 1])
            elif n:
                whole = np.uint64(n)
                for w in words[a : a + n]:
                    whole = mix(np.array([whole]) + w)[0]
                yield np.array([whole])
            else:
                yield np.zeros(0, np.uint64)


class MeetingKeys:
    """Keys of sets such that any two sets of high Jaccard similarity share one.

    At a similarity of ``percent`` or more, the sets differ in few elements.
    Elements are dealt into more parts than that by their hash, so at least one
    part is equal in both sets, and its hash is a key.  The number of parts
    depends on a class of sizes; a set has keys for every class in which a
    similar set may be.

    Sets that are not nearly equal hardly ever share a key, however many
    passages they share, because a part holds elements from all over the set.
    """

    def __init__(self, percent: int):
        self.percent = percent
        free = 100 - percent
        # The largest size of each class; in the first, only equal sets are similar.
        self.largest = [max((percent - 1) // free, 1)]
        while self.largest[-1] < 1 << 40:
            self.largest.append(max(self.largest[-1] + 1, self.largest[-1] * 4 // 3))
        self.bounds = np.array(self.largest)

    def __call__(self, elements: np.ndarray) -> np.ndarray:
        size = len(elements)
        if not size:
            return np.zeros(0, np.uint64)
        keys = []
        first = int(np.searchsorted(self.bounds, size))
        last = int(np.searchsorted(self.bounds, max(size * 100 // self.percent, size)))
        for group in range(first, last + 1):
            differing = self.largest[group] * (100 - self.percent) // self.percent
            # A few parts more than needed, so that empty ones seldom matter.
            parts = differing + 1 + (differing + 7) // 8
            part = (elements >> np.uint64(20)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            part = part[order]
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            held = np.add.reduceat(mix(elements[order]), starts)
            tag = np.uint64(group << 40)
            keys.append(mix(held + mix(part[starts] + tag)))
            if len(starts) <= differing:
                # All filled parts may differ; then the equal part is empty in both sets.
                empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part[starts])
                keys.append(mix(mix(empty + tag)))
        return np.concatenate(keys)


def parity_bits(elements: np.ndarray) -> np.ndarray:
    """For each of some buckets, whether it holds an odd number of the elements, as 64-bit words.

    An element that only one of two sets has flips one bit, so the sets differ
    in at least as many elements as bits.  There are about as many buckets as
    elements, between 64 and 4096.  Halves of the words, combined by XOR, are
    the bits for half as many buckets.
    """
    buckets = 1 << min(max((3 * len(elements) // 4).bit_length(), 6), 12)
    odd = np.bincount((elements >> np.uint64(8)).astype(np.int64) & (buckets - 1), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def linked_by_keys(
    keys: np.ndarray, sets: np.ndarray, sizes: np.ndarray, parity: list[np.ndarray], percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all sets which share a key and may reach the similarity.

    ``keys[i]`` is a key of the set at place ``sets[i]`` in ``sizes`` and
    ``parity``, each given once.  Sets are only left apart if their sizes and parity bits rule
    the similarity out.  Of a key with many sets, each set is compared with
    those not reached yet.
    """
    order = np.argsort(keys, kind="stable")
    keys, sets = keys[order], sets[order]
    words = np.array([len(p) for p in parity], np.int64)
    # Bits of all sets at each number of words that they or sets half their size have.
    levels = {}
    for level in np.unique(words).tolist():
        rows = np.flatnonzero((words == level) | (words == 2 * level))
        bits = np.array([parity[i] if words[i] == level else parity[i][:level] ^ parity[i][level:] for i in rows.tolist()])
        at = np.zeros(len(words), np.int64)
        at[rows] = np.arange(len(rows))
        levels[level] = (at, bits)

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
        fits = 100 * low >= percent * high
        least = np.minimum(words[a], words[b])
        fits &= np.maximum(words[a], words[b]) <= 2 * least
        for level, (at, bits) in levels.items():
            own = np.flatnonzero(fits & (least == level))
            for i in range(0, len(own), 100_000):
                part = own[i : i + 100_000]
                differing = np.bitwise_count(bits[at[a[part]]] ^ bits[at[b[part]]]).sum(axis=1, dtype=np.int64)
                fits[part] = (100 + percent) * differing <= (100 - percent) * (low[part] + high[part])
        return fits

    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    count = np.diff(np.append(starts, len(keys)))
    few = np.repeat(count <= 32, count)
    pairs = [np.zeros(0, np.int64)]
    for step in range(1, 32):
        i = np.flatnonzero(few[step:] & (keys[step:] == keys[:-step])) if step < len(keys) else []
        if not len(i):
            break
        pairs.append(np.unique(np.minimum(sets[i], sets[i + step]) * len(sizes) + np.maximum(sets[i], sets[i + step])))
    pairs = np.unique(np.concatenate(pairs))
    a, b = pairs // max(len(sizes), 1), pairs % max(len(sizes), 1)
    fits = near(a, b)
    first, second = [a[fits]], [b[fits]]
    for start, n in zip(starts[count > 32].tolist(), count[count > 32].tolist(), strict=True):
        left, reached = sets[start + 1 : start + n], [sets[start]]
        while len(left):
            if not reached:
                reached, left = [left[0]], left[1:]
                continue
            one = np.full(len(left), reached.pop())
            fits = near(one, left)
            first.append(one[fits])
            second.append(left[fits])
            reached.extend(left[fits].tolist())
            left = left[~fits]
    return np.concatenate(first), np.concatenate(second)


def flat_lists(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Arrays end to end, and their offsets."""
    offsets = np.append(0, np.cumsum([len(x) for x in lists])).astype(np.int32)
    return (np.concatenate(lists) if lists else np.zeros(0, np.uint64)), offsets


