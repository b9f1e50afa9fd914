import random
import re
from itertools import combinations

import numpy as np
import pytest

from adledger.llm.jaccard_join import OverlapSearch, near_duplicate_groups
from adledger.llm.shingle_sets import MeetingKeys, linked_by_keys, parity_bits


def shingles(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


@pytest.mark.parametrize(
    ("search_elements", "width", "percent"), [(2_000_000, 3, 90), (1500, 3, 90), (2_000_000, 5, 80), (1500, 5, 80)]
)
def test_groups_equal_brute_force(spark, search_elements, width, percent):
    rng = random.Random(8)
    texts = []
    for _ in range(25):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 2, 3, 9, 12, 20, 21, 40, 90, 200]))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(12)):  # near copies on both sides of the threshold
            near = list(words)
            for _ in range(rng.randrange(1 + len(words) // 30 + 1)):
                near[rng.randrange(len(near))] = f"n{rng.randrange(50)}"
            texts.append(" ".join(near[: len(near) - rng.randrange(2)]).upper())
    texts += [None, "", " \n", "x", "X", " "]
    rng.shuffle(texts)
    sets = {i: shingles(t, width) for i, t in enumerate(texts)}
    linked = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    assert len(linked) > 50
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    rows = near_duplicate_groups(documents, width, percent, search_elements).collect()
    want = components(sets, linked)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in rows} == {(i, len(s), want[i]) for i, s in sets.items()}


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(1)
    keys = MeetingKeys(90)
    for size in [1, 8, 9, 10, 11, 17, 18, 19, 27, 45, 64, 100, 333, 1000, 5000] * 20:
        one = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        dropped = rng.integers(0, size // 10 + 1)
        other = np.unique(np.append(one[dropped:], rng.integers(0, 2**63, size // 9 + 1 - dropped, dtype=np.uint64)))
        for changed in (one[dropped:], other):
            both = len(np.intersect1d(one, changed))
            if 100 * both >= 90 * (len(one) + len(changed) - both):
                assert len(np.intersect1d(keys(one), keys(changed)))


@pytest.mark.parametrize("copies", [5, 60])
def test_only_sets_that_cannot_be_similar_stay_apart(copies):
    rng = np.random.default_rng(3)
    sets = []
    for size in (3, 90, 340, 700, 9000):  # copies of one size fall on both sides of a number of buckets
        one = rng.integers(0, 2**63, size, dtype=np.uint64)
        sets += [np.unique(one[rng.integers(0, size // 9 + 1) :]) for _ in range(copies)]
    sizes = np.array([len(s) for s in sets])
    a, b = linked_by_keys(np.zeros(len(sets)), np.arange(len(sets)), sizes, [parity_bits(s) for s in sets], 80)
    if len(sets) <= 32:
        assert len(a) == 5 * copies * (copies - 1) // 2
    assert set((a // copies - b // copies).tolist()) == {0}
    label = components(range(len(sets)), list(zip(a.tolist(), b.tolist(), strict=True)))
    assert [label[i] for i in range(len(sets))] == [i // copies * copies for i in range(len(sets))]


def test_search_keeps_sets_that_reach_the_overlap():
    sets = [np.arange(20, dtype=np.uint64), np.arange(1, 20, dtype=np.uint64), np.arange(10, 30, dtype=np.uint64)]
    sets.sort(key=len)
    a, b = OverlapSearch(sets, 90).links()
    assert list(zip(a.tolist(), b.tolist(), strict=True)) == [(1, 0)]


def test_odd_and_empty_tables(odd_documents, no_documents):
    rows = near_duplicate_groups(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {r.component_id for r in rows if r.doc_id in (0, 45, 46)} == {0}
    assert near_duplicate_groups(no_documents).collect() == []
