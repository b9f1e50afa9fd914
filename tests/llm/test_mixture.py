import random

import pytest

from pyspark.sql import functions as F

from adledger.llm.mixture import SEED, mix_documents, source_targets


def water_fill(sizes, most=3):
    """Share the total by weight again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, rest, open_ = {}, sum(sizes.values()), set(names)
    while open_:
        level = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        target |= {s: most * sizes[s] for s in full}
        rest -= sum(target[s] for s in full)
        open_ -= full
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i}": rng.choice([0, 1, 5, 50, 900, 10_000]) for i in range(12)} | {None: 70}
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    want = water_fill(sizes)
    assert {r.source for r in rows} == set(sizes)
    for r in rows:
        assert r.target == pytest.approx(want[r.source], abs=1e-6) and r.source_size == sizes[r.source]


def test_every_source_gives_its_target(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a"] * 12 + ["b", "c", None])) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_documents(documents, range_rows=250).collect()
    assert len(mixed) == len(rows)
    source = {i: s for i, _, s in rows}
    for s in {"a", "b", "c", None}:
        own = [r for r in mixed if source[r.doc_id] == s]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 40
    assert all(r.taken == r.times * r.size <= 3 * r.size for r in mixed)
    again = mix_documents(documents.repartition(9), range_rows=250).collect()
    assert sorted(again) == sorted(mixed)


def test_takes_what_one_queue_by_finish_time_gives(spark):
    rng = random.Random(3)
    # One source has no word at all and holds a third of the rows.
    rows = [(i, None if s == "empty" else "w " * rng.choice([0, 1, 9, 300]), s)
            for i, s in enumerate(rng.choices(["a", "b", None, "empty"], [3, 1, 1, 3], k=900))]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    draw = {r[0]: r[1] for r in documents.select("doc_id", F.xxhash64(F.lit(SEED), "doc_id")).collect()}
    size = {i: len((text or "").split()) for i, text, _ in rows}
    queues = {}
    for i, _, s in sorted(rows, key=lambda row: draw[row[0]]):
        queues.setdefault(s, []).append(i)
    targets = water_fill({s: sum(size[i] for i in queue) for s, queue in queues.items()})
    events = []
    for s, queue in queues.items():
        words = 0
        for i in 3 * queue:
            words += size[i]
            if size[i]:
                events.append((words / targets[s], s or "", i))
    times, served = dict.fromkeys(size, 0), 0
    for _, _, i in sorted(events):
        served += size[i]
        times[i] += served <= sum(size.values()) + 0.5
    mixed = mix_documents(documents, range_rows=100).collect()
    assert {r.doc_id: r.taken for r in mixed} == {i: n * size[i] for i, n in times.items()}


def test_odd_and_empty_tables(odd_documents, no_documents):
    assert mix_documents(odd_documents).count() == odd_documents.count()
    assert mix_documents(no_documents).collect() == []
