import glob
from collections import Counter

import pyarrow.parquet as pq

from adledger.llm.shards import shuffle_into_shards, write_shards


def test_shards_hold_every_record_once_in_gapless_slots(odd_documents):
    rows = shuffle_into_shards(odd_documents, shards=4).collect()
    before = Counter((r.doc_id, r.text, r.lang, r.source) for r in odd_documents.collect())
    assert Counter((r.doc_id, r.text, r.lang, r.source) for r in rows) == before
    counts = Counter(r.shard for r in rows)
    assert set(counts) == {0, 1, 2, 3} and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))


def test_order_depends_on_the_seed_alone(spark):
    rows = spark.range(2000).selectExpr("id doc_id", "repeat('x', 10) text")
    place = lambda df, seed: {r.doc_id: (r.shard, r.slot) for r in shuffle_into_shards(df, seed=seed).collect()}
    first = place(rows, 1)
    assert place(rows.repartition(7), 1) == first
    assert place(rows, 2) != first
    # Neighbours do not stay together.
    together = sum(first[i][0] == first[i + 1][0] for i in range(1999))
    assert together < 250


def test_written_shards_keep_slot_order(spark, odd_documents, scratch):
    written = write_shards(shuffle_into_shards(odd_documents, shards=3), f"{scratch}/shards-in-order")
    assert written.count() == odd_documents.count()
    assert written.columns[-2:] == ["shard", "slot"]
    files = glob.glob(f"{scratch}/shards-in-order/shard=*/*.parquet")
    assert len(files) >= 3
    for file in files:
        slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)


def test_empty_table(no_documents):
    assert shuffle_into_shards(no_documents).collect() == []
