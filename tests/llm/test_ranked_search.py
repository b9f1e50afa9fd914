import math
import random
import re
from collections import Counter

import pytest

from adledger.llm import ranked_search
from adledger.llm.ranked_search import rank_documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, "".join(c.lower() if c.isascii() else c for c in text or ""))


def ranked(documents, queries, k):
    """Every document scored for every query."""
    held = [(i, Counter(terms(text))) for i, text in documents]
    n_documents = sum(1 for _, c in held if c)
    all_terms = sum(sum(c.values()) for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in set(queries):
        scores = []
        for i, counts in held:
            long = 100 - 25 + 25 * sum(counts.values()) * n_documents // max(all_terms, 1)
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[t] + 1)))
                if counts[t]:
                    score += weight * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * long))
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize(("postings", "scanned", "query_bytes"), [(10**6, 2000, 10**6), (500, 3, 200)])
def test_ranks_equal_scoring_everything(spark, monkeypatch, postings, scanned, query_bytes):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    rng = random.Random(4)
    words = ["The", "of", "É", "x1", "néo", *[f"w{i}" for i in range(60)]]

    def text(most):
        return rng.choice([" ", "-", "_"]).join(words[int(len(words) * rng.random() ** 3)] for _ in range(rng.randrange(most)))

    documents = [(i, text(80)) for i in range(300)] + [(300, None), (301, ""), (302, "?!"), (303, text(5000))]
    documents += [(i + 400, t.upper()) for i, t in documents[:40]]
    queries = [(i, text(30)) for i in range(12)] + [(12, None), (13, "unheard of"), (14, "the " * 9), (15, "nowhere")]
    queries += queries[:2]
    got = rank_documents(
        spark.createDataFrame([(i, t, 0) for i, t in documents], "doc_id long, text string, score int"),
        spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id long, text string, doc_id int"),
        k=7,
    ).collect()
    assert {tuple(r) for r in got} == ranked(documents, queries, 7)
    assert len(got) == len({tuple(r) for r in got})


def test_segments_and_intervals_change_nothing(monkeypatch):
    """Small segments and intervals, within one process, so that the settings reach the search."""
    import numpy as np
    import pyarrow as pa

    from adledger.llm.arrow_text import text_bytes
    from adledger.llm.shingle_sets import word_hashes

    rng = random.Random(9)
    texts = [" ".join(f"w{int(40 * rng.random() ** 2)}" for _ in range(rng.randrange(60))) for _ in range(500)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(500)), "text": texts})
    vocabulary = np.unique(word_hashes(*text_bytes(batch.column("text")), ranked_search.BETWEEN_TERMS)[0])
    [row] = ranked_search._segments(vocabulary)(iter([batch]))
    row = {name: row.column(name)[0] for name in row.schema.names}
    weights = np.arange(1, len(vocabulary) + 1)
    for size in (1, 2, 7, 25):
        own = np.array(sorted(rng.sample(range(len(vocabulary)), size)))
        times = np.array([rng.choice([1, 1, 3]) for _ in own])
        found = []
        for scanned in (0, 50, 10**9):
            monkeypatch.setattr(ranked_search, "SCAN_POSTINGS", scanned)
            ids, scores = ranked_search.Segment(row, weights, 500, 15000).best(own, times, 10, 1)
            found.append((ids.tolist(), scores.tolist()))
        assert found[0] == found[1] == found[2]


def test_odd_and_empty_tables(spark, odd_documents, no_documents):
    queries = odd_documents.selectExpr("doc_id AS item_id", "text")
    rows = rank_documents(odd_documents, queries, k=3).collect()
    assert {r.doc_id for r in rows if r.item_id == 0 and r.rank <= 3} == {0, 45, 46}
    assert rank_documents(no_documents, queries).collect() == []
    assert rank_documents(odd_documents, queries.limit(0)).collect() == []
