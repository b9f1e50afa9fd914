import random

import numpy as np

from adledger.llm.language import UNKNOWN, fit_on_documents, held_out, identify_language, train_network, windows_of

PARTS = {"aa": ["the", "ing", "and", "er"], "bb": ["ich", "ung", "ß", "ver"], "cc": ["ción", "que", "ñ", "ar"]}


def sample(spark, rows=600):
    """Made-up languages, each with syllables of its own."""
    rng = random.Random(3)
    out = []
    for i in range(rows):
        lang = rng.choice(sorted(PARTS))
        words = ["".join(rng.choices(PARTS[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(3, 200))]
        out.append((i, " ".join(words), lang))
    return spark.createDataFrame(out, "doc_id long, text string, lang string")


def test_held_out_accuracy(spark):
    documents = sample(spark)
    network = fit_on_documents(documents)
    predicted = identify_language(documents, network).join(documents, "doc_id").where(held_out()).collect()
    assert len(predicted) > 100
    assert sum(r.lang == r.lang_pred for r in predicted) / len(predicted) > 0.97
    assert all(0 <= r.score <= 1 for r in predicted)


def test_odd_texts(spark, odd_documents, no_documents):
    network = train_network(["the thing and er"] * 20 + ["ich ung ver ß"] * 20, ["aa"] * 20 + ["bb"] * 20, epochs=2)
    rows = identify_language(odd_documents, network).collect()
    assert len(rows) == odd_documents.count()
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    for r in rows:
        letters = any(c.isalpha() for c in texts[r.doc_id] or "")
        assert (r.lang_pred == UNKNOWN) == (not letters) and (letters or r.score == 0)
    assert identify_language(no_documents, network).collect() == []


def test_without_labels_everything_is_unknown(spark):
    documents = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert identify_language(documents, fit_on_documents(documents)).collect()[0].lang_pred == UNKNOWN


def test_windows_cover_whole_texts():
    raw = np.random.default_rng(0).integers(1, 255, 1000, dtype=np.uint8)
    windows, row = windows_of(raw, np.array([0, 0, 100, 1000]))
    assert row.tolist() == [0, 1, 2, 2, 2, 2]
    assert not windows[0].any()
    assert (windows[1, :100] == raw[:100]).all() and not windows[1, 100:].any()
    assert (windows[2] == raw[100:356]).all() and (windows[5] == raw[744:]).all()
