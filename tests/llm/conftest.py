"""Rows that the tests of this folder share."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["tha", "ing", "er", "on", "re", "st", "li", "mo", "ka", "é", "ß", "ña"]


def invented_text(rng: random.Random, words: int) -> str:
    """Made-up words, some in capitals or with signs."""
    out = []
    for _ in range(words):
        word = "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 3)))
        out.append(rng.choice([word, word, word.capitalize(), word.upper() + "!!", word + ","]))
    return "".join(w + rng.choice([" ", " ", " ", "\n", "  "]) for w in out)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with NULLs, empty and long texts, copies, and columns named like results."""
    rng = random.Random(5)
    texts = [invented_text(rng, rng.randint(1, 60)) for _ in range(40)]
    texts += [None, "", "   \n", "!!! 123", "x", texts[0], texts[0], "a" * 3000, invented_text(rng, 4000)]
    rows = [
        (i, t, None if i % 5 == 0 else "la", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), i, "x", -1)
        for i, t in enumerate(texts)
    ]
    rows.append(rows[3])
    return spark.createDataFrame(
        rows,
        "doc_id long, text string, lang string, source string, n_chars long, shard int, ids string, component long",
    )


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
