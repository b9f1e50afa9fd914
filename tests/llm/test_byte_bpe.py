import base64
import os
import random

import pyarrow as pa
import pytest
import tiktoken

from adledger.llm.byte_bpe import BytePairVocabulary, PieceCache, decode, encode, encode_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library(ranks, library):
    rng = random.Random(1)
    parts = ["'", "s", "t", "re", "ve", "ll", "l", "m", "d", "r", "e", " ", "  ", "\n", "\t", "a", "B", "é", "中"]
    parts += ["1", "٣", "!", "'s", "\x1c", "🙂", "́", "\x00", "x'll", "''"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(5000)]
    texts += [None, "", "a" * 3000, "ab" * 700 + " " * 900 + "x", "".join(rng.choices("etaoinshr", k=2000))]
    ids, _ = encode_texts(pa.array(texts), BytePairVocabulary(ranks), PieceCache(limit=1000))
    assert ids.to_pylist() == [library.encode_ordinary(t or "") for t in texts]


def test_round_trip_of_odd_documents(ranks, library, odd_documents, no_documents):
    vocabulary = BytePairVocabulary(ranks)
    encoded = encode(odd_documents, vocabulary)
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    rows = encoded.collect()
    assert len(rows) == odd_documents.count()
    for r in rows:
        raw, ends = texts[r.doc_id].encode(), [*r.offsets[1:], len(texts[r.doc_id].encode())]
        assert r.ids == library.encode_ordinary(texts[r.doc_id])
        assert [raw[a:b] for a, b in zip(r.offsets, ends, strict=False)] == library.decode_tokens_bytes(r.ids)
    assert all(bytes(r.decoded).decode() == texts[r.doc_id] for r in decode(encoded, vocabulary).collect())
    assert decode(encode(no_documents, vocabulary), vocabulary).collect() == []


def test_ids_alone_are_enough_to_decode(ranks, odd_documents):
    """Offsets would double what a worker has to hold."""
    vocabulary = BytePairVocabulary(ranks)
    ids = encode(odd_documents, vocabulary).drop("offsets")
    decoded = [(r.doc_id, bytes(r.decoded).decode()) for r in decode(ids, vocabulary).collect()]
    assert sorted(decoded) == sorted((r.doc_id, r.text or "") for r in odd_documents.collect())
