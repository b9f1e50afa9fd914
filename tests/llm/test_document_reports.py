"""Sizes and checksums that the document jobs report, recounted with the public libraries."""

import base64
import os
import struct
import zlib
from hashlib import sha256

import pytest
import tiktoken
from tokenizers import Tokenizer

from adledger.llm.byte_bpe import document_tokens
from adledger.llm.shards import document_shards
from adledger.llm.token_files import document_token_files

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def folder(odd_documents, scratch):
    """A folder whose documents table holds each odd document once."""
    odd_documents.dropDuplicates(["doc_id"]).write.parquet(f"{scratch}/reported/documents.parquet")
    return f"{scratch}/reported"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_shards(spark, folder, texts):
    rows = document_shards(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    assert {(r.law, r.grown_shard) for r in rows} == {("rows", None)} and len(rows) == len(texts)


def test_byte_level_tokens(spark, folder, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = {}
    for i, text in texts.items():
        ids = library.encode_ordinary(text)
        want[i] = (len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(text.encode()).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in document_tokens(spark, folder).collect()} == want


def test_token_files(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want, start = {}, 0
    for i in sorted(texts):
        ids = [*library.encode(texts[i], add_special_tokens=False).ids, 2]
        want[i] = (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in document_token_files(spark, folder).collect()} == want
