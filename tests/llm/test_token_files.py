import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from adledger.llm.simple8b import pack, unpack
from adledger.llm.token_files import read_token_files, write_token_files


@pytest.mark.parametrize("bits", [0, 1, 3, 16, 60, 61, 64])
def test_simple8b_round_trip(bits):
    rng = np.random.default_rng(bits)
    for n in (0, 1, 2, 255, 256, 257, 3000):
        values = rng.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) >> np.uint64(min(64 - bits, 63))
        values = values if bits else np.zeros(n, np.uint64)
        values[::5] = 7 if bits > 3 else 0
        assert (unpack(*pack(values), n) == values).all()


def test_files_hold_all_ids_in_order(spark, odd_documents, no_documents, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    rng = random.Random(6)
    parts = ["'S", "J", "̌", "İ", "Σ", " ", "\x1c", "\xa0", "中", "1", "<|endoftext|>", "Ab", "!?"]
    more = [(100 + i, "".join(rng.choices(parts, k=30))) for i in range(200)]
    documents = odd_documents.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    rows = read_token_files(write_token_files(documents.repartition(5), definition, f"{scratch}/tokens")).collect()
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    rows.sort(key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in documents.collect())
    total = 0
    for r in rows:
        assert r.start == total
        assert r.ids == [*library.encode(texts[r.doc_id], add_special_tokens=False).ids, 2]
        total += len(r.ids)
    assert read_token_files(write_token_files(no_documents, definition, f"{scratch}/no-tokens")).collect() == []
