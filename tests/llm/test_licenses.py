import random
import re

from adledger.llm.licenses import NOTICES, PHRASES, WORD, license_scan


def places(text):
    words = re.findall(WORD, "".join(c.lower() if c.isascii() else c for c in text or ""))
    found = [
        (i, label)
        for label, phrase in PHRASES
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return len(words), found


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(2)
    pool = ["mit", "license", "License", "apache", "general", "public", "the", "of", "é", "x1"]
    texts = [" ".join(rng.choices(pool, k=rng.choice([0, 1, 5, 63, 64, 65, 127, 300]))) for _ in range(60)]
    texts += [None, "", "MIT-License", "general\npublic, license", " ".join(["w"] * 5000 + ["mit license"] * 3)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in license_scan(documents, notices=[], short_forms=[]).collect():
        n, found = places(texts[r.doc_id])
        starts = [i for i, _ in found]
        assert (r.n_words, r.n_base) == (n, len(found))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert r.base_labels == r.labels == ",".join(sorted({label for _, label in found}))
        assert r.score == (1.0 if found else 0.0)


def test_texts_are_split_into_words_not_copied_for_each(spark):
    texts = ["", None, " ", "--\n", "mit license", " mit license", "mit license.\n", "..mit--LICENSE..", "\x00é\x7fMIT\tlicense\u00a0x"]
    documents = spark.createDataFrame([(7, t) for t in texts] + [(None, "mit license")], "doc_id long, text string")
    scan = license_scan(documents)
    assert "regexp_extract_all" not in scan._jdf.queryExecution().optimizedPlan().toString()
    found = sorted((r.n_words, r.n_base, r.first_word) for r in scan.collect() if r.n_base)
    assert found == [(2, 1, 0)] * 5
    expected = sorted(places(t)[0] for t in [*texts, "mit license"])
    assert sorted(r.n_words for r in scan.collect()) == expected


def test_notices_match_from_the_containment_on(spark):
    notice = dict(NOTICES)["bsd"]
    words = sorted(set(re.findall(WORD, notice.lower())))
    need = -(-len(words) * 8 // 10)
    filler = "lorem ipsum dolor " * 40
    texts = [filler + notice, filler + " ".join(words[:need]), filler + " ".join(words[: need - 1]), filler]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in license_scan(documents).collect()}
    assert [rows[i].labels for i in range(4)] == ["bsd", "bsd", "", ""]
    assert rows[0].score == 1.0 and 0.8 <= rows[1].score < 1 and rows[2].score == 0
    assert rows[0].base_labels == "" and rows[0].n_base == 0


def test_short_forms(spark):
    # Made-up texts.
    texts = {
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Text: CC BY 4.0": "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "Creative Commons Attribution-NonCommercial-ShareAlike 3.0": "cc-by-nc-sa",
        "(c) Somebody. All rights reserved.": "reserved",
        "# SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "// SPDX-License-Identifier: MPL-2.0": "mpl",
        "the GNU Affero General Public License": "agpl,gpl",
        "They reserved all the rooms; rights of way stay open.": "",
        "Sent by cc to 4 people, by 3 a clause was added.": "",
    }
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in license_scan(documents).collect()}
    assert [rows[i].labels for i in range(len(texts))] == list(texts.values())
    assert [rows[i].base_labels for i in range(len(texts))] == ["gpl" if "gpl" in x else "" for x in texts.values()]


def test_odd_and_empty_tables(odd_documents, no_documents):
    assert license_scan(odd_documents).count() == odd_documents.count()
    assert license_scan(no_documents).collect() == []
