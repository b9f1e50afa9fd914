"""Find license notices in texts with an exact set-similarity join."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Runs of ASCII letters, digits and all non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: What stands between words.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Label and wording of phrases whose words must stand consecutively.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

#: Label and opening words of common license notices, as their publishers word them.
NOTICES = [
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
        " and associated documentation files",
    ),
    (
        "apache",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance"
        " with the License",
    ),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the"
        " GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
    ),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]

#: Creative Commons variants: label, and the long name's words after "Creative Commons".
CREATIVE_COMMONS = [
    ("cc-by", "Attribution"),
    ("cc-by-sa", "Attribution-ShareAlike"),
    ("cc-by-nd", "Attribution-NoDerivatives"),
    ("cc-by-nc", "Attribution-NonCommercial"),
    ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
]

#: Label and wording of short forms.  A few common words may stand apart in any
#: text, so these must stand consecutively and whole.  The version ends a Creative
#: Commons name, so that CC BY is not found in CC BY-NC.
SHORT_FORMS = [
    *[(label, f"{label} {version}") for label, _ in CREATIVE_COMMONS for version in (1, 2, 3, 4)],
    *[(label, f"Creative Commons {name} {end}") for label, name in CREATIVE_COMMONS for end in ("2", "3", "4", "License")],
    ("cc0", "CC0 1.0"),
    ("bsd", "BSD License"),
    ("bsd", "BSD 2-Clause"),
    ("bsd", "BSD 3-Clause"),
    ("bsd", "2-Clause BSD"),
    ("bsd", "3-Clause BSD"),
    ("mpl", "Mozilla Public License"),
    ("mpl", "MPL 2.0"),
    ("lgpl", "Lesser General Public License"),
    ("lgpl", "LGPL 2.1"),
    ("lgpl", "LGPL 3.0"),
    ("agpl", "Affero General Public License"),
    ("agpl", "AGPL 3.0"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("apache", "SPDX-License-Identifier: Apache"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    ("isc", "SPDX-License-Identifier: ISC"),
    ("reserved", "All rights reserved"),
]


def license_scan(
    documents: DataFrame,
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    short_forms: list[tuple[str, str]] = SHORT_FORMS,
    containment: float = 0.8,
    stride: int = 64,
) -> DataFrame:
    """Label every whole text with the license templates it contains.

    A text is read as blocks of ``2 * stride`` words that start every ``stride``
    words, so any passage of up to ``stride`` words lies whole in a block.  A
    block matches a notice if it holds at least ``containment`` of the notice's
    distinct words, and a phrase or short form if it holds all of its words,
    consecutively.

    The join is exact.  Template words are ordered by how many texts hold them,
    rarest first.  A match must share one of a template's first (rarest) words,
    so only blocks around such words are looked at, and those that are too
    short, or share that word too late in the order, are passed over before
    word sets are compared.

    Returns for each row ``doc_id, n_words, n_base`` (places of phrases),
    ``first_word, last_word`` (smallest and largest start of a phrase, else
    NULL), ``base_labels`` (of phrases), ``labels`` (of all templates;
    both distinct, sorted, comma-joined) and ``score`` (highest containment of
    a matched template, else 0).  A NULL or empty text has no words.  Repeated
    rows are reported each; other columns are ignored.
    """
    templates = [(label, _words(text), 1.0, True, True) for label, text in phrases]
    templates += [(label, _words(text), 1.0, True, False) for label, text in short_forms]
    templates += [(label, _words(text), containment, False, False) for label, text in notices]
    if max(len(words) for _, words, *_ in templates) > stride:
        raise ValueError("a template has more words than stride, so it may not lie whole in any block")
    # Java copies the text for every match that regexp_extract_all takes from it; split does not.
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), GAP), "")

    # Only the templates' own words are counted, so one row for each comes back.
    known = sorted({w for _, words_, *_ in templates for w in words_})
    counts = documents.select(F.explode(F.array_intersect(_strings(known), words)).alias("word")).groupBy("word").count()
    held_by = {r["word"]: r["count"] for r in counts.collect()}
    order = sorted(known, key=lambda w: (held_by.get(w, 0), w))

    index = []
    for label, template, share, in_order, is_base in templates:
        tokens = sorted(set(template), key=order.index)
        need = math.ceil(share * len(tokens) - 1e-9)
        for place, token in enumerate(tokens[: len(tokens) - need + 1]):
            index.append((token, label, tokens, need, len(tokens) - place, template if in_order else None, is_base))
    first_tokens = sorted({entry[0] for entry in index})
    # As small as the list of templates.
    lookup = F.broadcast(
        documents.sparkSession.createDataFrame(
            index,
            "token string, label string, tokens array<string>, need int, left int, phrase array<string>, is_base boolean",
        )
    )

    spots = F.when(
        F.arrays_overlap("words", _strings(first_tokens)),
        F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(first_tokens), F.floor(i / stride)))),
    )
    numbers = F.array_distinct(F.flatten(F.transform(spots, lambda b: F.array(b, F.greatest(b - 1, F.lit(0))))))
    blocks = F.transform(
        numbers,
        lambda b: F.struct(
            (b * stride).alias("start"),
            F.slice("words", (b * stride + 1).cast("int"), F.lit(2 * stride)).alias("words"),
        ),
    )
    candidates = (
        documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", words.alias("words"))
        .select("row", "doc_id", F.size("words").cast("long").alias("n_words"), F.explode_outer(blocks).alias("block"))
        .withColumn("shared", F.array_intersect(_strings(order), "block.words"))
        .withColumn("token", F.explode_outer(F.array_intersect(_strings(first_tokens), "shared")))
        .join(lookup, "token", "left")
    )
    left = F.least(F.col("left"), F.size("shared") - F.array_position("shared", F.col("token")) + 1)
    overlap = F.when(left >= F.col("need"), F.size(F.array_intersect("shared", "tokens")))
    starts = F.filter(
        F.sequence(F.lit(0), F.least(F.lit(stride), F.size("block.words")) - 1),
        lambda i: F.slice("block.words", i + 1, F.size("phrase")) == F.col("phrase"),
    )
    found = candidates.select(
        "row",
        "doc_id",
        "n_words",
        "label",
        "phrase",
        "is_base",
        F.col("block.start").alias("start"),
        F.when(overlap >= F.col("need"), overlap / F.size("tokens")).alias("share"),
        F.when((overlap >= F.col("need")) & F.col("phrase").isNotNull(), starts).alias("places"),
    )
    in_order = F.size("places") > 0
    at_phrase = in_order & F.col("is_base")
    matched = F.col("share").isNotNull() & (F.col("phrase").isNull() | in_order)
    return (
        found.groupBy("row", "doc_id", "n_words")
        .agg(
            F.coalesce(F.sum(F.when(at_phrase, F.size("places"))), F.lit(0)).cast("long").alias("n_base"),
            F.min(F.when(at_phrase, F.col("start") + F.array_min("places"))).alias("first_word"),
            F.max(F.when(at_phrase, F.col("start") + F.array_max("places"))).alias("last_word"),
            _joined(F.when(at_phrase, F.col("label"))).alias("base_labels"),
            _joined(F.when(matched, F.col("label"))).alias("labels"),
            F.coalesce(F.max(F.when(matched, F.col("share"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )


def _words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def _strings(words: list[str]):
    return F.array(*[F.lit(w) for w in words])


def _joined(label):
    return F.array_join(F.sort_array(F.collect_set(label)), ",")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document."""
    return license_scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
