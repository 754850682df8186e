"""License notices against a direct search, edited and in odd places."""

from __future__ import annotations

import re

from tidemark.llm.licenses import common_notices, document_licenses, run_length, scan_licenses, word_pairs
from tidemark.sources.readers import read_table

FILLER = "some words of the other kind under which nothing is meant to the reader "


def found(df):
    return {r.doc_id: [(x.name, x.place) for x in r.licenses] for r in df.collect()}


def names(df):
    return {k: {name for name, _ in v} for k, v in found(df).items()}


def direct(text, notices, least=0.8):
    """Every place of every notice by trying them all, then the best of those that overlap."""
    words = re.findall(r"[^\W_]+", text.lower())
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
    places = []
    for name, texts in notices.items():
        for own in map(word_pairs, texts):
            for at, pair in enumerate(pairs):
                share = len(set(own) & set(pairs[at : at + run_length(len(own))])) / len(own)
                if pair in own and share >= least:
                    places.append((at, share, len(own), name))
    kept = []
    for m in sorted(places):
        if not kept or m[0] > kept[-1][0] + kept[-1][2]:
            kept.append(m)
        elif m[1:3] > kept[-1][1:3]:
            kept[-1] = m
    return [(name, at) for at, _, _, name in kept]


def test_places_equal_a_direct_search(spark):
    notices = common_notices()
    docs = []
    for i, texts in enumerate(notices.values()):
        for k, text in enumerate(texts):
            before = " ".join((FILLER * 4).split()[: 7 * k + i])
            ws = text.split()
            edited = " ".join(ws[: len(ws) // 2] + ["really"] + ws[len(ws) // 2 :])
            docs.append((10 * i + k, f"{before} {text.upper()}\n{FILLER}{edited}. {text} {text}"))
    got = found(scan_licenses(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(8)))
    assert got == {d: direct(text, notices) for d, text in docs}
    for i, (name, texts) in enumerate(notices.items()):
        for k in range(len(texts)):
            assert [n for n, _ in got[10 * i + k]].count(name) >= 3


def test_customary_wordings(spark):
    gpl = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    )
    want = {
        "Licensed under the MIT License.": ["MIT"],
        "This file is released under the MIT license": ["MIT"],
        gpl: ["GPL-3.0"],
        gpl.replace("program", "library").replace("General", "Lesser General"): ["LGPL-3.0"],
        gpl.replace("version 3", "version 2"): ["GPL-2.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
        "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["CC-BY-NC-SA-4.0"],
        "// SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "The license of the software is under the table": [],
    }
    docs = spark.createDataFrame(list(enumerate(want)), "doc_id bigint, text string")
    got = found(scan_licenses(docs))
    assert {text: [n for n, _ in got[i]] for i, text in enumerate(want)} == want


def test_odd_rows(spark):
    mit = "Released under the MIT License. "
    odd = [(1, None), (2, ""), (4, FILLER * 400), (5, "License"), (5, "License"), (6, "x " * 50_000 + mit), (7, mit * 3), (None, mit)]
    rows = scan_licenses(spark.createDataFrame(odd, "doc_id bigint, text string").selectExpr("*", "1 as pairs", "'x' as licenses", "2 as marks"))
    assert found(rows) == {1: [], 2: [], 4: [], 5: [], 6: [("MIT", 50_001)], 7: [("MIT", 1), ("MIT", 6), ("MIT", 11)], None: [("MIT", 1)]}
    assert rows.count() == 8 and scan_licenses(rows.selectExpr("doc_id", "'a b' as text").limit(0)).count() == 0
    assert names(scan_licenses(rows.selectExpr("doc_id", "'a b' as text"), {"one word": ["License"], "it's a \\ name": ["c d e"]})) == {k: set() for k in (1, 2, 4, 5, 6, 7, None)}


def test_job_finds_all_and_only_documents_with_notices(spark, sf):
    lines = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    docs = read_table(spark, sf, "documents").select("doc_id", "text").collect()
    got = names(document_licenses(spark, sf))
    assert got == {d.doc_id: {name for line, name in lines.items() if line in (d.text or "")} for d in docs}
