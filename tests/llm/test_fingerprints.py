"""Fingerprints: edited texts, neighbours, and what likeness measures."""

from __future__ import annotations

import hashlib

from tidemark.llm.fingerprints import as_text, document_fingerprints, fingerprints, likeness, next_ids, with_edited_text
from tidemark.sources.readers import read_table


def test_job_edits_and_tells_edited_from_other_texts(spark, tiny):
    texts = {r.doc_id: r.text for r in read_table(spark, tiny, "documents").select("doc_id", "text").collect()}
    order = sorted(texts, reverse=True)
    rows = document_fingerprints(spark, tiny).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    by_text = {}
    for r in rows:
        text = texts[r.doc_id]
        after = texts[order[(order.index(r.doc_id) + 1) % len(order)]]
        half = len(text) // 2
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
        assert by_text.setdefault(text, r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    long_ = [r for r in rows if r.n_chars > 600]
    assert sum(r.near_edited > r.near_next for r in long_) > 0.95 * len(long_)


def test_order_and_repeats_count(spark):
    words = [f"w{i}" for i in range(400)]
    swapped = words[200:] + words[:200]
    df = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(swapped)), (3, "a b " * 50), (4, "a b " * 2), (5, None), (6, "")], "id int, text string")
    prints = fingerprints(df, "id")
    pairs = prints.alias("a").join(prints.selectExpr("id as other", "slots as theirs"), how="cross")
    near = {(r.id, r.other): r.near for r in pairs.select("id", "other", likeness("slots", "theirs").alias("near")).collect()}
    assert near[1, 1] == 1 and near[5, 6] == 1
    assert 0.3 < near[1, 2] < 0.75
    assert near[3, 4] < 0.3
    assert {len(r.t) for r in prints.select(as_text("slots").alias("t")).collect()} == {256}


def test_neighbours_across_ranges(spark):
    ids = [3, 10, 11, 500_000, 500_001, 9_000_000]
    df = spark.createDataFrame([(i, "x") for i in ids], "doc_id bigint, text string")
    got = {r.doc_id: r.next_id for r in next_ids(df).collect()}
    assert got == {i: ids[k - 1] for k, i in enumerate(ids)}
    wide = [-(2**63), -5, *range(0, 900, 7), 2**40, 2**63 - 1]
    df = spark.createDataFrame([(i, "x") for i in wide], "doc_id bigint, text string")
    for per_range in (10, 1000):
        got = {r.doc_id: r.next_id for r in next_ids(df, per_range).collect()}
        assert got == {i: wide[k - 1] for k, i in enumerate(wide)}
    odd = spark.createDataFrame([(1, None), (1, None), (2, "é😀xyz")], "doc_id bigint, text string")
    assert {(r.doc_id, r.edited) for r in with_edited_text(odd).collect()} == {(1, ""), (2, "é😀x")}
    assert with_edited_text(odd.limit(0)).count() == 0
