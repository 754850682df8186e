"""Benchmark search against a direct search for every window."""

from __future__ import annotations

import hashlib
import random
import re

from tidemark.llm.decontaminate import benchmark_leaks, find_leaks


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(docs, items, window=10):
    patterns = []
    for item, text in items:
        w = words_of(text)
        n = min(window, len(w))
        patterns += [(tuple(w[i : i + n]), str(item)) for i in range(len(w) - n + 1) if n]
    out = {}
    for doc, text in docs:
        w = words_of(text)
        hit, found = set(), set()
        for p, item in patterns:
            for i in range(len(w) - len(p) + 1):
                if tuple(w[i : i + len(p)]) == p:
                    hit.update(range(i, i + len(p)))
                    found.add(item)
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def test_matches_a_direct_search(spark):
    rng = random.Random(3)
    vocabulary = ["a", "B", "é", "x1", "it's", "ö-o"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))  # made-up text with many chance repeats
    items = [(1, text(14)), (2, text(3)), (3, None), (4, ""), (5, text(10)), (5, text(12)), (6, "one TWO, three")]
    docs = [(i, text(rng.choice([0, 1, 5, 30, 200]))) for i in range(40)]
    docs += [(50, None), (51, f"zz {items[0][1].upper()} yy {items[4][1]}"), (52, "One two three"), (53, text(2000)), (54, "!!! ...")]
    got = find_leaks(
        spark.createDataFrame([(d, t, "other") for d, t in docs], "doc_id bigint, text string, item_id string"),
        spark.createDataFrame(items, "item_id int, text string"),
    ).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == brute(docs, items)
    assert all(len(r.hit_spans) == r.n_hit for r in got)


def test_benchmark_in_blocks_gives_the_same(spark):
    rows = [(1, "a b c d e f"), (2, "x"), (1, "q"), (1, "q"), (None, "a b"), (None, "e f b c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(i, t) for i, t in enumerate(["a b", "b c", "q", "e f"])], "item_id int, text string")
    whole = sorted(tuple(map(str, r)) for r in find_leaks(docs, items).collect())
    assert len(whole) == len(rows)
    for size in (1, 2, 3):
        assert sorted(tuple(map(str, r)) for r in find_leaks(docs, items, block_items=size).collect()) == whole


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert find_leaks(docs, none).first().n_hit == 0
    assert find_leaks(docs.limit(0), none).count() == 0


def test_job_digest(spark, tiny):
    rows = benchmark_leaks(spark, tiny).collect()
    assert any(r.contaminated for r in rows) and not all(r.contaminated for r in rows)
    clean = next(r for r in rows if not r.contaminated)
    assert clean.items_sha256 == hashlib.sha256(b"").hexdigest()
