"""Repeated passages and byte runs against direct search over all windows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from tidemark.llm.passages import cut_repeated_passages, document_passages
from tidemark.llm.suffixes import SuffixLevels, cut_repeated_bytes, document_repeats
from tidemark.sources.readers import read_table


def covered(docs, length):
    """For each (id, symbols), which symbols stand in a window that a smaller id has."""
    least = {}
    for doc, s in docs:
        for i in range(len(s) - length + 1):
            w = s[i : i + length]
            least[w] = min(doc, least.get(w, doc))
    out = []
    for doc, s in docs:
        hit = [False] * len(s)
        for i in range(len(s) - length + 1):
            if least[s[i : i + length]] < doc:
                hit[i : i + length] = [True] * length
        out.append(hit)
    return out


def expected_bytes(docs, length):
    raw = [(d, (t or "").encode()) for d, t in docs]
    return sorted(
        (d, len(b), sum(h), sum(x and not y for x, y in zip(h, [False, *h], strict=False)), bytes(c for c, x in zip(b, h, strict=True) if not x))
        for (d, b), h in zip(raw, covered(raw, length), strict=True)
    )


def expected_words(docs, length):
    raw = [(d, tuple(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for d, t in docs]
    return sorted((d, len(w), sum(h), " ".join(x for x, y in zip(w, h, strict=True) if not y)) for (d, w), h in zip(raw, covered(raw, length), strict=True))


def made_up(seed):
    """Documents that share passages of all lengths, with copies and degenerate texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 3)))
    shared = [" ".join(word() for _ in range(rng.randint(5, 60))) for _ in range(6)]
    docs = [(i, "  ".join(rng.choice(shared) if rng.random() < 0.5 else word() for _ in range(rng.randint(0, 8)))) for i in range(40)]
    docs += [(100, docs[3][1]), (101, docs[3][1]), (101, docs[3][1]), (102, None), (103, ""), (104, "a " * 500), (105, "a " * 400), (106, shared[0] + "\n" + shared[1])]
    rng.shuffle(docs)
    return docs


def test_cut_bytes_matches_direct_search(spark):
    docs = made_up(1)
    df = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as chunk", "'x' as kept")
    for chunk_bytes, batch in ((1 << 20, 1 << 18), (700, 64)):
        got = cut_repeated_bytes(df, length=20, seed=8, chunk_bytes=chunk_bytes, batch=batch).collect()
        assert sorted(tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in got) == expected_bytes(docs, 20)


def test_cut_words_matches_direct_search(spark):
    docs = made_up(2)
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    for chunk_bytes in (1 << 20, 700):
        got = cut_repeated_passages(df, length=10, seed=4, chunk_bytes=chunk_bytes).collect()
        assert sorted(map(tuple, got)) == expected_words(docs, 10)
    assert cut_repeated_passages(df.limit(0)).count() == 0


def test_jobs_match_direct_search(spark, tiny):
    docs = [tuple(r) for r in read_table(spark, tiny, "documents").select("doc_id", "text").collect()]
    sha = lambda b: hashlib.sha256(b).hexdigest()
    assert sorted(map(tuple, document_repeats(spark, tiny).collect())) == [(*r[:4], sha(r[4])) for r in expected_bytes(docs, 50)]
    assert sorted(map(tuple, document_passages(spark, tiny).collect())) == [(*r[:3], sha(r[3].encode())) for r in expected_words(docs, 50)]


def test_ids_below_zero_come_first(spark):
    docs = [(i - 50, t) for i, t in made_up(5)]
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    got = cut_repeated_bytes(df, length=20, seed=8).collect()
    assert sorted(tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in got) == expected_bytes(docs, 20)


def test_levels_stay_few_and_remember_the_least_id():
    rng = np.random.default_rng(2)
    text = rng.integers(97, 103, 6400).astype(np.uint8)
    levels, seen = SuffixLevels(text, 4, slice_rows=50), {}
    for batch in range(64):
        places = rng.integers(0, len(text) - 3, 100)
        got = levels.add(places, np.full(100, batch - 9))
        drawn = [text[p : p + 4].tobytes() for p in places]
        for s in drawn:
            seen.setdefault(s, batch - 9)
        assert got.tolist() == [seen[s] for s in drawn]
    assert len(levels.levels) <= 8
