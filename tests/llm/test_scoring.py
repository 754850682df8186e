"""Language-model scores against plain counting, and the filter's bounds."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm.chunks import pack
from tidemark.llm.scoring import PairCounts, _answer, document_scores, filter_part, score_texts
from tidemark.sources.readers import read_table


def tokens_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def test_counts_and_base_scores_are_exact(spark, tiny):
    docs = read_table(spark, tiny, "documents").select("doc_id", "text").collect()
    held = {d.doc_id: zlib.crc32(str(d.doc_id).encode()) % 7 == 2 for d in docs}
    counts = Counter(t for d in docs if not held[d.doc_id] for t in tokens_of(d.text))
    n, v = sum(counts.values()), len(counts)
    rows = document_scores(spark, tiny).collect()
    texts = {d.doc_id: tokens_of(d.text) for d in docs}
    assert len(rows) == len(docs)
    for r in rows:
        own = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(counts[t] > 0 for t in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own))
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_filter_reads_back_quantised_counts_within_its_bound():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 2**64, 20_000, dtype=np.uint64))
    counts = rng.integers(1, 60, len(keys))
    held = PairCounts([filter_part(keys, counts, 1 << 20)])
    levels = held.levels(keys)
    assert (levels >= np.floor(np.log2(counts)) + 1).all()
    assert (levels == np.floor(np.log2(counts)) + 1).mean() > 0.95
    assert (held.levels(rng.integers(0, 2**64, 20_000, dtype=np.uint64)) > 0).mean() < 0.05
    assert len(filter_part(keys, counts, 5000)) <= 5000


def test_every_pair_is_kept_however_many_there_are():
    keys = np.unique(np.random.default_rng(2).integers(2**63, 2**64, 300_000, dtype=np.uint64))
    ones = np.ones(len(keys), np.uint32)
    asked = pa.table({"bucket": pa.array([1], pa.int32()), "chunk": pa.array([0], pa.int32()), "keys": [pack(keys)], "counts": [ones.tobytes()]})
    levels = np.frombuffer(_answer(1, asked)["counts"][0].as_py(), np.uint8)
    assert len(levels) == len(keys) and (levels >= 1).all()


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a b A"), (3, "a b A"), (4, " \n a "), (5, "word " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "0 as score", "1 as chunk", "2 as training")
    got = score_texts(docs, F.col("doc_id") != 4).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == [1, 1, 4, 4, 2, 30_001]
    assert [r.n_known for r in got] == [1, 1, 4, 4, 2, 30_001]
    assert all(r.score <= 0 for r in got)
    assert [r.n_known for r in score_texts(docs, F.lit(False)).collect()] == [0] * 6
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
