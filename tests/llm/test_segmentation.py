"""Sampled segmentations: exact round trips, distinct samples, and probabilities by enumeration."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tidemark.llm.segmentation import Batch, Vocabulary, decode, encode, model_path, sample
from tidemark.sources.readers import read_table


@pytest.fixture(scope="module")
def vocabulary():
    with open(model_path(), "rb") as f:
        return Vocabulary(f.read())


def test_round_trip(spark, tiny):
    odd = [(-1, None), (-2, ""), (-3, " "), (-4, "\n\n a  b\n"), (-5, "▁ é 漢字 😀\x00"), (-6, "x" * 5000), (-7, "a\tb "), (-1, None)]
    docs = read_table(spark, tiny, "documents").select("doc_id", "text").unionAll(spark.createDataFrame(odd, "doc_id bigint, text string"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    coded = encode(docs, model_path(), samples=3).cache()
    for r in decode(coded, model_path()).collect():
        assert r.text == texts[r.doc_id]
    rows = coded.collect()
    for doc, n in Counter(r.doc_id for r in rows if r.doc_id >= 0).items():
        own = [tuple(r.pieces) for r in rows if r.doc_id == doc]
        assert len(set(own)) == n == 3
    assert all(r.log_probability <= 1e-9 and r.log_inclusion <= 1e-9 for r in rows)
    again = encode(docs.repartition(3), model_path(), samples=3).collect()
    key = lambda r: (r.doc_id, r["sample"], tuple(r.pieces))
    assert sorted(map(key, again)) == sorted(map(key, rows))
    assert encode(docs.limit(0), model_path()).count() == 0


def test_samples_follow_the_probabilities(vocabulary):
    n = 20_000
    keys = np.random.default_rng(4).integers(0, 2**63, n).astype(np.uint64)
    drawn = list(sample(vocabulary, ["the of"] * n, keys, 2))
    p = {tuple(s[0].tolist()): np.exp(s[1]) for d in drawn for s in d}
    assert sum(p.values()) == pytest.approx(1, abs=0.02)
    ones = Counter(tuple(d[0][0].tolist()) for d in drawn)
    twos = Counter(tuple(d[1][0].tolist()) for d in drawn)
    for path, chance in sorted(p.items(), key=lambda x: -x[1])[:6]:
        assert ones[path] / n == pytest.approx(chance, abs=0.015)
        second = sum(q * chance / (1 - q) for other, q in p.items() if other != path)
        assert twos[path] / n == pytest.approx(second, abs=0.015)


def test_all_segmentations_of_a_short_text(vocabulary):
    (all_,) = sample(vocabulary, ["ab"], np.array([7], np.uint64), 50)
    paths = {tuple(s[0].tolist()) for s in all_}
    assert len(paths) == len(all_) < 50
    assert sum(np.exp(s[1]) for s in all_) == pytest.approx(1)
    assert all(s[2] == pytest.approx(0, abs=1e-9) for s in all_)


def test_words_that_end_alike_share_a_lattice(vocabulary):
    text = "nation station ration, ération née"
    lattice = Batch(vocabulary, [text, text[::-1], text], np.arange(3, dtype=np.uint64)).lattice
    rests = {f" {w}"[i:] for t in (text, text[::-1]) for w in t.split() for i in range(len(w) + 1)}
    assert len(np.unique(lattice.start)) == len(rests)
