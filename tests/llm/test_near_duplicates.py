"""Near-duplicate classes against all pairs, and the sampling's promise."""

from __future__ import annotations

import random
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from tidemark.llm.components import connected_components
from tidemark.llm.near_duplicates import _signatures, band_keys, near_duplicate_classes, one_of_each, similarity, weighted_shingles, word_weights


def classes_by_all_pairs(docs, weights, least=0.8):
    texts = pa.array([t for _, t in docs], pa.string())
    keys, weight, first, _ = weighted_shingles(texts, weights)
    bags = [(keys[a:b], weight[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    top = list(range(len(docs)))
    find = lambda i: i if top[i] == i else find(top[i])
    for i in range(len(docs)):
        for j in range(i):
            if len(bags[i][0]) and len(bags[j][0]) and similarity(bags[i], bags[j]) >= least:
                top[find(i)] = find(j)
    groups = defaultdict(list)
    for i, (d, _) in enumerate(docs):
        groups[find(i)].append(d)
    return {d: min(g) for g in groups.values() for d in g}


def made_up(seed, bases=12):
    """Groups of edited copies of random texts, with copies and odd rows."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randint(0, 4000)}"
    docs = []
    for _ in range(bases):
        base = [word() for _ in range(rng.randint(60, 300))]
        for _ in range(rng.choice([1, 2, 3, 12])):
            edited = list(base)
            for _ in range(rng.randint(0, 5)):
                edited[rng.randrange(len(edited))] = word()
            docs.append(" ".join(edited))
    docs += [None, "", " \n", "short one", "short  one", "short two", docs[0]]
    return [(i * 3, t) for i, t in enumerate(docs)]


def test_classes_match_all_pairs(spark):
    docs = made_up(5)
    df = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 as whole", "2 as class_id")
    want = classes_by_all_pairs(docs, word_weights(df))
    got = near_duplicate_classes(df).collect()
    assert {r.doc_id: r.class_id for r in got} == want and len(got) == len(docs)
    kept = one_of_each(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_empty_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "a b c"), (3, "x")], "doc_id bigint, text string")
    assert sorted(map(tuple, near_duplicate_classes(df).collect())) == [(1, 1), (1, 1), (2, 1), (3, 3)]
    assert near_duplicate_classes(df.limit(0)).count() == 0


def test_bands_agree_as_often_as_texts_are_alike():
    rng = random.Random(1)
    pairs, likeness = [], []
    for _ in range(300):
        base = [f"w{rng.randint(0, 9999)}" for _ in range(100)]
        edited = list(base)
        edited[rng.randrange(10, 90)] = "other"
        edited[rng.randrange(10, 90)] = "more"
        pairs += [" ".join(base), " ".join(edited)]
    weights = np.linspace(1, 2, 1 << 20).astype(np.float32)
    keys, weight, first, _ = weighted_shingles(pa.array(pairs), weights)
    bags = [(keys[a:b], weight[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    likeness = [similarity(bags[i], bags[i + 1]) for i in range(0, 600, 2)]
    bands = band_keys(keys, weight, first)
    agreed = (bands[0::2] == bands[1::2]).mean()
    assert abs(agreed - np.mean(np.power(likeness, 3))) < 0.04


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(1, 7)] + [(50, 51), (51, 50), (60, 60)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in got} == {i: 100 for i in range(100, 141)} | {i: 1 for i in range(1, 8)} | {50: 50, 51: 50}
    assert len(got) == 50


def test_no_link_of_a_large_group_is_lost(spark):
    """Far more texts share a long passage, and so a bucket, than are alike; a few of them are."""
    rng = random.Random(4)
    word = lambda: f"w{rng.randint(0, 4000)}"
    passage = [word() for _ in range(150)]
    docs = [passage + [word() for _ in range(60)] for _ in range(90)]
    docs += [[word() for _ in range(6)] + own[6:] for own in docs[:40:3]]
    docs = [(i, " ".join(own)) for i, own in enumerate(docs)]
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    want = classes_by_all_pairs(docs, word_weights(df))
    assert 90 == len(set(want.values()))
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(df).collect()} == want


def test_signatures_take_few_texts_at_a_time():
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(40)), "text": [f"{i} some words " * 8_000 for i in range(40)]})
    signed = list(_signatures(SimpleNamespace(value=np.ones(1 << 10, np.float32)), iter([batch])))
    assert max(map(len, signed)) <= 10 and sum(map(len, signed)) == 40
