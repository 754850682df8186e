"""Near-duplicate vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np

from tidemark.llm.embeddings import choose_pivots, nearest_pivots, near_duplicate_vectors, unit

SCHEMA = "vec_id bigint, label int, embedding array<float>, node int, size string"


def by_all_pairs(rows, least=0.93):
    top = {k: k for k in range(len(rows))}
    links = dict.fromkeys(top, 0)
    find = lambda k: k if top[k] == k else find(top[k])
    usable = lambda v: bool(v) and None not in v and np.isfinite(v).all() and any(v)
    for i, (_, a, v, *_) in enumerate(rows):
        for j, (_, b, w, *_) in enumerate(rows[:i]):
            if a is not None and a == b and usable(v) and usable(w) and len(v) == len(w):
                x, y = np.float32(v).astype(float), np.float32(w).astype(float)
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= least:
                    links[i] += 1
                    links[j] += 1
                    top[find(i)] = find(j)
    least_id = {}
    for k in top:
        least_id[find(k)] = min(least_id.get(find(k), rows[k][0]), rows[k][0])
    return sorted((rows[k][0], links[k], least_id[find(k)]) for k in top)


def made_up(seed):
    """Groups of noisy copies, one of them large, with exact copies and odd vectors."""
    rng = np.random.default_rng(seed)
    vectors = []
    for size in [90, *rng.integers(1, 9, 60)]:
        centre = rng.normal(size=32)
        vectors += [(centre + rng.normal(size=32) * rng.choice([0.05, 0.15, 0.25])).tolist() for _ in range(size)]
    vectors += [vectors[0]] * 40 + [[2 * x for x in vectors[0]], [0.0] * 32, [-0.0] * 32, None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0]]
    vectors += [[1.0, 2.0], [1.0, 2.1], [3.0], [4.0], [-4.0], [3e38, 3e38], [1e-38, 1e-38]]
    labels = rng.choice([0, 0, 0, 1], len(vectors)).tolist()
    labels[5] = labels[-1] = None
    order = rng.permutation(len(vectors)).tolist()
    return [(k * 7 - 100, labels[i], vectors[i], 0, "") for k, i in enumerate(order)]


def test_matches_all_pairs(spark):
    rows = made_up(4)
    df = spark.createDataFrame(rows, SCHEMA)
    want = by_all_pairs(rows)
    assert sorted(map(tuple, near_duplicate_vectors(df).collect())) == want
    assert sorted(map(tuple, near_duplicate_vectors(df, block_rows=16).collect())) == want


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_are_rarely_missed():
    """Pairs exactly at the threshold, the hardest ones."""
    rng = np.random.default_rng(1)
    a = unit(rng.normal(size=(4000, 64)))
    b = rng.normal(size=(4000, 64))
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * unit(b - (a * b).sum(1, keepdims=True) * a)
    pivots = choose_pivots(rng.normal(size=(3000, 64)), 1024, 64)
    near = [nearest_pivots(x, pivots) for x in (a, b)]
    shared = (near[0][:, :, None] == near[1][:, None, :]).any(axis=(1, 2))
    assert shared.mean() > 0.99
