"""Language identification: exact gradients, held-out accuracy, and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.language import ByteTagger, document_languages, identify, in_known_language
from tidemark.sources.readers import read_table


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = ByteTagger(3, hidden=4, piece=5)
    data = rng.integers(97, 103, (5, 6)).astype(np.uint8)
    labels = np.array([0, 1, 2, 0, 1, 2])

    def loss():
        p = model.probabilities(data).astype(np.float64)
        return -np.log(p[:, labels, np.arange(6)]).mean()

    grads = model.gradients(data, labels)
    for name, weight in model.weights.items():
        flat = weight.reshape(-1)
        for k in np.argsort(-np.abs(grads[name].reshape(-1)))[:3]:
            kept, step = flat[k], 1e-2
            flat[k] = kept + step
            up = loss()
            flat[k] = kept - step
            down = loss()
            flat[k] = kept
            assert abs((up - down) / (2 * step) - grads[name].reshape(-1)[k]) < 2e-3, name


def test_held_out_accuracy(spark, sf):
    truth = read_table(spark, sf, "documents").select("doc_id", "lang")
    rows = document_languages(spark, sf).join(truth, "doc_id").where("held_out and lang_pred <> 'und'").collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    labelled = spark.createDataFrame(
        [(i, "the cat and the dog" if i % 2 else "der hund und die katze", "en" if i % 2 else "de") for i in range(20)] + [(99, None, "en"), (98, "xyz", None)],
        "doc_id bigint, text string, lang string",
    )
    docs = spark.createDataFrame(
        [(1, None), (2, ""), (3, "12 34 !?"), (4, "the dog and the cat " * 3000), (4, "the dog and the cat " * 3000), (5, "und die katze")],
        "doc_id bigint, text string",
    ).selectExpr("*", "'x' as score", "1 as lang_pred")
    rows = identify(docs, labelled, steps=60).collect()
    got = {r.doc_id: r.lang_pred for r in rows}
    assert got == {1: "und", 2: "und", 3: "und", 4: "en", 5: "de"} and len(rows) == 6
    assert identify(docs.limit(0), labelled, steps=1).count() == 0
    assert {r.lang_pred for r in identify(docs, labelled.limit(0)).collect()} == {"und"}


def test_filter_keeps_readable_documents_and_columns(spark, tiny):
    docs = read_table(spark, tiny, "documents")
    kept = in_known_language(docs)
    assert kept.columns == docs.columns
    assert kept.count() > 0.9 * docs.count()


def test_filter_drops_only_texts_without_letters(spark):
    parts = ["the cat and the dog ", "der hund und die katze ", "le chien et le chat "]
    rows = [(i, parts[i % 3] * 5, ("en", "de", "fr")[i % 3]) for i in range(30)]
    odd = [(100, "".join(p * 5 for p in parts), "en"), (101, None, "en"), (102, "12 !?", "en"), (103, parts[1] * 9, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string")
    kept = {r.doc_id: r.lang for r in in_known_language(docs).collect()}
    assert kept == {r[0]: r[2] for r in rows} | {100: "en", 103: "de"}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert in_known_language(unlabelled).count() == 32
