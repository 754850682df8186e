"""Personal data against plain pattern search, and terms that give a value away."""

from __future__ import annotations

import hashlib
import re

from tidemark.llm.private_data import document_private_data, find_private_data, sanitised
from tidemark.sources.readers import read_table

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def good(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
        "card": 14 <= len(digits) <= 19 and luhn(digits),
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def plain_search(text):
    found = [(m.start(), n, f"{k}:{m.start()}:{m.end()}") for n, (k, p) in enumerate(KINDS.items()) for m in re.finditer(p, text or "") if good(k, m[0])]
    return [x[2] for x in sorted(found)]


# Invented addresses and numbers.
ODD = [
    None, "", "x@y.example_z@w.example q@@r.example a@b@c.example", "1.2.3.4.5.6.7.8 999.1.1.1 0255.1.1.1 1.2.3",
    "4111 1111-1111 1111 4111111111111112 +1 (212) 555-0100. +12 +1234567890123456", "\x01é\x03 😀 me@host.example \x01 10.0.0.1\n",
    "a." * 4000 + "@nowhere", "7" * 5000, "u@v.example " * 300,
]


def test_patterns_match_plain_search(spark, tiny):
    texts = [*ODD, *(r.text for r in read_table(spark, tiny, "documents").select("text").collect())]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "1 as base", "'x' as kind")
    for r in find_private_data(df).select("doc_id", "base").collect():
        assert [f"{s.kind}:{s.start}:{s.end}" for s in r.base] == plain_search(texts[r.doc_id]), texts[r.doc_id]


def test_terms_seen_only_beside_a_value_are_found(spark):
    # Invented people and addresses.
    texts = [f"common words here number {i} and more of the same" for i in range(60)]
    texts += ["please write to Zorblatt at zed@mail.example today", "the office of Zorblatt uses zed@mail.example for letters", "common words here from any@mail.example and more"]
    texts += [texts[-1]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r.doc_id: r for r in find_private_data(df).collect()}
    told = {d: [r.text[s.start : s.end] for s in r.spans if s.kind == "term"] for d, r in rows.items()}
    assert {d: t for d, t in told.items() if t} == {60: ["Zorblatt"], 61: ["Zorblatt"]}
    clean = {r.doc_id: r.text for r in sanitised(df).collect()}
    assert clean[60] == "please write to [TERM] at [EMAIL] today" and clean[0] == texts[0]


def test_telling_terms_are_marked_in_every_document(spark):
    # Invented people and addresses.
    one, other = "common words here and more of the same " * 5, "of the more common same and here words " * 5
    texts = [f"{one} {other} number {i}" for i in range(60)]
    texts += [f"Zorblatt came. {one} write to zed@mail.example today, Xu. {one} So said Zorblatt", f"Xu and Zorblatt: {other} the office has zed@mail.example for letters", "Nobody but ZORBLATT was here with Xu"]
    copy = " ".join(f"odd{k}" for k in range(80))
    texts += [f"{copy} me@mail.example {copy}", f"{copy} new me@mail.example {copy}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    told = {r.doc_id: [r.text[s.start : s.end] for s in r.spans if s.kind == "term"] for r in find_private_data(df).collect()}
    assert {d: t for d, t in told.items() if t} == {60: ["Zorblatt", "Xu", "Zorblatt"], 61: ["Xu", "Zorblatt"], 62: ["ZORBLATT", "Xu"]}


def test_job_digests(spark, tiny):
    texts = {r.doc_id: r.text for r in read_table(spark, tiny, "documents").select("doc_id", "text").collect()}
    rows = document_private_data(spark, tiny).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = plain_search(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(b.startswith(k) for b in base) for k in KINDS)
        assert set(base) <= set(r.spans.split(",")) | {""}


def test_repeated_and_empty_rows(spark):
    df = spark.createDataFrame([(1, "a@b.example"), (1, "a@b.example"), (1, "other"), (2, None)], "doc_id bigint, text string")
    assert sorted(str(r.text) for r in sanitised(df).collect()) == ["None", "[EMAIL]", "[EMAIL]", "other"]
    assert sanitised(df.limit(0)).count() == 0
