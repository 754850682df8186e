"""The filter audit against applying every order of the filters to plain lists."""

from __future__ import annotations

import random
import re
from itertools import permutations

from tidemark.llm.filter_audit import document_failures, interaction_audit

DOCS = "doc_id bigint, source string, text string, n int, part string"
LABELS = "doc_id bigint, quality int, toxic int"


def failed(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    out = set()
    if len(words) < 50:
        out.add("A")
    if 100 * len(set(words)) < 65 * len(words):
        out.add("B")
    if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text):
        out.add("C")
    if re.search(r"[#$%&*|]", text):
        out.add("D")
    return out | ({"E"} if earlier else set())


def plain_audit(docs, labels):
    last = float("inf")
    facts = []
    for i, source, text, *_ in docs:
        own = last if i is None else i
        earlier = any((t or "") == (text or "") and (last if j is None else j) < own for j, _, t, *_ in docs)
        quality, toxic = labels.get(i, (0, 0))
        facts.append((source or "", failed(text or "", earlier), quality == 1, toxic == 1))
    rows = {}
    for part in {f[0] for f in facts}:
        own = [f for f in facts if f[0] == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [f for f in left if letter in f[1]]
                left = [f for f in left if letter not in f[1]]
                total[letter] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in f[1] for f in own) - len(gone), sum(f[1] == {letter} for f in own),
                    sum(f[2] for f in gone), sum(f[3] for f in gone),
                ]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {k: tuple(v) for k, v in rows.items()}


def made_up(rng, number):
    """Invented texts that fail every mix of filters, with copies across sources and odd rows."""
    texts = [None, "", " \n\t", "É" * 60, "|"]
    for _ in range(number):
        few = rng.random() < 0.3
        words = [f"{'W' if rng.random() < 0.2 else 'w'}{rng.randint(0, 12 if few else 5000)}" for _ in range(rng.choice([3, 49, 50, 51, 90]))]
        texts.append(rng.choice([" ", "\x0b", "\r\n"]).join(words) + rng.choice(["", "", " $", " x"]))
    rows = [(i, rng.choice(["a", "b", None, ""]), rng.choice(texts)) for i in rng.sample(range(-50, 400), 150)]
    return [(*r, 0, "x") for r in [*rows, rows[0], (None, "a", texts[-1]), (None, "a", texts[-1]), (None, "b", "only here")]]


def test_matches_applying_every_order(spark):
    rng = random.Random(3)
    docs = made_up(rng, 40)
    labels = {d[0]: (rng.choice([0, 1, None]), rng.choice([0, 0, 1, None])) for d in docs if d[0] is not None and rng.random() < 0.6}
    failures = document_failures(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(i, *v) for i, v in labels.items()], LABELS))
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in interaction_audit(failures, "ABCDE").collect()}
    assert got == plain_audit(docs, labels)


def test_no_documents(spark):
    failures = document_failures(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert interaction_audit(failures, "ABCDE").count() == 0
