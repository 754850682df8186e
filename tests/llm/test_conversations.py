"""Conversation repair against trying every edit, and odd rows. All messages are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tidemark.llm import conversations
from tidemark.llm.conversations import cheapest_edits, endings, repair_conversations, repair_report

SCHEMA = "conv_id bigint, turn int, role string, text string, position string, edits int"
BLANK = re.compile(r"[\x20\x09-\x0D]*\Z")


def by_search(rows):
    """Cheapest and then least letters, by Dijkstra over (message, roles so far), with what comes out."""
    heap = [(0, "", 0, "", ())]
    done = set()
    while heap:
        cost, letters, at, last, out = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return cost, letters, out
        if (at, last) in done:
            continue
        done.add((at, last))
        speaker = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + conversations.INSERT, letters + "I", at, speaker[0], (*out, f"{speaker}:")))
        if at == len(rows):
            continue
        role, text, fault = rows[at]
        heapq.heappush(heap, (cost + conversations.DELETE, letters + "D", at + 1, last, out))
        if fault not in ("blank", "duplicate"):
            cost += conversations.TRUNCATED * (fault == "truncated")
            heapq.heappush(heap, (cost + conversations.REROLE, letters + "R", at + 1, speaker[0], (*out, f"{speaker}:{text}")))
            if role and last + role[0] in ("s", "u", "su", "ua", "au"):
                heapq.heappush(heap, (cost, letters + "K", at + 1, role[:1], (*out, f"{role}:{text}")))


def plain_report(rows):
    seen, judged, turns = set(), [], {r[0] for r in rows if r[0] is not None}
    for _, role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        fault = "blank" if BLANK.match(text) else "duplicate" if (role, text) in seen else None if re.search(r"[.!?][\x20\x09-\x0D]*\Z", text) else "truncated"
        seen.add((role, text))
        judged.append((role, text, fault))
    cost, letters, out = by_search(judged)
    roles = [r[0][:1] for r in judged]
    counts = [sum(r[2] == f for r in judged) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *counts, illegal, cost, letters, hashlib.sha256("\n".join(out).encode()).hexdigest())


def made_up(rng, size):
    texts = ["Yes.", "No!", "why?", "cut off", "", " \n", None, "Fine. ", "One.", "Two.", "Three.", "Four"]
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, ""]
    return [(turn, rng.choice(roles), rng.choice(texts) if rng.random() < 0.6 else f"{rng.random()}.") for turn in sorted(rng.sample(range(size * 2), size))]


def test_matches_trying_every_edit(spark):
    rng = random.Random(8)
    talks = {i: made_up(rng, rng.choice([1, 2, 3, 6, 9, 40])) for i in range(-20, 120)}
    talks[7] = [(None, "user", "Hello.")]
    talks[8] = [(0, "system", "Be kind."), (1, "user", "Hello."), (1, "user", "Hello."), (5, "assistant", "Hi.")]
    rows = [(i, *r, "x", 1) for i, own in talks.items() for r in own]
    rng.shuffle(rows)
    got = {r[0]: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: plain_report(own) for i, own in talks.items()}
    assert got[8][:7] == (3, 0, 1, 0, 1, 2, "KKDK")


@pytest.mark.parametrize("costs", [(1, 2, 5, 5), (3, 4, 1, 2), (1, 1, 1, 1), (2, 9, 3, 0)])
def test_least_letters_at_any_costs(monkeypatch, costs):
    """With cheap insertions too, which the usual costs never choose."""
    for name, cost in zip(("REROLE", "DELETE", "INSERT", "TRUNCATED"), costs, strict=True):
        monkeypatch.setattr(conversations, name, cost)
    conversations.edits.cache_clear()
    rng = random.Random(sum(costs))
    for _ in range(300):
        rows = [(rng.choice(["system", "user", "assistant", "tool"]), "t", rng.choice([None, None, "truncated", "blank"])) for _ in range(rng.randint(0, 9))]
        kinds = bytes({"s": 1, "u": 2, "a": 3}.get(r[0], 0) + {"truncated": 4, "blank": 8}.get(fault, 0) for r, _, fault in rows)
        letters = cheapest_edits(kinds)
        state = 0
        for kind, own in zip(kinds, letters, strict=True):
            for letter in own:
                state = state if letter == "D" else kind & 3 if letter == "K" else conversations._spoken_next(state)
        assert "".join(letters) + endings()[state][1] == by_search(rows)[1]
    conversations.edits.cache_clear()


def test_a_conversation_over_many_blocks(spark):
    """Blocks of four messages give the same repair as one block."""
    rng = random.Random(2)
    rows = [(1, *r, "x", 1) for r in made_up(rng, 150)] + [(i, *r, "x", 1) for i in (None, 2, 3) for r in made_up(rng, 5)]
    df = spark.createDataFrame(rows, SCHEMA)
    tell = lambda out: sorted(((r.conv_id or 0, r.turn, r.edits, tuple(r.new_roles), r.cost) for r in out.collect()))
    assert tell(repair_conversations(df, block_bits=2)) == tell(repair_conversations(df))


def test_no_messages(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
