"""Repair the structure of damaged conversations with the fewest edits, however long they are.

A sound conversation is empty, or an optional system message followed by pairs of a user and an
assistant message. Reading one, a checker is in one of four states: at the start, or after a
system, user or assistant message. The cheapest edits are found by Hirschberg's divide and
conquer: the costs of reaching each state from the front and of finishing from it meet in the
middle of the conversation, the best crossing is kept, and both halves are solved alike. That
takes memory for one number per message, not for a table of all steps.

Messages are ordered by Spark and cut into blocks, so a conversation that fills a third of the
table is spread over many tasks. A block sums up its share of a conversation as the cost between
each pair of states; chained, these give the states at the blocks' borders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_folder

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
SOUND = (START, ASSISTANT)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLOCK_BITS = 14

# A message's kind: its role's initial (0 for others) plus 4 if it is cut short or 8 if it must go.
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_CUT, _GOES = 4, 8
# An edit from one state to the next: cost and letters (kept, given another role, deleted, after insertions).
Edit = tuple[int, str]


def _kept(state: int, role: int) -> bool:
    return (state == START and role in (SYSTEM, USER)) or (state in (SYSTEM, ASSISTANT) and role == USER) or (state == USER and role == ASSISTANT)


def _spoken_next(state: int) -> int:
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=None)
def edits(kind: int) -> dict[tuple[int, int], Edit]:
    """The cheapest edit of a message between each two states, the least letters among equals."""
    found: dict[tuple[int, int], Edit] = {}

    def offer(enter: int, leave: int, cost: int, letters: str) -> None:
        found[enter, leave] = min(found.get((enter, leave), (cost, letters)), (cost, letters))

    for enter in STATES:
        state = enter
        for inserted in range(3):
            cost, letters = inserted * INSERT, "I" * inserted
            offer(enter, state, cost + DELETE, letters + "D")
            if kind < _GOES:
                cut = TRUNCATED if kind & _CUT else 0
                offer(enter, _spoken_next(state), cost + cut + REROLE, letters + "R")
                if _kept(state, kind & 3):
                    offer(enter, kind & 3, cost + cut, letters + "K")
            state = _spoken_next(state)
    return found


def endings() -> dict[int, Edit]:
    """The cheapest way to finish soundly from each state: nothing, or insertions."""
    return {START: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}


# Cost of reaching a state, and the rank of the letters that lead there among those of all states.
Front = dict[int, tuple[int, int]]


def _advance(front: Front, steps: dict[tuple[int, int], tuple]) -> Front:
    """Carry costs and ranks over one message or one whole block."""
    best: dict[int, tuple] = {}
    for (enter, leave), (cost, letters) in steps.items():
        if enter in front:
            way = (front[enter][0] + cost, front[enter][1], letters)
            if leave not in best or way < best[leave]:
                best[leave] = way
    order = sorted(best, key=lambda q: best[q][1:])
    return {q: (best[q][0], order.index(q)) for q in order}


def _retreat(back: dict[int, int], steps: dict[tuple[int, int], tuple]) -> dict[int, int]:
    """The cost of finishing from each state before a step, given those after it."""
    out: dict[int, int] = {}
    for (enter, leave), (cost, _) in steps.items():
        if leave in back:
            out[enter] = min(out.get(enter, cost + back[leave]), cost + back[leave])
    return out


def _crossing(front: Front, back: dict[int, int]) -> int:
    """The state on the cheapest way, that with the least letters before it among equals."""
    return min((cost + back[q], rank, q) for q, (cost, rank) in front.items() if q in back)[2]


def cheapest_edits(kinds: bytes, enter: int = START, leave: int | None = None) -> list[str]:
    """The letters of the cheapest edit of each message, between two states or, without ``leave``, to a sound end."""
    if leave is None:
        front: Front = {enter: (0, 0)}
        for kind in kinds:
            front = _advance(front, edits(kind))
        leave = _crossing(front, {q: cost for q, (cost, _) in endings().items()})
    if len(kinds) < 2:
        return [edits(kinds[0])[enter, leave][1]] if kinds else []
    middle = len(kinds) // 2
    front, back = {enter: (0, 0)}, {leave: 0}
    for kind in kinds[:middle]:
        front = _advance(front, edits(kind))
    for kind in reversed(kinds[middle:]):
        back = _retreat(back, edits(kind))
    state = _crossing(front, back)
    return cheapest_edits(kinds[:middle], enter, state) + cheapest_edits(kinds[middle:], state, leave)


_short = lru_cache(maxsize=1 << 16)(cheapest_edits)


def block_costs(kinds: bytes) -> list[list[int]]:
    """``[enter, leave, cost, rank]`` for all states that a run of messages can connect."""
    out = []
    for enter in STATES:
        front: Front = {enter: (0, 0)}
        for kind in kinds:
            front = _advance(front, edits(kind))
        out += [[enter, leave, cost, rank] for leave, (cost, rank) in front.items()]
    return out


def border_states(blocks: list[list[list[int]]]) -> list[int]:
    """The states between consecutive blocks of one conversation, its start and end included."""
    steps = [{(enter, leave): (cost, rank) for enter, leave, cost, rank in block} for block in blocks]
    back = [{q: cost for q, (cost, _) in endings().items()}]
    for step in reversed(steps):
        back.append(_retreat(back[-1], step))
    states = [START]
    for step, after in zip(steps, reversed(back[:-1]), strict=True):
        states.append(_crossing(_advance({states[-1]: (0, 0)}, step), after))
    return states


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, len(batch), 1024):
            yield from batch.slice(at, 1024).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 1024, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    held, filled = [], 0
    for row in rows:
        held.append(row)
        filled += len(row.get("text") or "")
        if len(held) == size or filled > most_bytes:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, filled = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


_COSTS = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("costs", pa.list_(pa.list_(pa.int64())))])
_BORDERS = "conv_id bigint, block bigint, enter int, leave int"
_EDITED = pa.schema(
    [("conv_id", pa.int64()), ("position", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]
    + [("fault", pa.string()), ("edits", pa.string()), ("new_roles", pa.list_(pa.string())), ("cost", pa.int64())]
)
EDITED = "conv_id bigint, position bigint, turn bigint, role string, text string, fault string, edits string, new_roles array<string>, cost bigint"


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = groupby(_rows(batches), key=lambda r: (r["conv_id"], r["block"]))
    yield from _batches(({"conv_id": c, "block": b, "costs": block_costs(bytes(r["kind"] for r in own))} for (c, b), own in blocks), _COSTS, 64)


def _chain(table: pa.Table) -> pa.Table:
    rows = sorted(table.to_pylist(), key=lambda r: r["block"])
    states = border_states([r["costs"] for r in rows])
    last = len(rows) - 1
    return pa.table({
        "conv_id": pa.array([r["conv_id"] for r in rows], pa.int64()), "block": pa.array([r["block"] for r in rows], pa.int64()),
        "enter": pa.array(states[:-1], pa.int32()), "leave": pa.array([None if k == last else q for k, q in enumerate(states[1:])], pa.int32()),
    })


def _edited(own: list[dict]) -> Iterator[dict]:
    """The messages of one block of a conversation with their edits."""
    kinds, state, leave = bytes(r["kind"] for r in own), own[0]["enter"], own[0]["leave"]
    chosen = (_short if len(kinds) <= 16 else cheapest_edits)(kinds, state, leave)
    for k, (row, letters) in enumerate(zip(own, chosen, strict=True)):
        roles = []
        cost = INSERT * letters.count("I") + (DELETE if letters[-1] == "D" else TRUNCATED * (row["kind"] & _CUT > 0) + REROLE * (letters[-1] == "R"))
        for letter in letters:
            if letter in "IR":
                state = _spoken_next(state)
                roles.append(ROLES[state])
            elif letter == "K":
                state = row["kind"] & 3
                roles.append(row["role"])
        if row["ends"] and k == len(own) - 1:
            extra, tail = endings()[state]
            letters, cost = letters + tail, cost + extra
            for _ in tail:
                state = _spoken_next(state)
                roles.append(ROLES[state])
        yield {name: row.get(name) for name in _EDITED.names} | {"edits": letters, "new_roles": roles, "cost": cost}


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = groupby(_rows(batches), key=lambda r: (r["conv_id"], r["block"]))
    yield from _batches((row for _, own in blocks for row in _edited(list(own))), _EDITED)


def repair_conversations(messages: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """The cheapest edits that turn every conversation into a sound one, message by message.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored, a null role or text is one
    space, and a null ``conv_id`` is a conversation of its own. Turns order the messages, nulls first;
    rows of one turn are ordered by a hash of role and text. Keeping a message is free, another role costs 1, deleting 2,
    inserting an empty one 5, and a message left in though it is cut short 5 more. Of equally cheap
    repairs the one with the least letters wins.

    Returns the messages with their ``position`` (rising in a conversation), the first ``fault`` (blank, duplicate or
    truncated, else null), ``edits`` (I for each message inserted before or, after the last message, behind it; then K kept,
    R another role, D deleted), ``new_roles`` of the messages that come out of it, and the ``cost``. ``2**block_bits``
    messages at most are held at a time.
    """
    spark = messages.sparkSession
    folder = run_folder(spark, "conversations")
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("message", F.xxhash64("role", "text"))
    order = ["conv_id", "turn", "message"]
    # Stored once, so that positions stay the same whenever a task is repeated.
    rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("position", F.monotonically_increasing_id()).write.parquet(f"{folder}/ordered")
    rows = spark.read.parquet(f"{folder}/ordered").withColumn("block", F.shiftright("position", block_bits))

    first = rows.groupBy("conv_id", "message").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(first.withColumnRenamed("conv_id", "c").withColumnRenamed("message", "m"), F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("message") == F.col("m")), "left")
    seen = F.coalesce(F.col("position") > F.col("first"), F.lit(False))
    fault = (
        F.when(~F.col("text").rlike("[^ \\t-\\r]"), "blank").when(seen, "duplicate").when(~F.col("text").rlike("[.!?][ \\t-\\r]*\\z"), "truncated")
    )
    initial = F.element_at(F.create_map(*(F.lit(x) for pair in _INITIALS.items() for x in pair)), F.substring("role", 1, 1))
    rows = rows.withColumn("fault", fault).drop("c", "m", "first", "message")
    extra = F.when(F.col("fault") == "truncated", _CUT).when(F.col("fault").isNotNull(), _GOES).otherwise(0)
    rows = rows.withColumn("kind", F.coalesce(initial, F.lit(0)) + extra)

    spans = rows.groupBy("conv_id").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("low < high").select(F.col("conv_id").alias("c"))
    parted = rows.select("conv_id", "block", "position", "kind").join(spans, F.col("conv_id").eqNullSafe(F.col("c")), "left_semi")
    costs = parted.repartition("block").sortWithinPartitions("position").select("conv_id", "block", "kind").mapInArrow(_sum_up, "conv_id bigint, block bigint, costs array<array<bigint>>")
    borders = costs.groupBy("conv_id").applyInArrow(_chain, _BORDERS).select(F.col("conv_id").alias("c"), F.col("block").alias("b"), "enter", "leave")
    rows = rows.join(borders, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")), "left")
    rows = rows.withColumn("ends", F.col("leave").isNull()).withColumn("enter", F.coalesce("enter", F.lit(START)))
    return rows.drop("c", "b").repartition("block").sortWithinPartitions("position").mapInArrow(_repair, EDITED)


_REPORT = pa.schema(
    [("conv_id", pa.int64())] + [(n, pa.int64()) for n in ("blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)
REPORT = "conv_id bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for conv_id, own in groupby(_rows(batches), key=lambda r: r["conv_id"]):
        out = dict.fromkeys(_REPORT.names, 0) | {"conv_id": conv_id}
        digest, audit, before, begun = hashlib.sha256(), [], None, False
        for row in own:
            if row["fault"]:
                out[row["fault"]] += 1
            initial = row["role"][:1]
            out["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
            out["cost"] += row["cost"]
            before = initial
            audit.append(row["edits"])
            roles = iter(row["new_roles"])
            for letter in row["edits"]:
                if letter != "D":
                    digest.update(f"{chr(10) * begun}{next(roles)}:{'' if letter == 'I' else row['text']}".encode())
                    begun = True
        yield out | {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def repair_report(messages: DataFrame) -> DataFrame:
    """One row for each conversation: missing turns, faults, adjacent roles out of order, and its cheapest repair.

    ``gaps`` counts the turns missing between the first and last one. ``audit`` holds all edits in order, and
    ``repaired_sha256`` the digest of the repaired messages as lines ``role:text``. A digest needs its conversation in
    order, so its messages pass through one task, one at a time.
    """
    turn = F.col("turn").cast("long")
    gaps = messages.groupBy(F.col("conv_id").cast("long").alias("c")).agg(F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).alias("gaps"))
    edited = repair_conversations(messages).repartition("conv_id").sortWithinPartitions("conv_id", "position")
    report = edited.mapInArrow(lambda b: _batches(_reported(b), _REPORT), REPORT)
    return report.join(gaps, F.col("conv_id").eqNullSafe(F.col("c"))).select("conv_id", "gaps", *_REPORT.names[1:])
