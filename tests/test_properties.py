"""Properties over generated inputs: incremental equals backfill, bitmaps decode, order independence."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.plans import actors as a
from tidemark.plans import datelists as dl
from tidemark.plans import hits as h

SCHEMA = "actor string, actorid string, film string, year int, votes int, rating float, filmid string"


def _random_credits(spark, seed: int, first: int = 1970, last: int = 1977):
    # Made-up credits: a few actors with gap years, unrated films, renames and repeated rows.
    rng = random.Random(seed)
    rows = []
    for n in range(6):
        name = f"Actor {n}"
        for year in range(first, last + 1):
            if rng.random() < 0.35:
                continue
            if rng.random() < 0.2:
                name = name + " Jr"
            for f in range(rng.randint(1, 3)):
                rating = None if rng.random() < 0.15 else rng.choice([5.5, 6.0, 6.5, 7.0, 7.5, 8.0, 8.5, 9.0])
                rows.append((name, f"a{n}", f"film {year}-{f}", year, 10, rating, f"t{n}{year}{f}"))
    rows += rows[: len(rows) // 10]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_incremental_history_equals_backfill_every_year(spark, tmp_path, seed):
    films = _random_credits(spark, seed)
    first, last = 1970, 1977
    staged = a.stage_credits(films, str(tmp_path / "credits"))
    actors = a.actors_table(spark, str(tmp_path / "actors"))
    a.backfill(actors, staged, first, last)
    history = a.history_table(spark, str(tmp_path / "history"))
    start = min(r[0] for r in staged.select(F.min("year")).collect())
    history.write_partition(a.scd2_runs(a.yearly_states(staged, start), start), current_year=start)
    states = a.yearly_states(staged, last)
    for year in range(start + 1, last + 1):
        a.history_step(history, actors, year)
        got = sorted(map(tuple, history.read(current_year=year).collect()), key=repr)
        want = sorted(map(tuple, a.scd2_runs(states, year).collect()), key=repr)
        assert got == want, year
    # the one-pass table of every as-of copy equals the chained history, year by year
    every = a.history_all_years(states, start, last)
    for year in range(start + 1, last + 1):
        got = sorted(map(tuple, history.read(current_year=year).collect()), key=repr)
        one_pass = sorted(map(tuple, every.where(F.col("current_year") == year).collect()), key=repr)
        assert got == one_pass, year
    # runs of one actor never overlap and cover each year from the first credit exactly once
    runs = history.read(current_year=last).collect()
    covered: dict = {}
    for r in runs:
        for y in range(r.start_year, r.end_year + 1):
            assert (r.actorid, y) not in covered
            covered[(r.actorid, y)] = True
    firsts = {r.actorid: r.f for r in staged.groupBy("actorid").agg(F.min("year").alias("f")).collect()}
    assert set(covered) == {(k, y) for k, f in firsts.items() for y in range(f, last + 1)}
    # the stored snapshots agree with the one-pass states
    snap = {(r.actorid, r.current_year): (r.quality_class, r.is_active) for r in actors.read().collect()}
    one_pass = {(r.actorid, r.year): (r.quality_class, r.is_active) for r in states.collect()}
    assert snap == one_pass


def test_bitmap_decodes_to_the_window(spark, sf):
    from tidemark.sources.readers import read_table

    day = dt.date(2023, 2, 28)
    lists = dl.datelists_as_of(dl.activity(read_table(spark, sf, "web_events"), read_table(spark, sf, "devices")), day)
    decoded = dl.bitmaps(lists).select(
        *dl.KEY,
        F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(30)), lambda age: F.when(
                F.col("datelist_int").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), 31 - age)) != 0,
                F.date_sub(F.lit(day), age),
            )),
            lambda d: d.isNotNull(),
        ).alias("decoded"),
    )
    expected = lists.select(
        *dl.KEY,
        F.filter(dl.LIST, lambda d: F.datediff(F.lit(day), d) <= 30).alias("window"),
    )
    joined = decoded.join(expected, [decoded[k].eqNullSafe(expected[k]) for k in dl.KEY])
    assert joined.count() == lists.count() > 0
    assert joined.where(F.array_sort("decoded") != F.array_sort("window")).count() == 0


def test_results_do_not_depend_on_order_or_partitions(spark, sf):
    from tidemark.sources.readers import read_table

    events = read_table(spark, sf, "web_events")
    shuffled = events.repartition(13).sortWithinPartitions(F.rand(7))
    for fn in (h.user_sessions, h.active_users, h.top_pages, h.referrer_breakdown):
        a_rows = sorted(map(repr, map(tuple, fn(events).collect())))
        b_rows = sorted(map(repr, map(tuple, fn(shuffled).collect())))
        assert a_rows == b_rows, fn.__name__


def _python_wall_time(text):
    import re as _re

    if text is None or not _re.fullmatch(r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?", text):
        return None
    base, _, frac = text.replace("T", " ").partition(".")
    try:
        value = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return value + dt.timedelta(microseconds=int((frac + "000000")[:6])) if frac else value


def _python_minutes(text):
    import re as _re

    if text is None:
        return None
    if _re.fullmatch(r"\d+:\d+", text):
        m, s = text.split(":")
        return int(m) + int(s) / 60.0
    if _re.fullmatch(r"\d+", text):
        return float(int(text))
    return None


def test_parsers_match_plain_python_on_generated_text(spark):
    from tidemark.functions.expressions import clock_minutes, wall_time

    # Made-up time and minute strings: well-formed, out-of-range, truncated and junk.
    rng = random.Random(11)
    times, minutes = [None, "", "not-a-time", "2023-02-30 10:00:00", "2023-01-01T24:00:00"], [None, "", "-", "1:2:3"]
    for _ in range(300):
        y, mo, d = rng.randint(2020, 2024), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 24), rng.randint(0, 60), rng.randint(0, 60)
        sep = rng.choice([" ", "T", "  ", "t"])
        frac = rng.choice(["", "." + str(rng.randint(0, 999999)).zfill(6), "." + str(rng.randint(0, 9))])
        times.append(f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}")
        minutes.append(rng.choice([f"{rng.randint(0, 60)}:{rng.randint(0, 59):02d}", str(rng.randint(0, 60)),
                                   f" {rng.randint(0, 9)}", f"{rng.randint(0, 9)}.5", "DNP"]))
    got_t = [r[0] for r in spark.createDataFrame([(t,) for t in times], "t string").select(wall_time("t")).collect()]
    assert got_t == [_python_wall_time(t) for t in times]
    got_m = [r[0] for r in spark.createDataFrame([(m,) for m in minutes], "m string").select(clock_minutes("m")).collect()]
    assert got_m == [_python_minutes(m) for m in minutes]
