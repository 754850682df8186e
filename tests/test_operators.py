"""Operators on their own: size-checked broadcast, duplicate reports, greatest-row dedup, sessions."""

from __future__ import annotations

import datetime as dt

from tidemark.operators.dedup import duplicate_key_report, keep_greatest
from tidemark.operators.joins import broadcast_if_small, is_small, join_lookup
from tidemark.operators.sessions import sessionize


def test_broadcast_only_within_the_bound(spark, tmp_path):
    # Made-up fact and lookup rows.
    fact = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    spark.createDataFrame([(1, "x"), (2, "y")], "k int, name string").write.parquet(str(tmp_path / "lookup"))
    lookup = spark.read.parquet(str(tmp_path / "lookup"))
    assert is_small(lookup) and not is_small(lookup, 1)
    assert "Hint broadcast" in broadcast_if_small(lookup)._jdf.queryExecution().logical().toString()
    assert "Hint broadcast" not in broadcast_if_small(lookup, 1)._jdf.queryExecution().logical().toString()
    assert sorted(map(tuple, join_lookup(fact, lookup, "k", max_bytes=1).collect())) == [(1, "a", "x"), (2, "b", "y")]


def test_duplicate_report_counts_rows_and_variants(spark):
    # Made-up rows: key 1 stored three times as two variants (NULLs equal), key 2 once.
    df = spark.createDataFrame([(1, None), (1, None), (1, "z"), (2, "q")], "k int, v string")
    got = [tuple(r) for r in duplicate_key_report(df, ["k"]).collect()]
    assert got == [(1, 3, 2)]


def test_keep_greatest_orders_nulls_lowest_and_ignores_input_order(spark):
    # Made-up rows for one key: the greatest by (score, then tie) survives; NULL scores lose.
    rows = [(1, None, "a"), (1, 5, "b"), (1, 5, "c"), (1, 3, "z"), (2, None, "n")]
    df = spark.createDataFrame(rows, "k int, score int, tie string")
    for variant in (df, df.repartition(5).orderBy("tie")):
        got = sorted(tuple(r) for r in keep_greatest(variant, ["k"], ["score"]).collect())
        assert got == [(1, 5, "c"), (2, None, "n")]


def test_sessions_of_hits_without_user_time_or_host(spark):
    # Made-up hits: hosts count only where user and time are known, and a missing host is none.
    at = lambda minute: dt.datetime(2023, 1, 1, 10, minute)
    rows = [(1, at(0), "a"), (1, at(20), "b"), (1, at(45), None), (1, None, "a"), (2, at(5), None), (None, at(0), "a"), (None, at(10), "b")]
    hits = spark.createDataFrame(rows, "user_id int, event_ts timestamp_ntz, host string")
    got = sorted(map(tuple, sessionize(hits, ["user_id"]).collect()), key=str)
    assert got == sorted([(1, at(0), at(45), 3, 2), (1, None, None, 1, 0), (2, at(5), at(5), 1, 0), (None, at(0), at(10), 2, 0)], key=str)
