"""Date lists, bitmaps and host metric arrays against DuckDB, plus reruns and edge rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.oracle import assert_matches_oracle
from tidemark.plans import datelists as dl
from tidemark.plans import hosts as hs

ORACLE_CASES = [
    (dl.user_devices_datelist_day, dl.USER_DEVICES_DATELIST_DAY_SQL),
    (dl.user_datelist_bitmap, dl.USER_DATELIST_BITMAP_SQL),
    (dl.user_activity_flags, dl.USER_ACTIVITY_FLAGS_SQL),
    (dl.datelist_calendar_bits, dl.DATELIST_CALENDAR_BITS_SQL),
    (dl.user_browser_datelist_map, dl.USER_BROWSER_DATELIST_MAP_SQL),
    (hs.host_hits_array_day, hs.HOST_HITS_ARRAY_DAY_SQL),
    (hs.host_metric_daily_rows, hs.HOST_METRIC_DAILY_ROWS_SQL),
    (hs.host_metric_rollup, hs.HOST_METRIC_ROLLUP_SQL),
    (hs.host_metric_rollup_first_days, hs.HOST_METRIC_ROLLUP_FIRST_DAYS_SQL),
    (hs.host_monthly_totals, hs.HOST_MONTHLY_TOTALS_SQL),
    (hs.host_unique_users_arrays, hs.HOST_UNIQUE_USERS_ARRAYS_SQL),
]
IDS = [c[0].__name__ for c in ORACLE_CASES]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=IDS)
def test_against_duckdb(spark, sf, job, sql):
    assert_matches_oracle(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=IDS)
def test_against_duckdb_on_odd_rows(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_oracle(job(spark, odd), sql, odd)


def test_sequential_backfills_match_one_pass(spark, tiny):
    assert_matches_oracle(
        dl.user_devices_datelist_all_days(spark, tiny), dl.USER_DEVICES_DATELIST_ALL_DAYS_SQL, tiny
    )
    assert_matches_oracle(hs.hosts_cumulated_upsert(spark, tiny), hs.HOSTS_CUMULATED_UPSERT_SQL, tiny)


def test_bitmap_worked_examples(spark):
    # Made-up date lists as of 2023-01-31, including dates outside the window.
    rows = [
        (1, [dt.date(2023, 1, 31)]),
        (2, [dt.date(2023, 1, 25)]),
        (3, [dt.date(2023, 1, 24)]),
        (4, [dt.date(2023, 1, 1), dt.date(2023, 1, 30), dt.date(2023, 1, 31)]),
        (5, [dt.date(2022, 11, 28), dt.date(2022, 12, 31), dt.date(2023, 2, 1)]),
    ]
    df = spark.createDataFrame(rows, "user_id bigint, device_activity_datelist array<date>").selectExpr(
        "user_id", "1L AS device_id", "CAST(NULL AS STRING) AS browser_type",
        "DATE'2023-01-31' AS curr_date", "device_activity_datelist",
    )
    flags = {r.user_id: r for r in dl.activity_flags(df).collect()}
    bits = {r.user_id: r.datelist_int for r in dl.bitmaps(df).collect()}
    assert bits == {1: 2147483648, 2: 33554432, 3: 16777216, 4: 3221225474, 5: 0}
    assert [(flags[u].l31, flags[u].monthly_active, flags[u].weekly_active, flags[u].daily_active)
            for u in range(1, 6)] == [
        (1, True, True, True), (1, True, True, False), (1, True, False, False),
        (3, True, True, True), (0, False, False, False),
    ]


def test_host_step_rerun_and_month_rollover(spark, tmp_path):
    # Made-up daily counts: h1 two hits on day 1 and one on day 3; h2 four on day 3; h3 one on day 1.
    counts = spark.createDataFrame(
        [("h1", dt.date(2023, 1, 1), 2), ("h1", dt.date(2023, 1, 3), 1), ("h2", dt.date(2023, 1, 3), 4),
         ("h3", dt.date(2023, 1, 1), 1), ("h1", dt.date(2023, 2, 1), 1)],
        "host string, day date, hits bigint",
    )
    table = hs.hosts_table(spark, str(tmp_path / "hosts"))
    hs.upsert_days(table, counts, dt.date(2023, 1, 1), dt.date(2023, 1, 3))
    jan = {r.host: list(r.host_activity_datelist) for r in table.read().collect()}
    assert jan == {"h1": [2, 0, 1], "h2": [0, 0, 4], "h3": [1, 0, 0]}
    hs.step(table, counts, dt.date(2023, 1, 3))
    assert {r.host: list(r.host_activity_datelist) for r in table.read().collect()} == jan
    assert [(r.adjusted_date.day, r.value) for r in hs.rollup(table.read()).orderBy("adjusted_date").collect()] == [
        (1, 3), (2, 0), (3, 5)
    ]
    hs.step(table, counts, dt.date(2023, 2, 1))
    rows = {(r.host, r.month_start.month): list(r.host_activity_datelist) for r in table.read().collect()}
    assert rows[("h1", 2)] == [1] and rows[("h1", 1)] == [2, 0, 1]


def test_datelist_rerun_changes_nothing(spark, tmp_path, tiny):
    from tidemark.sources.readers import read_table

    act = dl.activity(read_table(spark, tiny, "web_events"), read_table(spark, tiny, "devices"))
    staged = dl.stage_activity(act, str(tmp_path / "act"))
    table = dl.datelist_table(spark, str(tmp_path / "lists"))
    day = dt.date(2023, 1, 7)
    dl.advance_to(table, staged, day)
    first = sorted(map(tuple, table.read(curr_date=day).collect()))
    dl.step(table, staged, day)
    assert sorted(map(tuple, table.read(curr_date=day).collect())) == first


def test_chains_resume_where_they_stopped(spark, tmp_path, tiny):
    from tidemark.sources.readers import read_table

    events, devices = read_table(spark, tiny, "web_events"), read_table(spark, tiny, "devices")
    staged = dl.stage_activity(dl.activity(events, devices), str(tmp_path / "act"))
    first, stop, last = dt.date(2023, 1, 1), dt.date(2023, 1, 4), dt.date(2023, 1, 8)

    resumed = dl.datelist_table(spark, str(tmp_path / "resumed"))
    dl.backfill(resumed, staged, first, stop)
    dl.backfill(resumed, staged, first, last)
    straight = dl.datelist_table(spark, str(tmp_path / "straight"))
    dl.backfill(straight, staged, first, last)
    assert sorted(map(repr, resumed.read().collect())) == sorted(map(repr, straight.read().collect()))

    counts = hs.daily_counts(events)
    a_table = hs.hosts_table(spark, str(tmp_path / "hosts_resumed"))
    hs.upsert_days(a_table, counts, first, stop)
    hs.upsert_days(a_table, counts, first, last)
    b_table = hs.hosts_table(spark, str(tmp_path / "hosts_straight"))
    hs.upsert_days(b_table, counts, first, last)
    assert sorted(map(repr, a_table.read().collect())) == sorted(map(repr, b_table.read().collect()))
    assert hs.last_processed_day(a_table) == last
