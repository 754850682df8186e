"""Device history, as-of hits, late hits and user groups: worked examples, laws, and the same questions in SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_matches_oracle
from tidemark.operators.joins import join_as_of
from tidemark.plans import audience, deliveries, devices, players
from tidemark.sources.tables import KeyViolation, PeriodTable

D = dt.date
JOBS = [
    (devices.device_history_scd2, devices.DEVICE_HISTORY_SCD2_SQL),
    (devices.web_hits_device_as_of, devices.WEB_HITS_DEVICE_AS_OF_SQL),
    (devices.web_traffic_subtotals, devices.WEB_TRAFFIC_SUBTOTALS_SQL),
    (audience.user_growth_accounting, audience.USER_GROWTH_ACCOUNTING_SQL),
    (audience.host_weekly_active_users, audience.HOST_WEEKLY_ACTIVE_USERS_SQL),
    (audience.host_sessions_by_entry_page, audience.HOST_SESSIONS_BY_ENTRY_PAGE_SQL),
    (deliveries.host_daily_hits_restated, deliveries.HOST_DAILY_HITS_RESTATED_SQL),
    (deliveries.host_arrays_late_hits_upsert, deliveries.HOST_ARRAYS_LATE_HITS_UPSERT_SQL),
    (players.teammate_pair_records, players.TEAMMATE_PAIR_RECORDS_SQL),
]


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, tiny, job, sql):
    assert_matches_oracle(job(spark, tiny), sql, tiny)


def events(spark, rows):
    """Hits of ``(user_id, device_id, host, event_time, url)``."""
    rows = [(url, None, user, device, host, time) for user, device, host, time, url in rows]
    return spark.createDataFrame(rows, "url string, referrer string, user_id bigint, device_id bigint, host string, event_time string")


def registrations(spark, rows):
    """Registrations of ``(device_id, day, browser, version)``."""
    schema = "device_id bigint, registered_on date, browser_type string, browser_version_major int, browser_version_minor int, browser_version_patch int, os_type string, os_version_major int"
    return spark.createDataFrame([(i, day, browser, version, None, None, "os", None) for i, day, browser, version in rows], schema)


def test_each_hit_gets_its_latest_earlier_registration(spark):
    known = registrations(spark, [(1, D(2023, 1, 2), "old", 1), (1, D(2023, 1, 2), "old", 1), (1, D(2023, 1, 5), None, 2), (2, D(2023, 1, 9), "late", 1)])
    hits = events(spark, [
        (7, 1, "h", "2023-01-01 23:59:59", "/"), (7, 1, "h", "2023-01-02 00:00:00", "/"), (7, 1, "h", "2023-01-04 10:00:00.5", "/"),
        (7, 1, "h", "2023-01-04 10:00:00.5", "/"), (7, 1, None, "2023-01-05T00:00:00", "/"), (7, 1, "h", "2023-02-20 01:00:00", "/"),
        (None, 2, "h", "2023-01-08 01:00:00", "/"), (7, None, "h", "2023-01-08 01:00:00", "/"), (7, 3, "h", "2023-01-08 01:00:00", "/"), (7, 1, "h", "no time", "/"),
    ])
    got = sorted(((r.device_id or 0, str(r.event_ts), r.registered_on, r.browser_type, r.browser_version_major) for r in devices.hits_with_device(hits, known).collect()), key=repr)
    first, second = D(2023, 1, 2), D(2023, 1, 5)
    assert got == [
        (0, "2023-01-08 01:00:00", None, None, None),
        (1, "2023-01-01 23:59:59", None, None, None),
        (1, "2023-01-02 00:00:00", first, "old", 1),
        (1, "2023-01-04 10:00:00.500000", first, "old", 1),
        (1, "2023-01-04 10:00:00.500000", first, "old", 1),
        (1, "2023-01-05 00:00:00", second, None, 2),
        (1, "2023-02-20 01:00:00", second, None, 2),
        (2, "2023-01-08 01:00:00", None, None, None),
        (3, "2023-01-08 01:00:00", None, None, None),
    ]


def test_a_busy_key_is_spread_over_partitions(spark):
    """One device has all hits with a device and as many hits have none; no partition gets most of either."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        left = spark.range(4000).selectExpr("if(id % 2 = 0, 1L, null) as k", "date_add(date'2023-01-01', cast(id % 59 as int)) as day", "id")
        right = spark.createDataFrame([(1, D(2022, 12, 1), "x")], "k bigint, since date, v string")
        joined = join_as_of(left, right, "k", "day", "since")
        sizes = [n for n in joined.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()]
        assert sum(sizes) == 4000 and max(sizes) < 1300
        assert joined.where("v = 'x'").count() == 2000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_device_history_covers_every_day_once(spark):
    known = registrations(spark, [
        (1, D(2023, 1, 1), "a", 1), (1, D(2023, 1, 1), "a", 1), (1, D(2023, 1, 10), "a", 1), (1, D(2023, 1, 20), "a", None),
        (1, D(2023, 1, 21), "a", None), (1, D(2023, 2, 1), "a", 1), (1, D(2023, 3, 1), "later", 9), (2, D(2023, 2, 28), None, None),
    ])
    runs = devices.registration_runs(known, D(2023, 2, 28)).select("device_id", "browser_type", "browser_version_major", "start_date", "end_date").collect()
    assert sorted(map(tuple, runs), key=lambda r: (r[0], r[3])) == [
        (1, "a", 1, D(2023, 1, 1), D(2023, 1, 19)),
        (1, "a", None, D(2023, 1, 20), D(2023, 1, 31)),
        (1, "a", 1, D(2023, 2, 1), D(2023, 2, 28)),
        (2, None, None, D(2023, 2, 28), D(2023, 2, 28)),
    ]


def test_device_histories_of_two_dates_stay_apart(spark, tiny, tmp_path):
    early, late = D(2023, 1, 31), D(2023, 2, 28)
    for day in (early, late, early):
        devices.device_history_scd2(spark, tiny, day, str(tmp_path / "history"))
    table = PeriodTable(spark, str(tmp_path / "history"), devices.DEVICE_HISTORY, ["curr_date"])
    assert table.stored_partitions() == [(early,), (late,)]
    rows = table.read(curr_date=early)
    assert rows.count() and rows.where(f"end_date > date'{early}'").count() == 0
    with pytest.raises(KeyViolation):
        table.write_partition(rows.unionAll(rows), keys=["device_id", "start_date"], curr_date=early)


def test_subtotals_keep_a_missing_browser_apart(spark):
    known = registrations(spark, [(1, D(2023, 1, 1), "b", 1)])
    hits = events(spark, [(7, 1, "h", "2023-01-02 00:00:00", "/"), (7, None, "h", "2023-01-02 00:00:00", "/"), (8, 1, "h", "2023-02-02 00:00:00", "/")])
    rows = devices.traffic_subtotals(devices.hits_with_device(hits, known)).collect()
    by_browser = {(r.browser_type, r.all_browsers): (r.hits, r.users) for r in rows if r.all_months and not r.all_hosts}
    assert by_browser == {("b", False): (2, 2), (None, False): (1, 1), (None, True): (3, 2)}
    assert len(rows) == 3 + (2 + 3 + 2) + (2 + 1 + 2) + 1


def test_growth_groups(spark):
    """One user who comes, stays, leaves and returns, one who was only there before, and one who comes last."""
    days = {1: ["2023-01-02", "2023-01-03", "2023-01-07"], 2: ["2022-12-20", "2022-12-28"], 3: ["2023-01-08"], 4: ["2022-12-31"]}
    hits = events(spark, [(user, None, None, f"{day} 10:00:00", "/") for user, own in days.items() for day in own * 2])
    got = [tuple(r)[1:] for r in audience.growth_accounting(hits, D(2023, 1, 1), D(2023, 1, 8)).orderBy("day").collect()]
    assert got == [
        (0, 0, 0, 1, 1), (1, 0, 0, 0, 2), (0, 1, 0, 0, 2), (0, 0, 0, 1, 2),
        (0, 0, 0, 0, 3), (0, 0, 0, 0, 3), (0, 0, 1, 0, 2), (1, 0, 0, 1, 2),
    ]


def test_entry_page_is_the_first_and_least(spark):
    hits = events(spark, [
        (1, None, "h", "2023-01-01 10:00:00", "/b?x"), (1, None, "h", "2023-01-01 10:00:00", "/a"), (1, None, "h", "2023-01-01 10:30:00", "/c"),
        (1, None, "h", "2023-01-01 11:00:01", "/c"), (2, None, "h", "2023-01-01 11:00:01", "/c?y=1"), (2, None, "g", "2023-01-01 11:00:02", "/d"),
    ])
    got = audience.sessions_by_entry_page(hits).collect()
    assert sorted(map(tuple, got)) == [("g", "/d", 1), ("h", "/a", 1), ("h", "/c", 2)]


def arrivals(spark, rows):
    t = lambda day, hour=12: dt.datetime(2023, *day, hour)
    return spark.createDataFrame(
        [(hit, user, host, t(happened) if happened else None, t(arrived)) for hit, user, host, happened, arrived in rows],
        "hit_id bigint, user_id bigint, host string, hit_time timestamp_ntz, arrived_at timestamp_ntz",
    )


LATE = [
    (1, 1, "h", (1, 31), (1, 31)), (2, 1, "h", (1, 31), (2, 2)), (2, 1, "h", (1, 31), (2, 3)), (3, 1, "h", (1, 31), (2, 2)),
    (4, 1, "h", (2, 1), (1, 31)), (5, 1, "H", (2, 1), (2, 1)), (6, None, "h", (2, 1), (2, 1)), (7, 1, None, (2, 1), (2, 1)), (8, 1, "h", None, (2, 1)),
]


def test_counts_are_restated_when_hits_become_known(spark):
    restated = deliveries.restated_counts(arrivals(spark, LATE)).persist()
    assert sorted(map(tuple, restated.collect())) == [
        ("H", D(2023, 2, 1), D(2023, 2, 1), 1, 1), ("h", D(2023, 1, 31), D(2023, 1, 31), 1, 1),
        ("h", D(2023, 1, 31), D(2023, 2, 2), 2, 3), ("h", D(2023, 2, 1), D(2023, 1, 31), 1, 1),
    ]
    assert sorted(map(tuple, deliveries.counts_as_known(restated, D(2023, 2, 1)).collect())) == [
        ("H", D(2023, 2, 1), 1), ("h", D(2023, 1, 31), 1), ("h", D(2023, 2, 1), 1),
    ]


def test_late_hits_correct_stored_days_and_reruns_change_nothing(spark, tmp_path):
    table = deliveries.arrays_table(spark, str(tmp_path / "arrays"))
    deliveries.upsert_arrivals(table, deliveries.restated_counts(arrivals(spark, LATE[:1] + LATE[4:6])))
    restated = deliveries.restated_counts(arrivals(spark, LATE))
    deliveries.upsert_arrivals(table, restated)
    tell = lambda: {(r.host, r.month_start.month): ([(i + 1, n) for i, n in enumerate(r.host_activity_datelist) if n], len(r.host_activity_datelist), r.updated_on) for r in table.read().collect()}
    want = {("h", 1): ([(31, 3)], 31, D(2023, 2, 2)), ("h", 2): ([(1, 1)], 28, D(2023, 1, 31)), ("H", 2): ([(1, 1)], 28, D(2023, 2, 1))}
    assert tell() == want
    # An old run once more must not take back what later ones added.
    deliveries.upsert_arrival(table, deliveries.news_by_month(restated), D(2023, 1, 31), D(2023, 1, 1))
    assert tell() == want


def test_teammates_are_paired_once(spark):
    rows = [
        ("m1", 0, "b", 1), ("m1", 0, "a", 0), ("m1", 0, "a", 0), ("m1", 1, "c", 0), ("m2", 1, "a", 0), ("m2", 1, "b", None), ("m2", 1, "B", 0),
        ("m3", None, "a", 1), ("m3", None, "b", 1), ("m4", 0, "a", 0), ("m4", 0, "b", 0), ("m4", 1, "a", 1), ("m4", 1, "b", 1),
    ]
    got = players.teammate_pairs(spark.createDataFrame(rows, "match_id string, team_id int, player_gamertag string, did_win int"))
    assert sorted(map(tuple, got.collect())) == [("B", "a", 1, 0, 0.0), ("B", "b", 1, 0, 0.0), ("a", "b", 3, 2, 2 / 3)]
