"""Web-hit reports against DuckDB, approximate reports against exact counts, edge rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.oracle import assert_matches_oracle, duckdb_rows
from tidemark.plans import hits as h

ORACLE_CASES = [
    (h.daily_hits_per_host, h.DAILY_HITS_PER_HOST_SQL),
    (h.ingest_web_events, h.INGEST_WEB_EVENTS_SQL),
    (h.referrer_domain_breakdown, h.REFERRER_DOMAIN_BREAKDOWN_SQL),
    (h.top_pages_per_host, h.TOP_PAGES_PER_HOST_SQL),
    (h.heavy_user_days, h.HEAVY_USER_DAYS_SQL),
    (h.sessionize_web_events, h.SESSIONIZE_WEB_EVENTS_SQL),
    (h.session_stats_per_host, h.SESSION_STATS_PER_HOST_SQL),
    (h.dau_wau_mau_by_day, h.DAU_WAU_MAU_BY_DAY_SQL),
    (h.user_retention_cohorts, h.USER_RETENTION_COHORTS_SQL),
    (h.daily_active_keys, h.DAILY_ACTIVE_KEYS_SQL),
    (h.browser_mix_daily, h.BROWSER_MIX_DAILY_SQL),
    (h.device_registry_conflicts, h.DEVICE_REGISTRY_CONFLICTS_SQL),
]
IDS = [c[0].__name__ for c in ORACLE_CASES]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=IDS)
def test_against_duckdb(spark, sf, job, sql):
    assert_matches_oracle(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=IDS)
def test_against_duckdb_on_odd_rows(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_oracle(job(spark, odd), sql, odd)


def test_distinct_users_within_error(spark, sf):
    got = {(r.host, r.day): r.users for r in h.approx_distinct_users_per_host_day(spark, sf).collect()}
    _, rows = duckdb_rows(
        f"SELECT host, ts::DATE, count(DISTINCT user_id) FROM {h.HITS_SQL} x "
        "WHERE ts IS NOT NULL AND user_id IS NOT NULL AND host IS NOT NULL GROUP BY 1, 2",
        sf,
    )
    assert len(got) == len(rows)
    for host, day, exact in rows:
        assert abs(got[(host, day)] - exact) <= 0.05 * exact


def test_top_hosts_cover_heavy_hitters(spark, sf):
    got = {r.host: r.hits for r in h.approx_top_hosts(spark, sf).collect()}
    _, rows = duckdb_rows(
        "SELECT host, count(*) FROM web_events WHERE user_id IS NOT NULL AND host IS NOT NULL GROUP BY 1", sf
    )
    total = sum(n for _, n in rows)
    exact = dict(rows)
    assert len(got) <= 20
    for host, n in rows:
        if n > 0.02 * total:
            assert host in got
    for host, n in got.items():
        assert abs(n - exact[host]) <= 0.005 * total


def test_session_gap_edges(spark):
    # Made-up hits for one user: exactly 30 minutes continues, 30 minutes + 1 microsecond splits.
    rows = [
        ("/a", None, 1, 1, "h1", "2023-01-01 10:00:00"),
        ("/b", None, 1, 1, "h2", "2023-01-01T10:30:00"),
        ("/c", None, 1, 1, "h1", "2023-01-01 11:00:00.000001"),
        ("/c", None, 1, 1, "h1", "2023-01-01 11:00:00.000001"),
        ("/d", None, 1, 1, None, "2023-01-01 23:59:59"),
        ("/e", None, 1, 1, "h3", "2023-01-02 00:10:00"),
        ("/f", None, 2, 1, "h1", "not-a-time"),
    ]
    df = spark.createDataFrame(rows, "url string, referrer string, user_id bigint, device_id bigint, host string, event_time string")
    got = sorted((r.session_start, r.hits, r.distinct_hosts) for r in h.user_sessions(df).collect())
    assert got == [
        (dt.datetime(2023, 1, 1, 10, 0), 2, 2),
        (dt.datetime(2023, 1, 1, 11, 0, 0, 1), 1, 1),
        (dt.datetime(2023, 1, 1, 23, 59, 59), 2, 1),
    ]


def test_reloading_replaces_clean_days_and_quarantine(spark, sf, tmp_path):
    from tidemark.sources.readers import read_table

    events = read_table(spark, sf, "web_events")
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    h.load_hits(events, clean, quarantine)
    first = (spark.read.parquet(clean).count(), spark.read.parquet(quarantine).count())
    h.load_hits(events, clean, quarantine)
    assert (spark.read.parquet(clean).count(), spark.read.parquet(quarantine).count()) == first
    bad = spark.read.parquet(quarantine)
    assert first[1] > 0 and set(events.columns) <= set(bad.columns)
    from tidemark.functions.expressions import wall_time

    assert bad.where(wall_time("event_time").isNotNull()).count() == 0


def test_a_corrected_file_leaves_no_quarantined_rows(spark, tmp_path):
    from tidemark.plans.hits import load_hits
    from tidemark.sources.schemas import RAW_SCHEMAS

    raw, clean, quarantine = (str(tmp_path / name) for name in ("raw.csv", "clean", "quarantine"))
    left = []
    for time in ("not a time", "2023-01-01 00:00:00"):  # a made-up hit, first broken and then corrected
        (tmp_path / "raw.csv").write_text(f"/,,1,1,h,{time}\n")
        load_hits(spark.read.schema(RAW_SCHEMAS["web_events"]).csv(raw), clean, quarantine)
        left.append(spark.read.schema("url string, source_id bigint").parquet(quarantine).count())
    assert left == [1, 0] and spark.read.parquet(clean).count() == 1
