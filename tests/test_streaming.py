"""Streaming jobs: final results equal their batch counterparts, and restarts change nothing."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches_oracle
from tidemark.plans import datelists, hits
from tidemark.streaming import hits as sh
from tidemark.streaming import medals as sm

ORACLE_CASES = [
    (sh.stream_host_daily_hits, hits.DAILY_HITS_PER_HOST_SQL),
    (sh.stream_dedup_web_events, hits.INGEST_WEB_EVENTS_SQL),
    (sh.stream_sessionize, hits.SESSIONIZE_WEB_EVENTS_SQL),
    (sh.stream_user_datelist, datelists.USER_DEVICES_DATELIST_DAY_SQL),
    (sm.stream_medal_counts, sm.STREAM_MEDAL_COUNTS_SQL),
]
IDS = [c[0].__name__ for c in ORACLE_CASES]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=IDS)
def test_final_result_equals_batch(spark, sf, job, sql):
    assert_matches_oracle(job(spark, sf), sql, sf)


def test_restart_from_checkpoint_counts_nothing_twice(spark, sf, tmp_path):
    from tidemark.streaming.sinks import read_stream

    folder = str(tmp_path / "host_hits")
    table = sh.host_daily_hits_stream(read_stream(spark, sf, "web_events"), folder)
    first = sorted(map(tuple, spark.read.parquet(table).collect()))
    sh.host_daily_hits_stream(read_stream(spark, sf, "web_events"), folder)
    assert sorted(map(tuple, spark.read.parquet(table).collect())) == first


def test_replayed_batch_appends_nothing(spark, sf, tmp_path):
    from pyspark.sql import functions as F

    from tidemark.functions.expressions import wall_time
    from tidemark.sources.readers import read_table
    from tidemark.streaming.sinks import append_new

    rows = read_table(spark, sf, "web_events").withColumn("event_ts", wall_time("event_time")).where(
        "event_ts IS NOT NULL"
    ).withColumn("event_date", F.to_date("event_ts"))
    path = str(tmp_path / "clean")
    append_new(rows, path, sh.CLEAN_SCHEMA, sh.RAW, partition_by="event_date")
    n = spark.read.parquet(path).count()
    append_new(rows, path, sh.CLEAN_SCHEMA, sh.RAW, partition_by="event_date")
    assert spark.read.parquet(path).count() == n


def test_watermarked_hours_are_final_counts(spark, sf):
    from tests.oracle import duckdb_rows

    got = {(r.host, r.hour_start): r.hits for r in sh.stream_host_hits_watermarked(spark, sf).collect()}
    _, rows = duckdb_rows(
        f"SELECT host, date_trunc('hour', ts), count(*) FROM {hits.HITS_SQL} h "
        "WHERE ts IS NOT NULL AND user_id IS NOT NULL AND host IS NOT NULL GROUP BY 1, 2",
        sf,
    )
    exact = {(h, t): n for h, t, n in rows}
    assert got and all(exact[k] == v for k, v in got.items())


def test_late_hits_merge_and_extend_stored_sessions(spark, tmp_path):
    import datetime as dt

    from tidemark.plans.hits import user_sessions
    from tidemark.sources.schemas import RAW_SCHEMAS
    from tidemark.streaming.hits import sessionize_stream

    # Made-up hits arriving as two files, one micro-batch each. The second file carries a
    # late hit that bridges two stored sessions of user 7, a repeat of a stored hit, and a
    # hit two days later that opens a new session.
    cols = RAW_SCHEMAS["web_events"]
    first = [("/a", None, 7, 1, "h1", "2023-01-01 10:00:00"), ("/b", None, 7, 1, "h2", "2023-01-01 10:50:00"),
             ("/z", None, 8, 1, "h1", "2023-01-01 09:00:00")]
    second = [("/c", None, 7, 1, "h3", "2023-01-01 10:25:00"), ("/a", None, 7, 1, "h1", "2023-01-01 10:00:00"),
              ("/d", None, 7, 1, "h1", "2023-01-03 08:00:00")]
    src = str(tmp_path / "src")
    spark.createDataFrame(first, cols).coalesce(1).write.parquet(f"{src}/b1")
    spark.createDataFrame(second, cols).coalesce(1).write.parquet(f"{src}/b2")
    stream = spark.readStream.schema(cols).option("maxFilesPerTrigger", 1).option(
        "pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").parquet(src)
    table = sessionize_stream(stream, str(tmp_path / "job"))
    got = sorted((r.user_id, r.session_start, r.session_end, r.hits, r.distinct_hosts)
                 for r in spark.read.parquet(table).collect())
    expected = sorted((r.user_id, r.session_start, r.session_end, r.hits, r.distinct_hosts)
                      for r in user_sessions(spark.createDataFrame(first + second, cols)).collect())
    assert got == expected
    assert (7, dt.datetime(2023, 1, 1, 10, 0), dt.datetime(2023, 1, 1, 10, 50), 3, 3) in got
