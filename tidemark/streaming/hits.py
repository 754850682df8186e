"""Streaming jobs over site hits: per-host daily counts, deduplicated ingest, sessions,
per-key activity date lists and watermarked hourly counts.

Each job reads ``web_events`` as a stream with its declared schema, keeps its
progress in a checkpoint and writes through an idempotent sink, so a stopped job
restarts from its checkpoint with no row lost or counted twice: call it again with the
same ``state`` folder, where it keeps its checkpoint and tables. Except for the
watermarked hourly counts, no job drops late rows: a hit arriving days after its
time still updates its own day, session or list.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.expressions import wall_time
from tidemark.operators.sessions import sessionize
from tidemark.plans.datelists import KEY, datelists_as_of
from tidemark.plans.hits import SPAN_END, parse_hits, site_hits
from tidemark.session import run_folder
from tidemark.sources.schemas import parse_schema
from tidemark.sources.tables import rebalance
from tidemark.sources.readers import read_table
from tidemark.streaming.sinks import append_new, merge_into, read_stream, run_available, write_batch

RAW = ["url", "referrer", "user_id", "device_id", "host", "event_time"]

HOST_DAY_SCHEMA = "host string, day date, hits bigint"


def host_daily_hits_stream(events: DataFrame, folder: str) -> str:
    """Keep ``<folder>/counts`` (host, day, hits) current; returns the table path.

    The aggregation runs in update mode without a watermark, so its state keeps every
    (host, day) and late hits still count; each micro-batch's running totals replace
    the stored rows of their keys, rewriting only the days they touch.
    """
    table = f"{folder}/counts"
    counts = site_hits(events).groupBy("host", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("hits")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch, table, HOST_DAY_SCHEMA, ["host", "day"], partition_by="day")

    run_available(counts.writeStream.outputMode("update").foreachBatch(sink), f"{folder}/checkpoint")
    return table


def stream_host_daily_hits(spark: SparkSession, source_dir: str, state: str | None = None) -> DataFrame:
    """Hits per host and day kept current by a stream."""
    events = read_stream(spark, source_dir, "web_events")
    table = host_daily_hits_stream(events, state or run_folder(spark, "stream_host_daily_hits"))
    return spark.read.schema(HOST_DAY_SCHEMA).parquet(table).select("host", "day", "hits")


CLEAN_SCHEMA = (
    "user_id bigint, device_id bigint, host string, url string, referrer string, event_time string, "
    "event_ts timestamp_ntz, event_date date"
)


def dedup_ingest_stream(events: DataFrame, folder: str) -> str:
    """Append each micro-batch's new distinct rows to ``<folder>/hits`` by event date.

    A row repeating one stored by an earlier batch is dropped by comparing it with
    the stored rows of its date (the raw time text is kept for that comparison).
    Rows whose time does not parse go whole to ``<folder>/quarantine/batch=<id>``.
    """
    table = f"{folder}/hits"
    quarantine = f"{folder}/quarantine"

    def sink(batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("event_ts", wall_time("event_time")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(b.where(F.col("event_ts").isNull()).select(*RAW), quarantine, batch_id)
            clean = b.where(F.col("event_ts").isNotNull()).withColumn("event_date", F.to_date("event_ts"))
            append_new(clean, table, CLEAN_SCHEMA, RAW, partition_by="event_date")
        finally:
            b.unpersist()

    run_available(events.writeStream.foreachBatch(sink), f"{folder}/checkpoint")
    return table


def stream_dedup_web_events(spark: SparkSession, source_dir: str, state: str | None = None) -> DataFrame:
    """Distinct parsed hits appended by a stream, with a quarantine."""
    events = read_stream(spark, source_dir, "web_events")
    table = dedup_ingest_stream(events, state or run_folder(spark, "stream_dedup_web_events"))
    return spark.read.schema(CLEAN_SCHEMA).parquet(table).select(
        "user_id", "device_id", "host", "url", "referrer", "event_ts", "event_date"
    )


SESSION_SCHEMA = (
    "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, hits bigint, "
    "distinct_hosts bigint, user_bucket int"
)
USER_BUCKETS = 64
STAGED_HITS_SCHEMA = (
    "url string, referrer string, user_id bigint, device_id bigint, host string, event_time string, "
    "event_ts timestamp_ntz, day date, user_bucket int"
)


def sessionize_stream(events: DataFrame, folder: str, gap_minutes: int = 30) -> str:
    """Maintain ``<folder>/sessions`` as hits arrive; returns the table path.

    Each micro-batch appends its new distinct hits to ``<folder>/hits`` (by day) and
    recomputes only the sessions the new hits can change. For each user the range is
    the new hits' span widened by the gap, extended to cover every stored session
    overlapping it; stored sessions outside that range are separated from everything
    inside it by more than the gap, so they stay as they are. Only the days of the
    range are read back, and only the touched user buckets are rewritten. A late hit
    can therefore extend, join or split sessions, and a replayed batch rewrites the
    same rows.
    """
    spark = events.sparkSession
    hits_table = f"{folder}/hits"
    sessions_table = f"{folder}/sessions"
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)).cast("int")
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = (
            parse_hits(batch)
            .where(F.col("user_id").isNotNull())
            .withColumn("user_bucket", bucket)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        try:
            append_new(parsed, hits_table, STAGED_HITS_SCHEMA, RAW, partition_by="day")
            span = parsed.groupBy("user_id", "user_bucket").agg(
                (F.min("event_ts") - gap).alias("lo"), (F.max("event_ts") + gap).alias("hi")
            )
            ranges = span
            stored = _stored_sessions(spark, sessions_table)
            if stored is not None:
                overlapping = stored.join(span.select("user_id", "lo", "hi"), "user_id").where(
                    (F.col("session_end") >= F.col("lo")) & (F.col("session_start") <= F.col("hi"))
                )
                reach = overlapping.groupBy("user_id").agg(
                    F.min("session_start").alias("s_lo"), F.max("session_end").alias("s_hi")
                )
                ranges = span.join(reach, "user_id", "left").select(
                    "user_id",
                    "user_bucket",
                    F.least("lo", F.coalesce("s_lo", "lo")).alias("lo"),
                    F.greatest("hi", F.coalesce("s_hi", "hi")).alias("hi"),
                )
            ranges = ranges.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                bounds = ranges.agg(F.min(F.to_date("lo")).alias("a"), F.max(F.to_date("hi")).alias("b")).first()
                if bounds.a is None:
                    return
                in_range = (
                    spark.read.schema(STAGED_HITS_SCHEMA)
                    .parquet(hits_table)
                    .where(F.col("day").between(F.lit(bounds.a), F.lit(bounds.b)))
                    .join(ranges.select("user_id", "lo", "hi"), "user_id")
                    .where(F.col("event_ts").between(F.col("lo"), F.col("hi")))
                )
                recomputed = sessionize(in_range, ["user_id"], "event_ts", "host", gap_minutes).withColumn(
                    "user_bucket", bucket
                )
                _replace_sessions(spark, sessions_table, stored, ranges, recomputed)
            finally:
                ranges.unpersist()
        finally:
            parsed.unpersist()

    run_available(events.writeStream.foreachBatch(sink), f"{folder}/checkpoint")
    return sessions_table


def _stored_sessions(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.schema(SESSION_SCHEMA).parquet(table)
    except AnalysisException:
        return None


def _replace_sessions(
    spark: SparkSession, table: str, stored: DataFrame | None, ranges: DataFrame, recomputed: DataFrame
) -> None:
    """Swap the stored sessions inside each user's range for the recomputed ones, rewriting
    only the touched user buckets (dynamic partition overwrite)."""
    fresh = recomputed.select(*parse_schema(SESSION_SCHEMA).fieldNames())
    if stored is None:
        out = fresh
    else:
        touched = stored.join(ranges.select("user_bucket").distinct(), "user_bucket", "left_semi")
        r = ranges.select("user_id", "lo", "hi").alias("r")
        inside = (
            (F.col("s.user_id") == F.col("r.user_id"))
            & (F.col("s.session_end") >= F.col("r.lo"))
            & (F.col("s.session_start") <= F.col("r.hi"))
        )
        kept = touched.alias("s").join(r, inside, "left_anti")
        out = kept.unionByName(fresh)
    (
        rebalance(out, "user_bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("user_bucket")
        .parquet(table)
    )


def stream_sessionize(spark: SparkSession, source_dir: str, state: str | None = None) -> DataFrame:
    """User sessions kept current by a stream, late hits included."""
    events = read_stream(spark, source_dir, "web_events")
    table = sessionize_stream(events, state or run_folder(spark, "stream_sessionize"))
    return spark.read.schema(SESSION_SCHEMA).parquet(table).select(
        "user_id", "session_start", "session_end", "hits", "distinct_hosts"
    )


ACTIVE_DAY_SCHEMA = "user_id bigint, device_id bigint, browser_type string, day date"


def active_days_stream(events: DataFrame, devices: DataFrame, folder: str) -> str:
    """Append each (user, device, browser) key's new active days to ``<folder>/days``, by day.

    Hits are matched to the static device registrations. The stream keeps no state: a batch is compared
    with the stored rows of its own days only, and lists of days are built when they are read.
    """
    table = f"{folder}/days"
    registrations = devices.where(F.col("device_id").isNotNull()).select("device_id", "browser_type").distinct()
    hits = parse_hits(events).where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
    active = hits.join(registrations, "device_id").select(*KEY, "day")

    def sink(batch: DataFrame, batch_id: int) -> None:
        days = batch.distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            append_new(days, table, ACTIVE_DAY_SCHEMA, [*KEY, "day"], partition_by="day")
        finally:
            days.unpersist()

    run_available(active.writeStream.foreachBatch(sink), f"{folder}/checkpoint")
    return table


def stream_user_datelist(spark: SparkSession, source_dir: str, day: dt.date = SPAN_END, state: str | None = None) -> DataFrame:
    """Per-key active date lists kept current by a stream."""
    events = read_stream(spark, source_dir, "web_events")
    devices = read_table(spark, source_dir, "devices")
    table = active_days_stream(events, devices, state or run_folder(spark, "stream_user_datelist"))
    return datelists_as_of(spark.read.schema(ACTIVE_DAY_SCHEMA).parquet(table), day)


def hourly_hits_stream(events: DataFrame, folder: str, lateness: str = "2 hours") -> str:
    """Hits per host and hour, each hour written once the watermark passes it.

    Rows later than ``lateness`` behind the newest time seen are dropped, which
    bounds the state to the open hours. The file sink commits each batch exactly once.
    """
    table = f"{folder}/hourly"
    # Watermarks need an instant; the wall time is read in the session time zone and
    # the hour bounds are turned back into wall times on output.
    hits = (
        site_hits(events)
        .withColumn("event_instant", F.col("event_ts").cast("timestamp"))
        .withWatermark("event_instant", lateness)
    )
    hourly = hits.groupBy("host", F.window("event_instant", "1 hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("hits")
    ).select(
        "host",
        F.col("window.start").cast("timestamp_ntz").alias("hour_start"),
        F.col("window.end").cast("timestamp_ntz").alias("hour_end"),
        "hits",
    )
    writer = hourly.writeStream.outputMode("append").format("parquet").option("path", table)
    run_available(writer, f"{folder}/checkpoint")
    return table


def stream_host_hits_watermarked(spark: SparkSession, source_dir: str, state: str | None = None) -> DataFrame:
    """Hits per host and hour, each hour written once a two-hour watermark passes."""
    events = read_stream(spark, source_dir, "web_events")
    table = hourly_hits_stream(events, state or run_folder(spark, "stream_host_hits_watermarked"))
    return spark.read.schema("host string, hour_start timestamp_ntz, hour_end timestamp_ntz, hits bigint").parquet(table)
