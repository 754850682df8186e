"""Web hits: loading, per-host and per-user reports, sessions and active-user counts.

``web_events`` stores wall-clock times as text. A row counts only when its text
parses (:func:`tidemark.functions.expressions.wall_time`); its day is the date of
that wall time. Hits arrive out of order and some days late, which no report here
depends on.

Every report is a partial aggregate or a window whose partitions are bounded by
the time span rather than by hit volume, so a crawler holding a large share of the
rows does not pile its rows into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.expressions import referrer_domain, url_path, wall_time
from tidemark.operators.sessions import sessionize
from tidemark.session import run_folder
from tidemark.sources.readers import read_table
from tidemark.sources.schemas import WEB_EVENTS_CLEAN
from tidemark.sources.tables import PeriodTable, rebalance

# The span the site-hit reports cover, first and last day inclusive.
SPAN_START = dt.date(2023, 1, 1)
SPAN_END = dt.date(2023, 2, 28)


def parse_hits(events: DataFrame) -> DataFrame:
    """Rows whose time parses, with ``event_ts`` (wall time, no zone shift) and ``day``."""
    return (
        events.withColumn("event_ts", wall_time("event_time"))
        .where(F.col("event_ts").isNotNull())
        .withColumn("day", F.to_date("event_ts"))
    )


def site_hits(events: DataFrame) -> DataFrame:
    """Parsed rows with a user and a host: the hits counted by the host reports."""
    return parse_hits(events).where(F.col("user_id").isNotNull() & F.col("host").isNotNull())


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "web_events")


# DuckDB form of the parsing rule, shared by the SQL statements of the results below.
HITS_SQL = r"""
(SELECT *, CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
                THEN try_cast(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS ts
 FROM web_events)
"""

# ---------------------------------------------------------------- per host and day


def hits_per_host_day(events: DataFrame) -> DataFrame:
    return site_hits(events).groupBy("host", "day").agg(F.count(F.lit(1)).cast("bigint").alias("hits"))


def daily_hits_per_host(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hits per host and day."""
    return hits_per_host_day(_events(spark, source_dir))


DAILY_HITS_PER_HOST_SQL = f"""
SELECT host, ts::DATE AS day, count(*)::BIGINT AS hits
FROM {HITS_SQL} h WHERE ts IS NOT NULL AND user_id IS NOT NULL AND host IS NOT NULL
GROUP BY host, ts::DATE
"""


def distinct_users_per_host_day(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per host and day (HyperLogLog++, relative error ``rsd``)."""
    return site_hits(events).groupBy("host", "day").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users")
    )


def approx_distinct_users_per_host_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct users per host and day."""
    return distinct_users_per_host_day(_events(spark, source_dir))


def busiest_hosts(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hosts with most rows carrying a user and a host, and their counts.

    Counting is exact: a partial aggregate per task folds even the heaviest host to
    one row before the shuffle, and ``orderBy().limit()`` keeps a top-k per task.
    """
    rows = events.where(F.col("user_id").isNotNull() & F.col("host").isNotNull())
    counts = rows.groupBy("host").agg(F.count(F.lit(1)).cast("bigint").alias("hits"))
    return counts.orderBy(F.desc("hits"), F.asc("host")).limit(k)


def approx_top_hosts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty busiest hosts and their hit counts."""
    return busiest_hosts(_events(spark, source_dir))


# ---------------------------------------------------------------- loading


def load_hits(events: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Store clean hits by day and set aside rows whose time does not parse.

    Clean rows are the distinct raw rows (all six columns, NULL equal to NULL) whose
    time parses. They are written with dynamic partition overwrite, so a reload
    replaces only the days it carries. Unparseable rows go whole to the quarantine,
    by source file.
    """
    clean = (
        events.dropDuplicates()
        .withColumn("event_ts", wall_time("event_time"))
        .where(F.col("event_ts").isNotNull())
        .select(
            "user_id", "device_id", "host", "url", "referrer", "event_ts",
            F.to_date("event_ts").alias("event_date"),
        )
    )
    (
        rebalance(clean, "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(clean_path)
    )
    # Unparseable rows stay whole, tagged with the file they came from; reloading a file
    # replaces that file's quarantined rows instead of adding them again.
    bad = events.where(wall_time("event_time").isNull()).select(
        *events.columns,
        F.col("_metadata.file_path").alias("source_file"),
        F.xxhash64(F.col("_metadata.file_path")).alias("source_id"),
    )
    (
        bad.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_id")
        .parquet(quarantine_path)
    )
    # An overwrite without rows leaves old ones, so files that have been corrected are emptied by name.
    schema = T.StructType([*events.schema.fields, T.StructField("source_file", T.StringType()), T.StructField("source_id", T.LongType())])
    quarantine = PeriodTable(events.sparkSession, quarantine_path, schema, ["source_id"])
    stored = [source_id for (source_id,) in quarantine.stored_partitions()]
    files = events.groupBy(F.xxhash64(F.col("_metadata.file_path")).alias("source_id")).agg(F.max(wall_time("event_time").isNull()).alias("bad"))
    for row in files.where(~F.col("bad") & F.col("source_id").isin(stored)).collect() if stored else []:
        quarantine.write_partition(events.sparkSession.createDataFrame([], schema), source_id=row.source_id)


def ingest_web_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store distinct parsed hits by day, quarantining rows whose time does not parse."""
    folder = run_folder(spark, "web_events_clean")
    load_hits(_events(spark, source_dir), f"{folder}/hits", f"{folder}/quarantine")
    return spark.read.schema(WEB_EVENTS_CLEAN).parquet(f"{folder}/hits").select(
        "user_id", "device_id", "host", "url", "referrer", "event_ts", "event_date"
    )


INGEST_WEB_EVENTS_SQL = f"""
SELECT user_id, device_id, host, url, referrer, ts AS event_ts, ts::DATE AS event_date
FROM (SELECT *, CASE WHEN regexp_full_match(event_time, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?')
                     THEN try_cast(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS ts
      FROM (SELECT DISTINCT * FROM web_events))
WHERE ts IS NOT NULL
"""

# ---------------------------------------------------------------- traffic sources and pages


def referrer_breakdown(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("host").isNotNull()).dropDuplicates()
    return rows.groupBy("host", referrer_domain("referrer").alias("referrer_domain")).agg(
        F.count(F.lit(1)).cast("bigint").alias("hits")
    )


def referrer_domain_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct hits per host and referring domain."""
    return referrer_breakdown(_events(spark, source_dir))


REFERRER_DOMAIN_BREAKDOWN_SQL = """
SELECT host,
       CASE WHEN strpos(referrer, '://') > 0
            THEN lower(regexp_extract(referrer, '://([^/?:]*)', 1)) END AS referrer_domain,
       count(*)::BIGINT AS hits
FROM (SELECT DISTINCT * FROM web_events WHERE host IS NOT NULL)
GROUP BY 1, 2
"""


def top_pages(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most requested paths of each host, ties by path.

    The ``row_number() <= k`` filter plans as a window group limit, which keeps at
    most ``k`` rows per host in each task before the shuffle.
    """
    rows = events.where(F.col("host").isNotNull()).dropDuplicates()
    counts = rows.groupBy("host", url_path("url").alias("path")).agg(
        F.count(F.lit(1)).cast("bigint").alias("hits")
    )
    w = Window.partitionBy("host").orderBy(F.desc("hits"), F.asc("path"))
    ranked = counts.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= k).select("host", "position", "path", "hits")


def top_pages_per_host(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most requested paths of each host."""
    return top_pages(_events(spark, source_dir))


TOP_PAGES_PER_HOST_SQL = """
SELECT host, position, path, hits FROM (
  SELECT host, path, hits,
         (row_number() OVER (PARTITION BY host ORDER BY hits DESC, path ASC))::INTEGER AS position
  FROM (SELECT host, split_part(url, '?', 1) AS path, count(*)::BIGINT AS hits
        FROM (SELECT DISTINCT * FROM web_events WHERE host IS NOT NULL) GROUP BY 1, 2))
WHERE position <= 10
"""

# ---------------------------------------------------------------- users


def heavy_users(events: DataFrame, threshold: int = 100) -> DataFrame:
    """User-days with more than ``threshold`` hits, with the distinct hosts hit that day."""
    rows = parse_hits(events).where(F.col("user_id").isNotNull())
    per_host = rows.groupBy("user_id", "day", "host").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_host.groupBy("user_id", "day")
        .agg(
            F.sum("n").cast("bigint").alias("hits"),
            F.count("host").cast("bigint").alias("distinct_hosts"),
        )
        .where(F.col("hits") > threshold)
    )


def heavy_user_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """User-days with more than 100 hits, with their distinct hosts."""
    return heavy_users(_events(spark, source_dir), 100)


HEAVY_USER_DAYS_SQL = f"""
SELECT user_id, ts::DATE AS day, count(*)::BIGINT AS hits, count(DISTINCT host)::BIGINT AS distinct_hosts
FROM {HITS_SQL} h WHERE ts IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 100
"""


def user_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user across devices and hosts; exact repeated rows count once."""
    hits = parse_hits(events.dropDuplicates()).where(F.col("user_id").isNotNull())
    return sessionize(hits, ["user_id"], "event_ts", "host", gap_minutes)


def sessionize_web_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions of each user across devices and hosts, split by 30 idle minutes."""
    return user_sessions(_events(spark, source_dir))


def _sessions_sql(keys: str, need_host: bool = False) -> str:
    host_filter = " AND host IS NOT NULL" if need_host else ""
    return f"""
(WITH h AS (SELECT DISTINCT * FROM web_events),
 p AS (SELECT *, CASE WHEN regexp_full_match(event_time, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?')
                      THEN try_cast(replace(event_time, 'T', ' ') AS TIMESTAMP) END AS ts FROM h),
 q AS (SELECT * FROM p WHERE ts IS NOT NULL AND user_id IS NOT NULL{host_filter}),
 g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY {keys} ORDER BY ts) IS NULL
                        OR ts - lag(ts) OVER (PARTITION BY {keys} ORDER BY ts) > INTERVAL 30 MINUTE
                      THEN 1 ELSE 0 END AS brk FROM q),
 s AS (SELECT *, sum(brk) OVER (PARTITION BY {keys} ORDER BY ts
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
 SELECT {keys}, sid, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS hits,
        count(DISTINCT host)::BIGINT AS distinct_hosts
 FROM s GROUP BY {keys}, sid)
"""


SESSIONIZE_WEB_EVENTS_SQL = f"""
SELECT user_id, session_start, session_end, hits, distinct_hosts FROM {_sessions_sql("user_id")} x
"""


def host_session_stats(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per host with their mean hits and mean length in seconds."""
    hits = site_hits(events.dropDuplicates())
    sessions = sessionize(hits, ["user_id", "host"], "event_ts", None, gap_minutes)
    micros = F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end"))
    # Exact integer sums divided once, so the means do not depend on summation order.
    return sessions.groupBy("host").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        (F.sum("hits").cast("double") / F.count(F.lit(1))).alias("avg_hits"),
        (F.sum(micros).cast("double") / F.count(F.lit(1)) / 1e6).alias("avg_seconds"),
    )


def session_stats_per_host(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session count, mean hits and mean length per host."""
    return host_session_stats(_events(spark, source_dir))


SESSION_STATS_PER_HOST_SQL = f"""
SELECT host, count(*)::BIGINT AS sessions, sum(hits)::DOUBLE / count(*) AS avg_hits,
       sum(epoch_us(session_end) - epoch_us(session_start))::DOUBLE / count(*) / 1e6 AS avg_seconds
FROM {_sessions_sql("user_id, host", need_host=True)} x
GROUP BY host
"""


def _user_days(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return (
        parse_hits(events)
        .where(F.col("user_id").isNotNull() & F.col("day").between(F.lit(start), F.lit(end)))
        .select("user_id", "day")
        .distinct()
    )


def _day_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))


def active_users(events: DataFrame, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """Daily, 7-day and 31-day active users for each day of ``start..end``.

    Each (user, active day) covers the days from itself up to the day before the
    user's next active day, at most a window long. Covers are disjoint per user, so
    the distinct-user count of a day is the number of covers holding it: +1 where a
    cover starts, -1 after it ends, then a running sum over the days. The per-user
    window holds at most one row per day of the span.
    """
    ud = _user_days(events, start, end)
    nxt = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    covers = ud.withColumn("_next", nxt)

    def stop(width: int) -> F.Column:
        last = F.date_add("day", width - 1)
        bounded = F.when(F.col("_next").isNull(), last).otherwise(
            F.least(last, F.date_sub("_next", 1))
        )
        return F.date_add(bounded, 1)

    deltas = covers.select(
        F.inline(
            F.array(
                F.struct(F.col("day").alias("at"), F.lit(1).alias("d"), F.lit(1).alias("w"), F.lit(1).alias("m")),
                F.struct(stop(1).alias("at"), F.lit(-1).alias("d"), F.lit(0).alias("w"), F.lit(0).alias("m")),
                F.struct(stop(7).alias("at"), F.lit(0).alias("d"), F.lit(-1).alias("w"), F.lit(0).alias("m")),
                F.struct(stop(31).alias("at"), F.lit(0).alias("d"), F.lit(0).alias("w"), F.lit(-1).alias("m")),
            )
        )
    )
    per_day = deltas.groupBy("at").agg(F.sum("d").alias("d"), F.sum("w").alias("w"), F.sum("m").alias("m"))
    spine = _day_spine(events.sparkSession, start, end)
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = spine.join(per_day, spine["day"] == per_day["at"], "left").select(
        "day", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("d", "w", "m")]
    )
    return joined.select(
        "day",
        F.sum("d").over(running).cast("bigint").alias("daily_users"),
        F.sum("w").over(running).cast("bigint").alias("weekly_users"),
        F.sum("m").over(running).cast("bigint").alias("monthly_users"),
    )


def dau_wau_mau_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily, 7-day and 31-day active users for each day of the span."""
    return active_users(_events(spark, source_dir), SPAN_START, SPAN_END)


DAU_WAU_MAU_BY_DAY_SQL = f"""
WITH ud AS (SELECT DISTINCT user_id, ts::DATE AS day FROM {HITS_SQL} h
            WHERE ts IS NOT NULL AND user_id IS NOT NULL
              AND ts::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-02-28'),
days AS (SELECT range::DATE AS day FROM range(DATE '2023-01-01', DATE '2023-03-01', INTERVAL 1 DAY))
SELECT d.day,
       count(DISTINCT CASE WHEN u.day = d.day THEN u.user_id END)::BIGINT AS daily_users,
       count(DISTINCT CASE WHEN u.day >= d.day - 6 THEN u.user_id END)::BIGINT AS weekly_users,
       count(DISTINCT u.user_id)::BIGINT AS monthly_users
FROM days d LEFT JOIN ud u ON u.day BETWEEN d.day - 30 AND d.day
GROUP BY d.day
"""


def retention_cohorts(
    events: DataFrame, end: dt.date = SPAN_END, max_offset: int = 27
) -> DataFrame:
    """Users first seen on each day, and how many are active ``0..max_offset`` days later."""
    ud = parse_hits(events).where(F.col("user_id").isNotNull()).select("user_id", "day").distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    tagged = ud.withColumn("cohort_date", first).withColumn(
        "day_offset", F.datediff("day", "cohort_date")
    )
    retained = (
        tagged.where(F.col("day_offset") <= max_offset)
        .groupBy("cohort_date", "day_offset")
        .agg(F.count(F.lit(1)).cast("bigint").alias("retained_users"))
    )
    sizes = retained.where(F.col("day_offset") == 0).select(
        "cohort_date", F.col("retained_users").alias("cohort_size")
    )
    last = F.least(F.lit(max_offset), F.datediff(F.lit(end), F.col("cohort_date")))
    grid = sizes.where(F.col("cohort_date") <= F.lit(end)).select(
        "cohort_date", "cohort_size", F.explode(F.sequence(F.lit(0), last)).alias("day_offset")
    )
    return grid.join(retained, ["cohort_date", "day_offset"], "left").select(
        "cohort_date",
        F.col("day_offset").cast("int").alias("day_offset"),
        "cohort_size",
        F.coalesce(F.col("retained_users"), F.lit(0).cast("bigint")).alias("retained_users"),
    )


def user_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users first seen each day and how many are active 0-27 days later."""
    return retention_cohorts(_events(spark, source_dir), SPAN_END, 27)


USER_RETENTION_COHORTS_SQL = f"""
WITH ud AS (SELECT DISTINCT user_id, ts::DATE AS day FROM {HITS_SQL} h
            WHERE ts IS NOT NULL AND user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS cohort_date FROM ud GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM f GROUP BY cohort_date),
grid AS (SELECT s.cohort_date, o.range::INTEGER AS day_offset, s.cohort_size
         FROM sizes s, range(0, 28) o WHERE s.cohort_date + o.range::INTEGER <= DATE '2023-02-28'),
ret AS (SELECT f.cohort_date, (ud.day - f.cohort_date)::INTEGER AS day_offset, count(*) AS n
        FROM ud JOIN f USING (user_id) GROUP BY 1, 2)
SELECT grid.cohort_date, grid.day_offset, grid.cohort_size::BIGINT AS cohort_size,
       coalesce(ret.n, 0)::BIGINT AS retained_users
FROM grid LEFT JOIN ret ON grid.cohort_date = ret.cohort_date AND grid.day_offset = ret.day_offset
"""

# ---------------------------------------------------------------- user, device and browser keys


def active_keys(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Hits per (user, device, browser, day) for hits with a user and a registered device.

    Each distinct (device, browser) registration gives its own key. Hits are counted
    per (user, device, day) before the device join, so the join sees one row per
    active user-device-day instead of one per hit.
    """
    per_device = (
        parse_hits(events)
        .where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
        .groupBy("user_id", "device_id", "day")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    registrations = devices.where(F.col("device_id").isNotNull()).select("device_id", "browser_type").distinct()
    keyed = per_device.join(registrations, "device_id")
    return keyed.select("user_id", "device_id", "browser_type", "day", F.col("hits").cast("bigint"))


def daily_active_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hits per active (user, device, browser) key and day."""
    return active_keys(_events(spark, source_dir), read_table(spark, source_dir, "devices"))


ACTIVE_KEYS_SQL = f"""
(SELECT h.user_id, h.device_id, d.browser_type, h.ts::DATE AS day, count(*)::BIGINT AS hits
 FROM {HITS_SQL} h JOIN (SELECT DISTINCT device_id, browser_type FROM devices) d ON h.device_id = d.device_id
 WHERE h.ts IS NOT NULL AND h.user_id IS NOT NULL
 GROUP BY 1, 2, 3, 4)
"""

DAILY_ACTIVE_KEYS_SQL = f"SELECT * FROM {ACTIVE_KEYS_SQL} k"


def browser_mix(events: DataFrame, devices: DataFrame) -> DataFrame:
    keys = active_keys(events, devices)
    per_user = keys.select("day", "browser_type", "user_id").distinct()
    return per_user.groupBy("day", "browser_type").agg(F.count(F.lit(1)).cast("bigint").alias("users"))


def browser_mix_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active users per browser type and day."""
    return browser_mix(_events(spark, source_dir), read_table(spark, source_dir, "devices"))


BROWSER_MIX_DAILY_SQL = f"""
SELECT day, browser_type, count(DISTINCT user_id)::BIGINT AS users FROM {ACTIVE_KEYS_SQL} k GROUP BY 1, 2
"""


def registry_conflicts(devices: DataFrame) -> DataFrame:
    """Devices registered more than once: rows, distinct whole rows, distinct non-NULL browsers."""
    variants = devices.groupBy(*devices.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        variants.groupBy("device_id")
        .agg(
            F.sum("_copies").cast("bigint").alias("registrations"),
            F.count(F.lit(1)).cast("bigint").alias("variants"),
            F.count_distinct("browser_type").cast("bigint").alias("browser_types"),
        )
        .where(F.col("registrations") > 1)
    )


def device_registry_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Devices registered more than once, with distinct variants and browsers."""
    return registry_conflicts(read_table(spark, source_dir, "devices"))


DEVICE_REGISTRY_CONFLICTS_SQL = """
SELECT device_id, sum(copies)::BIGINT AS registrations, count(*)::BIGINT AS variants,
       count(DISTINCT browser_type)::BIGINT AS browser_types
FROM (SELECT *, count(*) AS copies FROM devices GROUP BY ALL)
GROUP BY device_id HAVING sum(copies) > 1
"""
