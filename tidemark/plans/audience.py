"""Who comes, stays away and comes back: users counted by day, week and entry page."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import url_path, week_start
from tidemark.operators.sessions import sessionize
from tidemark.plans.hits import HITS_SQL, SPAN_END, SPAN_START, parse_hits, site_hits
from tidemark.sources.readers import read_table

GROUPS = ["new_users", "retained_users", "resurrected_users", "churned_users", "stale_users"]


def growth_accounting(events: DataFrame, start: dt.date = SPAN_START, end: dt.date = SPAN_END) -> DataFrame:
    """How many of the users seen so far are in each group, for each day of ``start..end``.

    Active on the day: new, retained (also the day before) or resurrected (not the day before). Not active:
    churned (active the day before) or stale. The gap from one active day of a user to the next decides
    all of these, so there is one row per active day and none for the days between: a gap adds one stale user
    when it begins and takes one away when it ends, and a running sum over the days does the rest.
    """
    days = parse_hits(events).where(F.col("user_id").isNotNull() & (F.col("day") <= F.lit(end))).select("user_id", "day").distinct()
    by_day = Window.partitionBy("user_id").orderBy("day")
    gaps = days.select("day", F.lag("day").over(by_day).alias("before"), F.lead("day").over(by_day).alias("next"))
    since, until = F.datediff("day", "before"), F.datediff("next", "day")

    def change(when, day, group: str, by: int = 1):
        return F.when(when, F.struct(F.greatest(day, F.lit(start)).alias("day") if group == "stale_users" else day.alias("day"), F.lit(group).alias("group"), F.lit(by).alias("by")))

    leaves = until.isNull() | (until > 1)
    changes = F.array_compact(F.array(
        change(since.isNull(), F.col("day"), "new_users"),
        change(since == 1, F.col("day"), "retained_users"),
        change(since > 1, F.col("day"), "resurrected_users"),
        change(leaves, F.date_add("day", 1), "churned_users"),
        change(until.isNull() | (until > 2), F.date_add("day", 2), "stale_users"),
        change(until > 2, F.col("next"), "stale_users", -1),
    ))
    totals = gaps.select(F.inline(changes)).groupBy("day").pivot("group", GROUPS).agg(F.sum("by"))
    spine = events.sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    filled = spine.join(totals, "day", "left").select("day", *(F.coalesce(g, F.lit(0)).cast("bigint").alias(g) for g in GROUPS))
    running = F.sum("stale_users").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return filled.withColumn("stale_users", running)


def user_growth_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, retained, resurrected, churned and stale users of each day."""
    return growth_accounting(read_table(spark, source_dir, "web_events"))


USER_GROWTH_ACCOUNTING_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, ts::DATE AS day FROM {HITS_SQL} h WHERE ts IS NOT NULL AND user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS first_day FROM a GROUP BY 1),
d AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2023-02-28', INTERVAL 1 DAY))::DATE AS day),
g AS (SELECT d.day, f.first_day, t.user_id IS NOT NULL AS now, y.user_id IS NOT NULL AS before
      FROM d LEFT JOIN f ON f.first_day <= d.day
      LEFT JOIN a t ON t.user_id = f.user_id AND t.day = d.day LEFT JOIN a y ON y.user_id = f.user_id AND y.day = d.day - 1)
SELECT day, count(*) FILTER (first_day = day)::BIGINT AS new_users, count(*) FILTER (now AND before)::BIGINT AS retained_users,
       count(*) FILTER (now AND NOT before AND first_day < day)::BIGINT AS resurrected_users,
       count(*) FILTER (NOT now AND before)::BIGINT AS churned_users,
       count(*) FILTER (first_day IS NOT NULL AND NOT now AND NOT before)::BIGINT AS stale_users
FROM g GROUP BY day
"""


def weekly_users(events: DataFrame) -> DataFrame:
    """Exact number of distinct users per host and week, weeks starting on Monday."""
    hits = site_hits(events).select("host", week_start("event_ts").alias("week_start"), "user_id")
    return hits.distinct().groupBy("host", "week_start").agg(F.count(F.lit(1)).alias("users"))


def host_weekly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact number of distinct users per host and week."""
    return weekly_users(read_table(spark, source_dir, "web_events"))


HOST_WEEKLY_ACTIVE_USERS_SQL = f"""
SELECT host, date_trunc('week', ts)::DATE AS week_start, count(DISTINCT user_id)::BIGINT AS users
FROM {HITS_SQL} h WHERE ts IS NOT NULL AND user_id IS NOT NULL AND host IS NOT NULL GROUP BY 1, 2
"""


def sessions_by_entry_page(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each host by the first page visited in them."""
    hits = site_hits(events).select("user_id", "host", "event_ts", url_path("url").alias("entry_page"))
    sessions = sessionize(hits, ["user_id", "host"], "event_ts", None, gap_minutes, entry="entry_page")
    return sessions.groupBy("host", "entry_page").agg(F.count(F.lit(1)).alias("sessions"))


def host_sessions_by_entry_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions per host and first page visited, to see which pages bring visitors in."""
    return sessions_by_entry_page(read_table(spark, source_dir, "web_events"))


HOST_SESSIONS_BY_ENTRY_PAGE_SQL = f"""
WITH h AS (SELECT user_id, host, ts, split_part(url, '?', 1) AS path FROM {HITS_SQL} x WHERE ts IS NOT NULL AND user_id IS NOT NULL AND host IS NOT NULL),
g AS (SELECT *, lag(ts) OVER (PARTITION BY user_id, host ORDER BY ts, path) AS before FROM h)
SELECT host, path AS entry_page, count(*)::BIGINT AS sessions FROM g
WHERE before IS NULL OR ts - before > INTERVAL 30 MINUTE GROUP BY 1, 2
"""
