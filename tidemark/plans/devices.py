"""What each device had registered, and when: its history, and site hits seen through it.

``device_registrations`` holds the browser, version and operating system that a device reported on
the days when it registered. A registration holds until the device's next one, however many
days lie between.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import month_start, null_safe_differs
from tidemark.operators.joins import join_as_of
from tidemark.plans.hits import HITS_SQL, SPAN_END, parse_hits
from tidemark.session import run_folder
from tidemark.sources.readers import read_table
from tidemark.sources.schemas import DEVICE_HISTORY
from tidemark.sources.tables import PeriodTable

TRACKED = ["browser_type", "browser_version_major", "browser_version_minor", "browser_version_patch", "os_type", "os_version_major"]


def registration_runs(registrations: DataFrame, as_of: dt.date) -> DataFrame:
    """Type-2 history of every device as of a date: one row per run of registrations with equal attributes.

    A run lasts until the day before the next one starts, the last one until ``as_of``, so a device's
    runs cover each day since its first registration once. Only a change of attributes ends a run, not days
    without a registration. A device's window holds at most one row per day.
    """
    known = registrations.where(F.col("device_id").isNotNull() & (F.col("registered_on") <= F.lit(as_of)))
    daily = known.groupBy("device_id", "registered_on").agg(F.max(F.struct(*TRACKED)).alias("now"))
    by_day = Window.partitionBy("device_id").orderBy("registered_on")
    before = daily.withColumn("before", F.lag("now").over(by_day))
    changed = null_safe_differs([F.col(f"now.{c}") for c in TRACKED], [F.col(f"before.{c}") for c in TRACKED])
    starts = before.where(F.col("before").isNull() | changed)
    end = F.coalesce(F.date_sub(F.lead("registered_on").over(by_day), 1), F.lit(as_of))
    return starts.select(
        "device_id", *(F.col(f"now.{c}").alias(c) for c in TRACKED),
        F.col("registered_on").alias("start_date"), end.alias("end_date"), F.lit(as_of).alias("curr_date"),
    )


def device_history_scd2(spark: SparkSession, source_dir: str, as_of: dt.date = SPAN_END, state: str | None = None) -> DataFrame:
    """Type-2 history of every device's browser and operating system, stored as the partition of its date.

    With a ``state`` folder, the histories of other dates stay there beside it.
    """
    table = PeriodTable(spark, state or run_folder(spark, "device_history"), DEVICE_HISTORY, ["curr_date"])
    runs = registration_runs(read_table(spark, source_dir, "device_registrations"), as_of)
    table.write_partition(runs, keys=["device_id", "start_date"], curr_date=as_of)
    return table.read(curr_date=as_of)


DEVICE_HISTORY_SCD2_SQL = """
WITH r AS (SELECT DISTINCT * FROM device_registrations WHERE registered_on <= DATE '2023-02-28'),
c AS (SELECT *, row(browser_type, browser_version_major, browser_version_minor, browser_version_patch, os_type, os_version_major) AS now FROM r),
l AS (SELECT *, row_number() OVER w AS n, lag(now) OVER w AS before FROM c WINDOW w AS (PARTITION BY device_id ORDER BY registered_on)),
s AS (SELECT * FROM l WHERE n = 1 OR now IS DISTINCT FROM before)
SELECT device_id, browser_type, browser_version_major, browser_version_minor, browser_version_patch, os_type, os_version_major,
       registered_on AS start_date,
       coalesce(lead(registered_on) OVER (PARTITION BY device_id ORDER BY registered_on) - 1, DATE '2023-02-28') AS end_date,
       DATE '2023-02-28' AS curr_date
FROM s
"""

AS_OF_COLUMNS = ["registered_on", "browser_type", "browser_version_major", "os_type", "os_version_major"]


def hits_with_device(events: DataFrame, registrations: DataFrame) -> DataFrame:
    """Every parsed hit with its device's latest registration on or before the hit's day."""
    hits = parse_hits(events).select("user_id", "device_id", "host", "event_ts", "day")
    joined = join_as_of(hits, registrations.select("device_id", *AS_OF_COLUMNS), "device_id", "day", "registered_on")
    return joined.select("user_id", "device_id", "host", "event_ts", *AS_OF_COLUMNS)


def web_hits_device_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every site hit with the browser and operating system that its device had registered at the time."""
    return hits_with_device(read_table(spark, source_dir, "web_events"), read_table(spark, source_dir, "device_registrations"))


WEB_HITS_DEVICE_AS_OF_SQL = f"""
SELECT h.user_id, h.device_id, h.host, h.ts AS event_ts, r.registered_on, r.browser_type, r.browser_version_major, r.os_type, r.os_version_major
FROM (SELECT * FROM {HITS_SQL} x WHERE ts IS NOT NULL) h
ASOF LEFT JOIN (SELECT DISTINCT * FROM device_registrations) r ON h.device_id = r.device_id AND h.ts::DATE >= r.registered_on
"""


def traffic_subtotals(hits: DataFrame) -> DataFrame:
    """Hits and distinct users by month, host and browser, and by every coarser grouping of these.

    ``hits`` comes from :func:`hits_with_device`. A column that a row is not grouped by is NULL and its flag true,
    so a NULL browser stays apart from the subtotal over all browsers. Hits are folded to one row per user before
    the eight groupings multiply them.
    """
    levels = {"month_start": "all_months", "host": "all_hosts", "browser_type": "all_browsers"}
    counted = hits.where(F.col("user_id").isNotNull() & F.col("host").isNotNull())
    counted = counted.groupBy(month_start("event_ts").alias("month_start"), "host", "browser_type", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return counted.cube(*levels).agg(
        *(F.grouping(c).cast("boolean").alias(flag) for c, flag in levels.items()), F.sum("n").alias("hits"), F.count_distinct("user_id").alias("users")
    )


def web_traffic_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hits and distinct users by month, host and browser, with subtotals at every level."""
    return traffic_subtotals(web_hits_device_as_of(spark, source_dir))


WEB_TRAFFIC_SUBTOTALS_SQL = f"""
SELECT date_trunc('month', event_ts)::DATE AS month_start, host, browser_type,
       grouping(date_trunc('month', event_ts)::DATE) = 1 AS all_months, grouping(host) = 1 AS all_hosts, grouping(browser_type) = 1 AS all_browsers,
       count(*)::BIGINT AS hits, count(DISTINCT user_id)::BIGINT AS users
FROM ({WEB_HITS_DEVICE_AS_OF_SQL}) h WHERE user_id IS NOT NULL AND host IS NOT NULL
GROUP BY CUBE (date_trunc('month', event_ts)::DATE, host, browser_type)
"""
