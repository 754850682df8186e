"""Cumulative activity date lists per (user, device, browser), and what is read back from them.

A key is active on a day when a hit that day with a user matches a device
registration; each distinct registration (device, browser) gives its own key. The
stored table ``user_devices_cumulated`` holds one partition per ``curr_date``: every
key active on any day so far, with its active dates ascending.

Two ways build a day's partition:

* the daily step reads the stored previous day, full-joins it with the day's
  active keys and appends the day (``advance``);
* ``datelists_as_of`` builds any day's state in one pass over the activity, one
  bounded ``collect_list`` per key (a key has at most one entry per day).

The one-pass form seeds a fresh table, so a single day needs one real step rather
than a replay of the whole history; the read-back reports (bitmaps, flags, the
browser map) use it directly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.expressions import (
    DAILY_MASK,
    WEEKLY_MASK,
    bit_string,
    bits_under_mask,
    datelist_int,
    day_weight,
)
from tidemark.plans.hits import ACTIVE_KEYS_SQL, SPAN_END, SPAN_START, active_keys
from tidemark.session import run_folder
from tidemark.sources.readers import read_table
from tidemark.sources.schemas import USER_DEVICES_CUMULATED
from tidemark.sources.tables import PeriodTable, rebalance, require_valid

KEY = ["user_id", "device_id", "browser_type"]
NOT_NULL = ["user_id", "device_id"]  # a NULL browser is a key value of its own
LIST = "device_activity_datelist"
AS_OF = SPAN_END


def activity(events: DataFrame, devices: DataFrame) -> DataFrame:
    """One row per active (user, device, browser, day)."""
    return active_keys(events, devices).select(*KEY, "day")


def stage_activity(act: DataFrame, path: str) -> DataFrame:
    """Write the activity once, partitioned by day, so each daily step reads one day."""
    rebalance(act, "day").write.mode("overwrite").partitionBy("day").parquet(path)
    schema = "user_id bigint, device_id bigint, browser_type string, day date"
    return act.sparkSession.read.schema(schema).parquet(path)


def datelists_as_of(act: DataFrame, as_of: dt.date) -> DataFrame:
    """Every key active on or before ``as_of`` with its active dates, ascending."""
    return (
        act.where(F.col("day") <= F.lit(as_of))
        .groupBy(*KEY)
        .agg(F.array_sort(F.collect_set("day")).alias(LIST))
        .select(*KEY, F.lit(as_of).alias("curr_date"), LIST)
    )


def advance(
    prev: DataFrame,
    today: DataFrame,
    day: dt.date,
    keys: Sequence[str] = KEY,
    null_safe: Sequence[str] = ("browser_type",),
    list_col: str = LIST,
) -> DataFrame:
    """The state after ``day`` from the state before it and the keys active on it.

    Key columns in ``null_safe`` match NULL to NULL. Idle keys keep their list; active
    keys get ``day`` appended; new keys start with ``[day]``.
    """
    keys = list(keys)
    p = prev.alias("p")
    t = today.select(*keys).distinct().alias("t")
    cond = [
        F.col(f"p.{k}").eqNullSafe(F.col(f"t.{k}")) if k in null_safe else F.col(f"p.{k}") == F.col(f"t.{k}")
        for k in keys
    ]
    joined = p.join(t, cond, "full")
    present = F.lit(False)
    for k in keys:
        if k not in null_safe:
            present = present | F.col(f"t.{k}").isNotNull()
    old = F.coalesce(F.col(f"p.{list_col}"), F.array().cast("array<date>"))
    appended = F.array_distinct(F.concat(old, F.array(F.lit(day))))
    in_prev = F.lit(False)
    for k in keys:
        if k not in null_safe:
            in_prev = in_prev | F.col(f"p.{k}").isNotNull()
    return joined.select(
        *[F.when(in_prev, F.col(f"p.{k}")).otherwise(F.col(f"t.{k}")).alias(k) for k in keys],
        F.lit(day).alias("curr_date"),
        F.when(present, appended).otherwise(F.col(f"p.{list_col}")).alias(list_col),
    )


def datelist_table(spark: SparkSession, path: str) -> PeriodTable:
    return PeriodTable(spark, path, USER_DEVICES_CUMULATED, ["curr_date"])


def step(table: PeriodTable, staged: DataFrame, day: dt.date, checked: bool = True, before: DataFrame | None = None) -> None:
    """Write ``day``'s partition from ``before``, by default the stored previous day.

    With ``checked`` the new partition's keys are verified before it is written. A
    chain may pass ``checked=False`` once the partition it starts from is verified:
    the output holds each key once by construction (a full join of the key-unique
    previous day with the day's distinct keys, which always carry a user and a device).
    """
    prev = table.read(curr_date=day - dt.timedelta(days=1)) if before is None else before
    today = staged.where(F.col("day") == F.lit(day))
    out = advance(prev, today, day)
    if checked:
        table.write_partition(out, keys=KEY, not_null=NOT_NULL, curr_date=day)
    else:
        table.write_partition(out, curr_date=day)


def backfill(table: PeriodTable, staged: DataFrame, first: dt.date, last: dt.date) -> None:
    """Step every day of ``first..last`` in order, resuming at the first day without a partition.

    Without a stored day before ``first``, the lists up to it are built in one pass.

    A stored partition the chain resumes from is verified once; every step then writes
    a partition that is valid by construction.
    """
    stored = {p[0] for p in table.stored_partitions()}
    day = first
    while day <= last and day in stored:
        day += dt.timedelta(days=1)
    if day > last:
        return
    if day > first:
        before = day - dt.timedelta(days=1)
        require_valid(table.read(curr_date=before), KEY, None, table.path, NOT_NULL)
    while day <= last:
        yesterday = day - dt.timedelta(days=1)
        seed = datelists_as_of(staged, yesterday) if day == first and yesterday not in stored else None
        step(table, staged, day, checked=False, before=seed)
        day += dt.timedelta(days=1)


def advance_to(table: PeriodTable, staged: DataFrame, day: dt.date) -> None:
    """Store ``day``'s partition with one real step, seeding the day before in one pass if needed."""
    before = day - dt.timedelta(days=1)
    if (before,) not in set(table.stored_partitions()):
        seed = datelists_as_of(staged, before)
        table.write_partition(seed, keys=KEY, not_null=NOT_NULL, curr_date=before)
    step(table, staged, day)


def _staged(spark: SparkSession, source_dir: str, folder: str) -> DataFrame:
    act = activity(read_table(spark, source_dir, "web_events"), read_table(spark, source_dir, "devices"))
    return stage_activity(act, f"{folder}/activity")


def user_devices_datelist_day(spark: SparkSession, source_dir: str, day: dt.date = AS_OF) -> DataFrame:
    """Store the cumulative date lists of one day (default 2023-02-28) from the stored day before."""
    folder = run_folder(spark, "user_devices_cumulated")
    table = datelist_table(spark, f"{folder}/table")
    advance_to(table, _staged(spark, source_dir, folder), day)
    return table.read(curr_date=day)


def user_devices_datelist_all_days(
    spark: SparkSession, source_dir: str, first: dt.date = SPAN_START, last: dt.date = SPAN_END, state: str | None = None
) -> DataFrame:
    """Backfill one stored date-list partition per day of the span, each from the day before.

    With a ``state`` folder, the table stays there and the next call continues at the first day it lacks.
    """
    folder = run_folder(spark, "user_devices_cumulated")
    table = datelist_table(spark, f"{state or folder}/table")
    backfill(table, _staged(spark, source_dir, folder), first, last)
    return table.read().where(F.col("curr_date").between(F.lit(first), F.lit(last)))


def _as_of_sql(day: str) -> str:
    return f"""
(SELECT user_id, device_id, browser_type, DATE '{day}' AS curr_date,
        list_sort(list(DISTINCT day)) AS device_activity_datelist
 FROM {ACTIVE_KEYS_SQL} k WHERE day <= DATE '{day}' GROUP BY 1, 2, 3)
"""


USER_DEVICES_DATELIST_DAY_SQL = f"SELECT * FROM {_as_of_sql('2023-02-28')} s"

USER_DEVICES_DATELIST_ALL_DAYS_SQL = f"""
SELECT k.user_id, k.device_id, k.browser_type, d.range::DATE AS curr_date,
       list_sort(list(DISTINCT k.day)) AS device_activity_datelist
FROM {ACTIVE_KEYS_SQL} k
JOIN range(DATE '2023-01-01', DATE '2023-03-01', INTERVAL 1 DAY) d ON k.day <= d.range::DATE
GROUP BY 1, 2, 3, 4
"""

# ---------------------------------------------------------------- read-back reports


def _lists(spark: SparkSession, source_dir: str, day: dt.date) -> DataFrame:
    act = activity(read_table(spark, source_dir, "web_events"), read_table(spark, source_dir, "devices"))
    return datelists_as_of(act, day)


def bitmaps(lists: DataFrame, window_days: int = 31) -> DataFrame:
    """Pack each list into ``datelist_int`` (bit ``31 - age`` per date of the window) and its bit text."""
    packed = datelist_int(LIST, F.col("curr_date"), window_days)
    return lists.select(*KEY, "curr_date", packed.alias("datelist_int")).withColumn(
        "datelist_bits", bit_string("datelist_int", 32)
    )


def user_datelist_bitmap(spark: SparkSession, source_dir: str, day: dt.date = AS_OF) -> DataFrame:
    """Each key's trailing 31 days of activity packed into one integer and its bit text."""
    return bitmaps(_lists(spark, source_dir, day))


def activity_flags(lists: DataFrame) -> DataFrame:
    """Active-day count and monthly, weekly and daily flags from the bitmap."""
    b = bitmaps(lists)
    return b.select(
        *KEY,
        "curr_date",
        bits_under_mask("datelist_int").cast("int").alias("l31"),
        (bits_under_mask("datelist_int") > 0).alias("monthly_active"),
        (bits_under_mask("datelist_int", WEEKLY_MASK) > 0).alias("weekly_active"),
        (bits_under_mask("datelist_int", DAILY_MASK) > 0).alias("daily_active"),
    )


def user_activity_flags(spark: SparkSession, source_dir: str, day: dt.date = AS_OF) -> DataFrame:
    """Active-day count and monthly, weekly and daily flags per key."""
    return activity_flags(_lists(spark, source_dir, day))


def calendar_bits(lists: DataFrame, window_days: int = 31) -> DataFrame:
    """Each key paired with each day of its trailing window, that day's activity and bit."""
    days = F.sequence(F.date_sub("curr_date", window_days - 1), F.col("curr_date"))
    exploded = lists.select(*KEY, "curr_date", LIST, F.explode(days).alias("day"))
    active = F.array_contains(LIST, F.col("day"))
    age = F.datediff("curr_date", "day")
    return exploded.select(
        *KEY,
        "day",
        active.alias("is_active"),
        F.when(active, day_weight(age)).otherwise(F.lit(0).cast("bigint")).alias("bit_value"),
    )


def datelist_calendar_bits(spark: SparkSession, source_dir: str, day: dt.date = AS_OF) -> DataFrame:
    """Each key paired with each day of its trailing 31-day window and that day's bit."""
    return calendar_bits(_lists(spark, source_dir, day))


def browser_date_map(lists: DataFrame, unknown: str = "unknown") -> DataFrame:
    """One row per user: browser type (NULL filed under ``unknown``) to the union of its dates."""
    browser = F.coalesce(F.col("browser_type"), F.lit(unknown)).alias("browser")
    per_browser = (
        lists.select("user_id", "curr_date", browser, F.explode(LIST).alias("d"))
        .groupBy("user_id", "curr_date", "browser")
        .agg(F.array_sort(F.collect_set("d")).alias("dates"))
    )
    return per_browser.groupBy("user_id", "curr_date").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("browser", "dates")))).alias("browser_dates")
    )


def user_browser_datelist_map(spark: SparkSession, source_dir: str, day: dt.date = AS_OF) -> DataFrame:
    """Per user, a map from browser type to the dates active with it."""
    return browser_date_map(_lists(spark, source_dir, day))


_BITS_SQL = f"""
(SELECT user_id, device_id, browser_type, curr_date,
        coalesce((SELECT sum(1::BIGINT << (31 - (curr_date - d)))
                  FROM unnest(device_activity_datelist) t(d)
                  WHERE curr_date - d BETWEEN 0 AND 30), 0)::BIGINT AS datelist_int
 FROM {_as_of_sql('2023-02-28')} s)
"""

USER_DATELIST_BITMAP_SQL = f"""
SELECT user_id, device_id, browser_type, curr_date, datelist_int, lpad(bin(datelist_int), 32, '0') AS datelist_bits
FROM {_BITS_SQL} b
"""

USER_ACTIVITY_FLAGS_SQL = f"""
SELECT user_id, device_id, browser_type, curr_date, bit_count(datelist_int)::INTEGER AS l31,
       bit_count(datelist_int) > 0 AS monthly_active,
       (datelist_int & 4261412864) <> 0 AS weekly_active,
       (datelist_int & 2147483648) <> 0 AS daily_active
FROM {_BITS_SQL} b
"""

DATELIST_CALENDAR_BITS_SQL = f"""
SELECT s.user_id, s.device_id, s.browser_type, c.range::DATE AS day,
       list_contains(s.device_activity_datelist, c.range::DATE) AS is_active,
       CASE WHEN list_contains(s.device_activity_datelist, c.range::DATE)
            THEN 1::BIGINT << (31 - (s.curr_date - c.range::DATE)) ELSE 0 END::BIGINT AS bit_value
FROM {_as_of_sql('2023-02-28')} s
JOIN range(DATE '2023-01-29', DATE '2023-03-01', INTERVAL 1 DAY) c ON true
"""

USER_BROWSER_DATELIST_MAP_SQL = f"""
SELECT user_id, curr_date, map_from_entries(list((browser, dates) ORDER BY browser)) AS browser_dates
FROM (SELECT user_id, curr_date, coalesce(browser_type, 'unknown') AS browser,
             list_sort(list(DISTINCT d)) AS dates
      FROM (SELECT user_id, curr_date, browser_type, unnest(device_activity_datelist) AS d
            FROM {_as_of_sql('2023-02-28')} s)
      GROUP BY 1, 2, 3)
GROUP BY 1, 2
"""
