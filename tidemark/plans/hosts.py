"""Monthly reduced fact of host traffic: one array of daily hit counts per host and month.

The stored table ``hosts_cumulated`` is keyed by (host, month_start, metric_name)
and partitioned by month and metric. Element *i* (1-based) of
``host_activity_datelist`` is the host's hits on day *i* of the month.

The daily step writes position *d* of every row of the day's month: hosts with
hits get their count, idle hosts a 0, new hosts ``d - 1`` leading zeros. Writing a
position (instead of appending) makes a rerun of any day a no-op, and an array is
never shortened. A new month starts new rows and leaves earlier months alone.

Daily counts come from one scan of the hits (a partial aggregate per host and day)
and are stored by day, so a daily step reads that day's counts and nothing else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.expressions import month_start
from tidemark.plans.hits import HITS_SQL, SPAN_END, SPAN_START, hits_per_host_day, site_hits
from tidemark.session import run_folder
from tidemark.sources.readers import read_table
from tidemark.sources.schemas import HOSTS_CUMULATED
from tidemark.sources.tables import PeriodTable, rebalance

METRIC = "site_hits"
ARRAY = "host_activity_datelist"
STEP_DAY = dt.date(2023, 2, 14)


def hosts_table(spark: SparkSession, path: str) -> PeriodTable:
    return PeriodTable(spark, path, HOSTS_CUMULATED, ["month_start", "metric_name"])


def daily_counts(events: DataFrame) -> DataFrame:
    """Hits per (host, day), stored by day: the only scan of the raw events."""
    counts = hits_per_host_day(events)
    path = run_folder(events.sparkSession, "host_counts")
    rebalance(counts, "day").write.partitionBy("day").parquet(path)
    return events.sparkSession.read.schema(counts.schema).parquet(path)


def write_day(
    current: DataFrame, day_counts: DataFrame, day: dt.date, key: str = "host", metric: str = METRIC
) -> DataFrame:
    """Set position ``day`` of the month's arrays; pad skipped days with zeros; keep later days.

    ``current`` holds the month's stored rows, ``day_counts`` one count per ``key`` for
    the day; every stored key gets the position written, 0 when idle.
    """
    n = day.day
    c = current.alias("c")
    t = day_counts.select(key, "hits").alias("t")
    joined = c.join(t, F.col(f"c.{key}") == F.col(f"t.{key}"), "full")
    old = F.coalesce(F.col(f"c.{ARRAY}"), F.array().cast("array<bigint>"))
    hits = F.coalesce(F.col("t.hits"), F.lit(0).cast("bigint"))
    length = F.greatest(F.size(old), F.lit(n))
    arr = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: F.when(i == n, hits).otherwise(
            F.coalesce(F.try_element_at(old, i), F.lit(0).cast("bigint"))
        ),
    )
    return joined.select(
        F.coalesce(F.col(f"c.{key}"), F.col(f"t.{key}")).alias(key),
        F.lit(month_start_of(day)).alias("month_start"),
        F.lit(metric).alias("metric_name"),
        arr.alias(ARRAY),
    )


def month_start_of(day: dt.date) -> dt.date:
    return day.replace(day=1)


def step(table: PeriodTable, counts: DataFrame, day: dt.date) -> None:
    """Upsert ``day`` into its month's partition."""
    m = month_start_of(day)
    current = table.read(month_start=m, metric_name=METRIC)
    today = counts.where(F.col("day") == F.lit(day))
    table.replace_partition(write_day(current, today, day), month_start=m, metric_name=METRIC)


def month_arrays(counts: DataFrame, through: dt.date) -> DataFrame:
    """The table as it stands after every day up to ``through``, built in one pass.

    Each (host, month) collects at most one entry per day into a map, then lays it
    out as an array as long as the month's processed days.
    """
    per = counts.where(F.col("day") <= F.lit(through)).select(
        "host", month_start("day").alias("month_start"), F.dayofmonth("day").alias("pos"), "hits"
    )
    grouped = per.groupBy("host", "month_start").agg(
        F.map_from_entries(F.collect_list(F.struct("pos", "hits"))).alias("_m")
    )
    last_day = F.when(
        F.col("month_start") == F.lit(month_start_of(through)), F.lit(through.day)
    ).otherwise(F.dayofmonth(F.last_day("month_start")))
    arr = F.transform(
        F.sequence(F.lit(1), last_day),
        lambda i: F.coalesce(F.element_at(F.col("_m"), i), F.lit(0).cast("bigint")),
    )
    return grouped.select("host", "month_start", F.lit(METRIC).alias("metric_name"), arr.alias(ARRAY))


def last_processed_day(table: PeriodTable) -> dt.date | None:
    """The last day written: the latest month's start plus its longest array, minus one."""
    row = (
        table.read()
        .groupBy("month_start")
        .agg(F.max(F.size(ARRAY)).alias("n"))
        .orderBy(F.desc("month_start"))
        .limit(1)
        .collect()
    )
    if not row:
        return None
    return row[0].month_start + dt.timedelta(days=row[0].n - 1)


def upsert_days(table: PeriodTable, counts: DataFrame, first: dt.date, last: dt.date) -> None:
    """Apply ``first..last`` in order, resuming after the last day already written."""
    done = last_processed_day(table)
    day = first if done is None or done < first else done + dt.timedelta(days=1)
    while day <= last:
        step(table, counts, day)
        day += dt.timedelta(days=1)


def advance_to(table: PeriodTable, counts: DataFrame, day: dt.date) -> None:
    """Write ``day`` and the month's earlier days that the table lacks.

    A month that isn't stored is seeded in one pass up to the day before; one that stops earlier is
    stepped through the days in between.
    """
    m = month_start_of(day)
    if day > m and (m, METRIC) not in set(table.stored_partitions()):
        seed = month_arrays(counts.where(F.col("day") >= F.lit(m)), day - dt.timedelta(days=1))
        table.write_partition(seed, keys=["host"], month_start=m, metric_name=METRIC)
    else:
        held = table.read(month_start=m, metric_name=METRIC).agg(F.max(F.size(ARRAY))).first()[0] or 0
        for missing in range(held + 1, day.day):
            step(table, counts, m.replace(day=missing))
    step(table, counts, day)


def _counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_counts(read_table(spark, source_dir, "web_events"))


def _span_arrays(spark: SparkSession, source_dir: str) -> DataFrame:
    """The arrays that daily upserts over the whole span leave, from counts that are read only once."""
    counts = hits_per_host_day(read_table(spark, source_dir, "web_events"))
    return month_arrays(counts.where(F.col("day") >= F.lit(SPAN_START)), SPAN_END)


def host_hits_array_day(spark: SparkSession, source_dir: str, day: dt.date = STEP_DAY) -> DataFrame:
    """Store one day (default 2023-02-14) into the monthly host arrays and return the month's rows."""
    table = hosts_table(spark, run_folder(spark, "hosts_cumulated"))
    advance_to(table, _counts(spark, source_dir), day)
    return table.read(month_start=month_start_of(day), metric_name=METRIC)


def hosts_cumulated_upsert(
    spark: SparkSession, source_dir: str, first: dt.date = SPAN_START, last: dt.date = SPAN_END, state: str | None = None
) -> DataFrame:
    """Upsert every day of the span into the stored monthly host arrays, in order.

    With a ``state`` folder, the table stays there and the next call continues after its last day.
    """
    table = hosts_table(spark, state or run_folder(spark, "hosts_cumulated"))
    upsert_days(table, _counts(spark, source_dir), first, last)
    return table.read()


def metric_daily_rows(reduced: DataFrame) -> DataFrame:
    """One row per array element: host, metric, day and hits, zero days included."""
    return reduced.select(
        "host", "metric_name", "month_start", F.posexplode(ARRAY).alias("pos", "hits")
    ).select(
        "host",
        "metric_name",
        F.date_add("month_start", F.col("pos").cast("int")).alias("day"),
        "hits",
    )


def host_metric_daily_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly host arrays unnested to one row per host, metric and day."""
    return metric_daily_rows(_span_arrays(spark, source_dir))


def array_sum(df: DataFrame, keys: list[str], array_col: str, n: int) -> DataFrame:
    """Sum arrays position by position over each group, for positions ``1..n``.

    Missing elements are skipped; a position no array of the group reaches sums to NULL.
    """
    sums = [F.sum(F.try_element_at(F.col(array_col), F.lit(i))).alias(f"_p{i}") for i in range(1, n + 1)]
    return df.groupBy(*keys).agg(*sums).select(*keys, F.array(*[f"_p{i}" for i in range(1, n + 1)]).alias(array_col))


def rollup_first_days(reduced: DataFrame, days: int) -> DataFrame:
    """Exactly ``days`` rows per metric and month: the sum of positions ``1..days`` across hosts."""
    summed = array_sum(reduced, ["metric_name", "month_start"], ARRAY, days)
    return summed.select(
        "metric_name", "month_start", F.posexplode(ARRAY).alias("pos", "value")
    ).select(
        "metric_name",
        F.date_add("month_start", F.col("pos").cast("int")).alias("adjusted_date"),
        F.col("value").cast("bigint").alias("value"),
    )


def rollup(reduced: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Sum the arrays across hosts position by position: one row per metric and date."""
    rows = reduced.select("metric_name", "month_start", F.posexplode(ARRAY).alias("pos", "v"))
    out = rows.groupBy(
        "metric_name", F.date_add("month_start", F.col("pos").cast("int")).alias("adjusted_date")
    ).agg(F.sum("v").cast("bigint").alias("value"))
    if first is not None:
        out = out.where(F.col("adjusted_date") >= F.lit(first))
    if last is not None:
        out = out.where(F.col("adjusted_date") <= F.lit(last))
    return out


def host_metric_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily totals across hosts read from the monthly arrays, one row per metric and date."""
    return rollup(_span_arrays(spark, source_dir), SPAN_START, SPAN_END)


def _counts_sql(measure: str = "count(*)") -> str:
    return f"""
(SELECT host, ts::DATE AS day, {measure} AS hits FROM {HITS_SQL} h
 WHERE ts IS NOT NULL AND user_id IS NOT NULL AND host IS NOT NULL GROUP BY 1, 2)
"""


_COUNTS_SQL = _counts_sql()


def _arrays_sql(first: str, last: str, measure: str = "count(*)") -> str:
    return f"""
(WITH c AS {_counts_sql(measure)},
 days AS (SELECT range::DATE AS day FROM range(DATE '{first}', DATE '{last}' + 1, INTERVAL 1 DAY)),
 hm AS (SELECT DISTINCT host, date_trunc('month', day)::DATE AS month_start FROM c
        WHERE day BETWEEN DATE '{first}' AND DATE '{last}')
 SELECT hm.host, hm.month_start, 'site_hits' AS metric_name,
        list(coalesce(c.hits, 0)::BIGINT ORDER BY d.day) AS host_activity_datelist
 FROM hm JOIN days d ON date_trunc('month', d.day)::DATE = hm.month_start
 LEFT JOIN c ON c.host = hm.host AND c.day = d.day
 GROUP BY hm.host, hm.month_start)
"""


HOST_HITS_ARRAY_DAY_SQL = f"SELECT * FROM {_arrays_sql('2023-02-01', '2023-02-14')} a"

HOSTS_CUMULATED_UPSERT_SQL = f"SELECT * FROM {_arrays_sql('2023-01-01', '2023-02-28')} a"

HOST_METRIC_DAILY_ROWS_SQL = f"""
SELECT host, metric_name, (month_start + (g.i - 1)::INTEGER) AS day, host_activity_datelist[g.i] AS hits
FROM {_arrays_sql('2023-01-01', '2023-02-28')} a,
     LATERAL (SELECT unnest(range(1, len(host_activity_datelist) + 1)) AS i) g
"""

HOST_METRIC_ROLLUP_SQL = f"""
SELECT 'site_hits' AS metric_name, d.range::DATE AS adjusted_date, coalesce(sum(c.hits), 0)::BIGINT AS value
FROM range(DATE '2023-01-01', DATE '2023-03-01', INTERVAL 1 DAY) d
LEFT JOIN {_COUNTS_SQL} c ON c.day = d.range::DATE
GROUP BY 1, 2
"""


FIRST_DAYS = 3


def host_metric_rollup_first_days(spark: SparkSession, source_dir: str, days: int = FIRST_DAYS) -> DataFrame:
    """Daily totals of the first ``days`` days of each month, summed position by position across
    hosts' arrays: exactly ``days`` rows per metric and month."""
    return rollup_first_days(_span_arrays(spark, source_dir), days)


HOST_METRIC_ROLLUP_FIRST_DAYS_SQL = f"""
SELECT metric_name, adjusted_date, value FROM ({HOST_METRIC_ROLLUP_SQL}) r
WHERE day(adjusted_date) <= 3
"""


def monthly_totals(reduced: DataFrame) -> DataFrame:
    """Hits per host, metric and month, summed inside each array: no shuffle, no raw events."""
    total = F.aggregate(ARRAY, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x, F.lit(0).cast("bigint")))
    return reduced.select(
        "host",
        "metric_name",
        "month_start",
        F.size(ARRAY).cast("int").alias("days"),
        total.alias("hits"),
        F.size(F.filter(ARRAY, lambda x: x > 0)).cast("int").alias("active_days"),
    )


def host_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hits and active days per host and month, read from the monthly arrays."""
    return monthly_totals(_span_arrays(spark, source_dir))


HOST_MONTHLY_TOTALS_SQL = f"""
SELECT host, metric_name, month_start, len(host_activity_datelist)::INTEGER AS days,
       list_sum(host_activity_datelist)::BIGINT AS hits,
       len(list_filter(host_activity_datelist, lambda x: x > 0))::INTEGER AS active_days
FROM {_arrays_sql('2023-01-01', '2023-02-28')} a
"""


UNIQUE_USERS = "unique_users"


def daily_unique_users(events: DataFrame) -> DataFrame:
    """Distinct users per (host, day) of the site hits, as ``hits`` for the array builders.

    Counted exactly in two partial aggregates, (host, day, user) then (host, day), so
    a heavy host or user never gathers its rows in one task.
    """
    per_user = site_hits(events).groupBy("host", "day", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("host", "day").agg(F.count(F.lit(1)).cast("bigint").alias("hits"))


def host_unique_users_arrays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly arrays of daily distinct users per host, under the metric name ``unique_users``."""
    users = daily_unique_users(read_table(spark, source_dir, "web_events"))
    return month_arrays(users.where(F.col("day") >= F.lit(SPAN_START)), SPAN_END).withColumn("metric_name", F.lit(UNIQUE_USERS))


HOST_UNIQUE_USERS_ARRAYS_SQL = f"""
SELECT host, month_start, 'unique_users' AS metric_name, host_activity_datelist
FROM {_arrays_sql("2023-01-01", "2023-02-28", "count(DISTINCT user_id)")} a
"""
