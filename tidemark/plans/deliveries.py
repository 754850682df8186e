"""Site hits that become known late: how daily counts were restated, and stored arrays kept right.

``hit_deliveries`` has two times for every hit: when it happened and when it arrived. A hit counts
on the day it happened and becomes known on the day of its first arrival; later deliveries of
the same hit change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import month_start
from tidemark.plans.hosts import ARRAY, METRIC
from tidemark.session import run_folder
from tidemark.sources.readers import read_table
from tidemark.sources.schemas import HOSTS_RESTATED
from tidemark.sources.tables import PeriodTable, rebalance, require_valid


def restated_counts(deliveries: DataFrame) -> DataFrame:
    """Hits of each host and day by the date on which they became known, with the total known by then.

    Hits are told apart by their id in one shuffle on host, day and id, so a busy host is spread over
    all tasks; what follows handles one row per host, day and known date.
    """
    rows = deliveries.where(F.col("user_id").isNotNull() & F.col("host").isNotNull() & F.col("hit_time").isNotNull())
    hits = rows.groupBy("host", F.to_date("hit_time").alias("day"), "hit_id").agg(F.to_date(F.min("arrived_at")).alias("known_on"))
    counts = hits.groupBy("host", "day", "known_on").agg(F.count(F.lit(1)).alias("new_hits"))
    so_far = Window.partitionBy("host", "day").orderBy("known_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("hits_known", F.sum("new_hits").over(so_far))


def counts_as_known(restated: DataFrame, known_on: dt.date) -> DataFrame:
    """The hits per host and day as a report of ``known_on`` would have shown them."""
    known = restated.where(F.col("known_on") <= F.lit(known_on))
    return known.groupBy("host", "day").agg(F.max("hits_known").alias("hits"))


def host_daily_hits_restated(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each host's daily hit count was restated as late hits arrived."""
    return restated_counts(read_table(spark, source_dir, "hit_deliveries"))


HOST_DAILY_HITS_RESTATED_SQL = """
WITH k AS (SELECT host, hit_time::DATE AS day, hit_id, min(arrived_at)::DATE AS known_on FROM hit_deliveries
           WHERE user_id IS NOT NULL AND host IS NOT NULL AND hit_time IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT host, day, known_on, count(*)::BIGINT AS new_hits FROM k GROUP BY 1, 2, 3)
SELECT *, (sum(new_hits) OVER (PARTITION BY host, day ORDER BY known_on))::BIGINT AS hits_known FROM c
"""


def arrays_table(spark: SparkSession, path: str) -> PeriodTable:
    return PeriodTable(spark, path, HOSTS_RESTATED, ["month_start", "metric_name"])


def news_by_month(restated: DataFrame) -> DataFrame:
    """What each arrival date tells about each host and month: known hits of the days it changes, zero for others."""
    days = F.map_from_entries(F.collect_list(F.struct(F.dayofmonth("day"), "hits_known")))
    news = restated.groupBy("known_on", month_start("day").alias("month_start"), "host").agg(days.alias("_days"))
    zero = F.lit(0).cast("bigint")
    elements = F.transform(F.sequence(F.lit(1), F.dayofmonth(F.last_day("month_start"))), lambda i: F.coalesce(F.element_at("_days", i), zero))
    return news.select("known_on", "month_start", "host", elements.alias(ARRAY), F.col("known_on").alias("updated_on"))


# A known total never falls, so the greater of two is the later one, and repeating an old run changes nothing.
_MERGE = {ARRAY: lambda old, new: F.zip_with(old, new, lambda a, b: F.greatest(a, b)), "updated_on": F.greatest}


def upsert_arrival(table: PeriodTable, news: DataFrame, arrival: dt.date, month: dt.date, checked: bool = True) -> None:
    """Correct one month's arrays by the hits that became known on ``arrival``; other rows stay as they are."""
    rows = news.where((F.col("known_on") == F.lit(arrival)) & (F.col("month_start") == F.lit(month)))
    table.upsert_partition(rows, ["host"], [ARRAY, "updated_on"], _MERGE, checked, month_start=month, metric_name=METRIC)


def upsert_arrivals(table: PeriodTable, restated: DataFrame) -> None:
    """Upsert the hits of every arrival date, in order, into the stored monthly arrays.

    What the dates tell is stored by date and month once, so a run reads its own. A table that holds earlier runs continues
    with its last one, which may have been cut short. Its keys are checked once, before the first run; every
    run keeps them unique.
    """
    require_valid(table.read(), ["host", "month_start", "metric_name"], None, table.path)
    last = table.read().agg(F.max("updated_on")).first()[0]
    news = news_by_month(restated if last is None else restated.where(F.col("known_on") >= F.lit(last)))
    path = run_folder(table.spark, "late_hits")
    rebalance(news, "known_on", "month_start").write.partitionBy("known_on", "month_start").parquet(path)
    news = table.spark.read.schema(news.schema).parquet(path)
    for arrival, month in sorted(tuple(r) for r in news.select("known_on", "month_start").distinct().collect()):
        upsert_arrival(table, news, arrival, month, checked=False)


def host_arrays_late_hits_upsert(spark: SparkSession, source_dir: str, state: str | None = None) -> DataFrame:
    """Monthly host arrays corrected in place as late hits arrive, one run per arrival date.

    With a ``state`` folder, the table stays there and the next call continues from its last arrival date.
    """
    table = arrays_table(spark, state or run_folder(spark, "late_hits_arrays"))
    upsert_arrivals(table, host_daily_hits_restated(spark, source_dir))
    return table.read().select("host", "month_start", "metric_name", ARRAY, "updated_on")


HOST_ARRAYS_LATE_HITS_UPSERT_SQL = f"""
WITH r AS ({HOST_DAILY_HITS_RESTATED_SQL}),
t AS (SELECT host, day, sum(new_hits)::BIGINT AS hits, max(known_on) AS known_on FROM r GROUP BY 1, 2),
m AS (SELECT host, date_trunc('month', day)::DATE AS month_start, map_from_entries(list((day, hits))) AS by_day, max(known_on) AS updated_on FROM t GROUP BY 1, 2)
SELECT host, month_start, 'site_hits' AS metric_name,
       list_transform(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY), lambda d: coalesce(by_day[d::DATE], 0)::BIGINT) AS host_activity_datelist,
       updated_on
FROM m
"""
