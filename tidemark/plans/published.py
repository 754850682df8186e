"""The stored models as named tables of the catalog, for readers who know no paths."""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import actors, datelists, hosts
from tidemark.session import run_folder
from tidemark.sources import schemas
from tidemark.sources.tables import create_table, insert_period, rebalance, require_valid


@dataclass(frozen=True)
class Model:
    """A table's columns, its period (the partition), its key, what it is about, and the job that computes it."""

    schema: str
    period: str
    keys: tuple[str, ...]
    entity: str
    job: Callable[[SparkSession, str], DataFrame]
    nullable: tuple[str, ...] = ()


MODELS = {
    "actors": Model(schemas.ACTORS, "current_year", ("actorid",), "actorid", actors.actors_snapshots_all_years),
    "actors_history_scd": Model(schemas.ACTORS_HISTORY, "current_year", ("actorid", "start_year"), "actorid", actors.actors_scd2_backfill),
    "user_devices_cumulated": Model(
        schemas.USER_DEVICES_CUMULATED, "curr_date", ("user_id", "device_id", "browser_type"), "user_id", datelists.user_devices_datelist_all_days, ("browser_type",)
    ),
    "hosts_cumulated": Model(schemas.HOSTS_CUMULATED, "month_start", ("host", "metric_name"), "host", hosts.hosts_cumulated_upsert),
}
_MARK = "published_model"


def declare(spark: SparkSession, name: str, folder: str) -> None:
    """Declare the empty table of model ``name``, nested columns included, with its files below ``folder``.

    A table of that name from an earlier publication gives way, its files stay; any other table is left alone and
    an error raised.
    """
    if spark.catalog.tableExists(name):
        if _MARK not in {r.key for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}:
            raise ValueError(f"{name} exists and is not a published model")
        spark.sql(f"DROP TABLE {name}")
    create_table(spark, name, schemas.parse_schema(MODELS[name].schema), [MODELS[name].period], f"{folder}/{name}")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{_MARK}' = 'true')")


def load_periods(rows: DataFrame, name: str, by_period: bool = False) -> None:
    """Store the periods that ``rows`` hold in model table ``name``; its other periods stay as they are.

    Refuses rows that share a key within a period or lack a part of it. Rows read from files that hold one period
    each can be stored as they lie, without a shuffle, if ``by_period`` says so.
    """
    model = MODELS[name]
    keys = [model.period, *model.keys]
    require_valid(rows, keys, None, name, [k for k in keys if k not in model.nullable])
    insert_period(rows if by_period else rebalance(rows, model.period), name)


def stored_periods(spark: SparkSession) -> DataFrame:
    """Rows and distinct entities of every period of every model table."""
    parts = [
        spark.table(name).groupBy(F.lit(name).alias("table_name"), F.col(m.period).cast("string").alias("period"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(m.entity).alias("entities"))
        for name, m in MODELS.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def publish_model_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the actor, actor history, user-device and host models as named tables; report what each period holds.

    The models don't depend on each other and each takes many short steps, so they are built side by side.
    """
    folder = run_folder(spark, "published")

    def publish(name: str) -> None:
        rows = MODELS[name].job(spark, source_dir)
        declare(spark, name, folder)
        load_periods(rows, name, by_period=True)

    with ThreadPoolExecutor(len(MODELS)) as pool:
        for done in [pool.submit(inheritable_thread_target(spark)(publish), name) for name in MODELS]:
            done.result()
    return stored_periods(spark)


PUBLISH_MODEL_TABLES_SQL = f"""
SELECT 'actors' AS table_name, current_year::VARCHAR AS period, count(*)::BIGINT AS row_count, count(DISTINCT actorid)::BIGINT AS entities
FROM ({actors.ACTORS_SNAPSHOTS_ALL_YEARS_SQL}) a GROUP BY 2
UNION ALL SELECT 'actors_history_scd', current_year::VARCHAR, count(*)::BIGINT, count(DISTINCT actorid)::BIGINT FROM ({actors.ACTORS_SCD2_BACKFILL_SQL}) h GROUP BY 2
UNION ALL SELECT 'user_devices_cumulated', curr_date::VARCHAR, count(*)::BIGINT, count(DISTINCT user_id)::BIGINT
FROM ({datelists.USER_DEVICES_DATELIST_ALL_DAYS_SQL}) u GROUP BY 2
UNION ALL SELECT 'hosts_cumulated', month_start::VARCHAR, count(*)::BIGINT, count(DISTINCT host)::BIGINT FROM ({hosts.HOSTS_CUMULATED_UPSERT_SQL}) c GROUP BY 2
"""
