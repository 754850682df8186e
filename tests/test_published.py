"""Named model tables: typed columns, one partition per period, refused keys, and reloads of one period."""

from __future__ import annotations

import datetime as dt
import threading
from dataclasses import replace

import pytest

from tests.oracle import assert_matches_oracle
from tidemark.plans import published
from tidemark.sources.schemas import parse_schema
from tidemark.sources.tables import KeyViolation

JAN, FEB = dt.date(2023, 1, 1), dt.date(2023, 2, 1)


def hosts(spark, rows):
    return spark.createDataFrame([(h, m, "site_hits", a) for h, m, a in rows], parse_schema(published.MODELS["hosts_cumulated"].schema))


def test_report_matches_sql_and_tables_have_their_types(spark, tiny):
    assert_matches_oracle(published.publish_model_tables(spark, tiny), published.PUBLISH_MODEL_TABLES_SQL, tiny)
    for name, model in published.MODELS.items():
        columns = {f.name: f.dataType for f in spark.table(name).schema}
        assert columns == {f.name: f.dataType for f in parse_schema(model.schema)}
        assert [c.name for c in spark.catalog.listColumns(name) if c.isPartition] == [model.period]


def test_reloading_a_period_replaces_only_that_period(spark, tmp_path):
    published.declare(spark, "hosts_cumulated", str(tmp_path / "a"))
    published.load_periods(hosts(spark, [("a", JAN, [1]), ("b", JAN, [2]), ("a", FEB, [3])]), "hosts_cumulated")
    published.load_periods(hosts(spark, [("c", JAN, [4])]), "hosts_cumulated")
    tell = lambda: sorted((r.host, r.month_start, r.host_activity_datelist) for r in spark.sql("SELECT * FROM hosts_cumulated").collect())
    assert tell() == [("a", FEB, [3]), ("c", JAN, [4])]
    for bad in ([("d", JAN, [1]), ("d", JAN, [2])], [(None, JAN, [1])]):
        with pytest.raises(KeyViolation):
            published.load_periods(hosts(spark, bad), "hosts_cumulated")
    assert tell() == [("a", FEB, [3]), ("c", JAN, [4])]
    published.declare(spark, "hosts_cumulated", str(tmp_path / "b"))
    assert tell() == []


def test_rows_stored_by_period_load_without_a_shuffle(spark, tmp_path, monkeypatch):
    hosts(spark, [("a", JAN, [1]), ("b", JAN, [2]), ("a", FEB, [3])]).write.partitionBy("month_start").parquet(str(tmp_path / "stored"))
    plans, insert = [], published.insert_period
    monkeypatch.setattr(published, "insert_period", lambda rows, name: (plans.append(rows._jdf.queryExecution().toString()), insert(rows, name)))
    published.declare(spark, "hosts_cumulated", str(tmp_path / "table"))
    published.load_periods(spark.read.parquet(str(tmp_path / "stored")), "hosts_cumulated", by_period=True)
    assert "Exchange" not in plans[0]
    assert sorted((r.host, r.month_start) for r in spark.table("hosts_cumulated").collect()) == [("a", JAN), ("a", FEB), ("b", JAN)]


def test_models_are_built_side_by_side(spark, monkeypatch):
    together = threading.Barrier(len(published.MODELS), timeout=60)

    def empty(schema):
        return lambda spark, source_dir: (together.wait(), spark.createDataFrame([], parse_schema(schema)))[1]

    monkeypatch.setattr(published, "MODELS", {name: replace(m, job=empty(m.schema)) for name, m in published.MODELS.items()})
    assert published.publish_model_tables(spark, "unused").count() == 0


def test_a_strangers_table_is_left_alone(spark, tmp_path):
    published.declare(spark, "actors", str(tmp_path))
    spark.sql("DROP TABLE actors")
    spark.sql(f"CREATE TABLE actors (name string) USING parquet LOCATION '{tmp_path / 'other'}'")
    try:
        with pytest.raises(ValueError, match="not a published model"):
            published.declare(spark, "actors", str(tmp_path))
    finally:
        spark.sql("DROP TABLE actors")
