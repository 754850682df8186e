"""Period tables: all-or-nothing partition writes, key and domain refusals, resume listing."""

from __future__ import annotations

import pytest

from tidemark.sources.tables import KeyViolation, PeriodTable, primary_key_violations

SCHEMA = "k string, label string, period int"


def _table(spark, tmp_path):
    return PeriodTable(spark, str(tmp_path / "t"), SCHEMA, ["period"])


def test_refused_write_leaves_partition_untouched(spark, tmp_path):
    t = _table(spark, tmp_path)
    good = spark.createDataFrame([("a", "x"), ("b", "y")], "k string, label string")
    t.write_partition(good, keys=["k"], domains={"label": ("x", "y")}, period=1)
    dup = spark.createDataFrame([("a", "x"), ("a", "y")], "k string, label string")
    with pytest.raises(KeyViolation):
        t.write_partition(dup, keys=["k"], period=1)
    bad_label = spark.createDataFrame([("c", "z")], "k string, label string")
    with pytest.raises(KeyViolation):
        t.write_partition(bad_label, keys=["k"], domains={"label": ("x", "y")}, period=1)
    null_key = spark.createDataFrame([(None, "x")], "k string, label string")
    with pytest.raises(KeyViolation):
        t.write_partition(null_key, keys=["k"], period=1)
    assert sorted((r.k, r.label) for r in t.read(period=1).collect()) == [("a", "x"), ("b", "y")]


def test_partitions_are_independent_and_listed(spark, tmp_path):
    t = _table(spark, tmp_path)
    assert t.stored_partitions() == [] and t.read().count() == 0
    for p in (3, 1, 2):
        t.write_partition(spark.createDataFrame([(f"k{p}", "x")], "k string, label string"), period=p)
    t.write_partition(spark.createDataFrame([("k2b", "x")], "k string, label string"), period=2)
    assert t.stored_partitions() == [(1,), (2,), (3,)]
    assert sorted(r.k for r in t.read().collect()) == ["k1", "k2b", "k3"]


def test_upsert_replaces_listed_columns_only(spark, tmp_path):
    t = _table(spark, tmp_path)
    t.write_partition(spark.createDataFrame([("a", "x"), ("b", "y")], "k string, label string"), period=1)
    t.upsert_partition(
        spark.createDataFrame([("b", "z"), ("c", "w")], "k string, label string"), ["k"], ["label"], period=1
    )
    assert sorted((r.k, r.label) for r in t.read(period=1).collect()) == [("a", "x"), ("b", "z"), ("c", "w")]


def test_null_key_values_group_when_allowed(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, None)], "a int, b string")
    assert primary_key_violations(df, ["a", "b"], not_null=["a"]).count() == 1


def test_csv_scan_catalog_table_and_period_insert(spark, tmp_path):
    from pyspark.sql import types as T

    from tidemark.sources.readers import scan_csv, scan_table
    from tidemark.sources.tables import create_table, insert_period

    csv = tmp_path / "in.csv"  # a made-up three-row file
    csv.write_text("k,n,period\na,1,1\nb,2,1\nc,3,2\n")
    inferred = scan_csv(spark, str(csv))
    assert dict(inferred.dtypes) == {"k": "string", "n": "int", "period": "int"}
    declared = scan_csv(spark, str(csv), T.StructType.fromDDL("k string, n bigint, period int"))
    assert dict(declared.dtypes)["n"] == "bigint"

    schema = T.StructType.fromDDL("k string, n bigint, period int")
    create_table(spark, "periods_test", schema, ["period"], str(tmp_path / "periods"))
    insert_period(declared.where("period = 1"), "periods_test")
    insert_period(declared.where("period = 2"), "periods_test")
    insert_period(declared.where("period = 1").where("k = 'a'"), "periods_test")
    rows = sorted((r.k, r.period) for r in scan_table(spark, "periods_test").collect())
    assert rows == [("a", 1), ("c", 2)]
    spark.sql("DROP TABLE periods_test")


def test_fixed_day_rollup_and_helpers(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from tidemark.functions.expressions import array_has_date, date_series, parse_bits
    from tidemark.plans.hosts import rollup_first_days

    # Made-up monthly arrays of two hosts of unequal length.
    reduced = spark.createDataFrame(
        [("h1", dt.date(2023, 1, 1), "site_hits", [2, 0]), ("h2", dt.date(2023, 1, 1), "site_hits", [1])],
        "host string, month_start date, metric_name string, host_activity_datelist array<bigint>",
    )
    got = [(r.adjusted_date.day, r.value) for r in rollup_first_days(reduced, 3).orderBy("adjusted_date").collect()]
    assert got == [(1, 3), (2, 0), (3, None)]
    row = spark.range(1).select(
        F.size(date_series(F.lit(dt.date(2023, 1, 5)), F.lit(dt.date(2023, 1, 1)))).alias("empty"),
        F.size(date_series(F.lit(dt.date(2023, 1, 1)), F.lit(dt.date(2023, 1, 5)))).alias("five"),
        parse_bits(F.lit("11111110000000000000000000000000")).alias("weekly"),
        array_has_date(F.lit(None).cast("array<date>"), F.lit(dt.date(2023, 1, 1))).alias("none"),
    ).first()
    assert (row.empty, row.five, row.weekly, row.none) == (0, 5, 0xFE000000, False)


def test_derived_session_inherits_settings_and_shares_the_catalog(spark, tmp_path):
    from tidemark.session import derived_session

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    child = derived_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert child.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")
    assert child.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
    assert child.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before
    spark.range(3).write.option("path", str(tmp_path / "shared")).saveAsTable("derived_session_probe")
    assert child.table("derived_session_probe").count() == 3
    spark.sql("DROP TABLE derived_session_probe")
