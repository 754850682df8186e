"""Stored state keeps what it should: skipped days, earlier activity, empty reruns and NULL updates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.expressions import clock_minutes, wall_time
from tidemark.plans import actors, datelists, hosts, matches
from tidemark.session import derived_session
from tidemark.sources.readers import read_table
from tidemark.sources.schemas import RAW_SCHEMAS
from tidemark.sources.tables import PeriodTable
from tidemark.streaming.hits import active_days_stream
from tidemark.streaming.medals import MEDAL_TALLY_SCHEMA, medal_tally_stream
from tidemark.streaming.sinks import merge_into

JAN = [dt.date(2023, 1, d) for d in range(1, 32)]


def test_days_skipped_between_two_runs_are_filled(spark, tmp_path):
    counts = spark.createDataFrame([("h", JAN[i], i + 1) for i in range(8)], "host string, day date, hits bigint")
    table = hosts.hosts_table(spark, str(tmp_path / "hosts"))
    hosts.advance_to(table, counts, JAN[2])
    hosts.advance_to(table, counts, JAN[7])
    assert table.read().first().host_activity_datelist == [1, 2, 3, 4, 5, 6, 7, 8]


def test_empty_rerun_and_null_update_replace_stored_rows(spark, tmp_path):
    table = PeriodTable(spark, str(tmp_path / "t"), "k string, v int, p int", ["p"])
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    table.write_partition(rows, p=1)
    table.write_partition(rows, p=2)
    table.upsert_partition(spark.createDataFrame([("a", None), ("c", 3)], "k string, v int"), ["k"], ["v"], p=1)
    assert sorted(map(tuple, table.read(p=1).collect())) == [("a", None, 1), ("b", 2, 1), ("c", 3, 1)]
    table.write_partition(rows.where("v > 9"), p=1)
    assert [tuple(r) for r in table.read().orderBy("k").collect()] == [("a", 1, 2), ("b", 2, 2)]


def test_chains_keep_activity_from_before_their_first_period(spark, tmp_path):
    seen = spark.createDataFrame([(1, 2, "Firefox", dt.date(2022, 12, 30)), (1, 3, "Chrome", JAN[0])], "user_id bigint, device_id bigint, browser_type string, day date")
    lists = datelists.datelist_table(spark, str(tmp_path / "lists"))
    datelists.backfill(lists, seen, JAN[0], JAN[1])
    assert lists.read(curr_date=JAN[1]).count() == 2
    films = spark.createDataFrame(
        [("Old Hand", "nm1", "First", 1960, 10, 8.5, "tt1"), ("New Face", "nm2", "Second", 1970, 10, 7.5, "tt2")],
        "actor string, actorid string, film string, year int, votes int, rating float, filmid string",
    )
    table = actors.actors_table(spark, str(tmp_path / "actors"))
    actors.backfill(table, films, 1970, 1971)
    assert {r.actorid: r.is_active for r in table.read(current_year=1970).collect()} == {"nm1": False, "nm2": True}


def test_medal_tally_survives_a_restart_with_new_awards(spark, tmp_path):
    medals = spark.createDataFrame([(1, "One"), (2, "Two")], "medal_id bigint, name string")
    source, folder = str(tmp_path / "awards"), str(tmp_path / "state")
    schema = "match_id string, player_gamertag string, medal_id bigint, count int"
    for awards in ([("m", "p", 1, 2)], [("m", "q", 2, 5), ("n", "p", 1, 1)]):
        spark.createDataFrame(awards, schema).write.mode("append").parquet(source)
        table = medal_tally_stream(spark.readStream.schema(schema).parquet(source), medals, folder)
    got = spark.read.schema(MEDAL_TALLY_SCHEMA).parquet(table).orderBy("medal_id").collect()
    assert [tuple(r) for r in got] == [(1, "One", 2, 3), (2, "Two", 1, 5)]


def test_merge_replaces_stored_keys_and_leaves_other_partitions(spark, tmp_path):
    path, schema = str(tmp_path / "merged"), "k string, v int, p int"
    merge_into(spark.createDataFrame([("a", 1, 1), ("b", 2, 1), ("c", 3, 2)], schema), path, schema, ["k"], "p")
    untouched = {f for f in spark.read.parquet(path).inputFiles() if "p=2" in f}
    merge_into(spark.createDataFrame([("a", 9, 1), ("d", 4, 1)], schema), path, schema, ["k"], "p")
    assert sorted(map(tuple, spark.read.schema(schema).parquet(path).collect())) == [("a", 9, 1), ("b", 2, 1), ("c", 3, 2), ("d", 4, 1)]
    assert {f for f in spark.read.parquet(path).inputFiles() if "p=2" in f} == untouched


def test_text_with_a_final_line_break_does_not_parse(spark):
    row = spark.createDataFrame([("12:30\n", "2023-01-01 00:00:00\n")], "m string, t string").select(clock_minutes("m").alias("m"), wall_time("t").alias("t")).first()
    assert row.m is None and row.t is None


def test_tables_are_read_from_csv_where_there_is_no_parquet(spark, sf, tmp_path):
    maps = read_table(spark, sf, "maps")
    maps.write.option("header", True).option("escape", '"').csv(str(tmp_path / "maps.csv"))
    got = read_table(spark, str(tmp_path), "maps")
    assert got.schema == maps.schema and got.select("mapid").exceptAll(maps.select("mapid")).isEmpty()
    assert got.where(F.col("name").isNull()).isEmpty()


def test_jobs_called_again_continue_from_their_state_folder(spark, tiny, tmp_path):
    def rows(df):
        return sorted(map(str, df.collect()))

    state = str(tmp_path / "lists")
    stored = set(datelists.user_devices_datelist_all_days(spark, tiny, JAN[0], JAN[1], state).inputFiles())
    resumed = datelists.user_devices_datelist_all_days(spark, tiny, JAN[0], JAN[3], state)
    assert stored and stored <= set(resumed.inputFiles())
    assert rows(resumed) == rows(datelists.user_devices_datelist_all_days(spark, tiny, JAN[0], JAN[3]))

    state = str(tmp_path / "hosts")
    hosts.hosts_cumulated_upsert(spark, tiny, JAN[0], JAN[1], state)
    resumed = hosts.hosts_cumulated_upsert(spark, tiny, JAN[0], JAN[3], state)
    assert rows(resumed) == rows(hosts.hosts_cumulated_upsert(spark, tiny, JAN[0], JAN[3]))

    state = str(tmp_path / "actors")
    stored = set(actors.actors_snapshots_all_years(spark, tiny, 1990, 1991, state).inputFiles())
    resumed = actors.actors_snapshots_all_years(spark, tiny, 1990, 1992, state)
    assert stored and stored <= set(resumed.inputFiles())
    assert rows(resumed) == rows(actors.actors_snapshots_all_years(spark, tiny, 1990, 1992))


def test_bucketed_tables_are_kept_until_their_input_changes(spark, tiny, tmp_path):
    def store():
        matches.store_bucketed(spark, str(tmp_path), tables=("matches",))
        return set(spark.table(matches.bucketed_name("matches")).inputFiles())

    rows = read_table(spark, tiny, "matches")
    rows.write.parquet(str(tmp_path / "matches.parquet"))
    first = store()
    assert first and store() == first
    rows.limit(3).write.mode("append").parquet(str(tmp_path / "matches.parquet"))
    assert store().isdisjoint(first)
    assert spark.table(matches.bucketed_name("matches")).count() == rows.count() + 3


def test_a_batch_of_one_day_leaves_the_other_days_files_untouched(spark, tmp_path):
    # Made-up hits: the second batch repeats one key's day and adds another device's.
    devices = spark.createDataFrame([(1, "Firefox"), (2, None)], "device_id bigint, browser_type string")
    source, columns = str(tmp_path / "hits"), RAW_SCHEMAS["web_events"]
    files = []
    for hits in ([(1, "2023-01-01"), (1, "2023-01-02")], [(1, "2023-01-02"), (2, "2023-01-02")]):
        events = [("/a", None, 7, device, "h", f"{day} 10:00:00") for device, day in hits]
        spark.createDataFrame(events, columns).write.mode("append").parquet(source)
        table = active_days_stream(spark.readStream.schema(columns).parquet(source), devices, str(tmp_path / "state"))
        files.append({f for f in spark.read.parquet(table).inputFiles() if "day=2023-01-01" in f})
    assert files[0] and files[0] == files[1]
    lists = datelists.datelists_as_of(spark.read.parquet(table), JAN[1]).collect()
    assert {(r.device_id, r.browser_type): r.device_activity_datelist for r in lists} == {(1, "Firefox"): JAN[:2], (2, None): [JAN[1]]}


def test_merged_rows_take_one_file_a_period_without_adaptive_execution(spark, tmp_path):
    # Streams with state run so.
    fixed = derived_session(spark, {"spark.sql.adaptive.enabled": "false"})
    rows = fixed.range(80).selectExpr("CAST(id AS string) AS k", "CAST(id AS int) AS v", "CAST(id % 2 AS int) AS p").repartition(4)
    merge_into(rows, str(tmp_path / "t"), "k string, v int, p int", ["k"], "p")
    stored = spark.read.parquet(str(tmp_path / "t"))
    assert stored.count() == 80 and len(stored.inputFiles()) == 2
    assert fixed.conf.get("spark.sql.adaptive.enabled") == "false"
