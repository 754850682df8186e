"""Actor dimension, type-2 history and analytics against DuckDB, plus worked examples."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_oracle
from tidemark.plans import actors as a

ORACLE_CASES = [
    (a.actors_cumulate_year, a.ACTORS_CUMULATE_YEAR_SQL),
    (a.actors_scd2_backfill, a.ACTORS_SCD2_BACKFILL_SQL),
    (a.actors_scd2_incremental, a.ACTORS_SCD2_INCREMENTAL_SQL),
    (a.actors_state_spans, a.ACTORS_STATE_SPANS_SQL),
    (a.actors_new_in_year, a.ACTORS_NEW_IN_YEAR_SQL),
    (a.actors_changed_in_year, a.ACTORS_CHANGED_IN_YEAR_SQL),
    (a.actor_quality_transitions, a.ACTOR_QUALITY_TRANSITIONS_SQL),
    (a.actor_active_streaks, a.ACTOR_ACTIVE_STREAKS_SQL),
    (a.actor_credit_duplicates, a.ACTOR_CREDIT_DUPLICATES_SQL),
    (a.actors_history_all_years, a.ACTORS_HISTORY_ALL_YEARS_SQL),
]
IDS = [c[0].__name__ for c in ORACLE_CASES]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=IDS)
def test_against_duckdb(spark, sf, job, sql):
    assert_matches_oracle(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=IDS)
def test_against_duckdb_on_odd_rows(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_oracle(job(spark, odd), sql, odd)


def test_yearly_backfill_matches_oracle(spark, tiny):
    assert_matches_oracle(a.actors_snapshots_all_years(spark, tiny), a.ACTORS_SNAPSHOTS_ALL_YEARS_SQL, tiny)


def _worked_example(spark):
    # Made-up credits: a1 rated 8.5 and 7.5 in 1970, 7.5 in 1971, none in 1972, 7.25 in 1973;
    # a2 rated 6.0 in 1970, unrated in 1971, 9.0 in 1972; a3 rated 7.0 in 1973.
    rows = [
        ("A One", "a1", "f1", 1970, 10, 8.5, "t1"), ("A One", "a1", "f2", 1970, 10, 7.5, "t2"),
        ("A One", "a1", "f3", 1971, 10, 7.5, "t3"), ("A One", "a1", "f4", 1973, 10, 7.25, "t4"),
        ("A Two", "a2", "f5", 1970, 10, 6.0, "t5"), ("A Two", "a2", "f6", 1971, 10, None, "t6"),
        ("A Two", "a2", "f7", 1972, 10, 9.0, "t7"), ("A Three", "a3", "f8", 1973, 10, 7.0, "t8"),
    ]
    schema = "actor string, actorid string, film string, year int, votes int, rating float, filmid string"
    return spark.createDataFrame(rows, schema)


EXPECTED_HISTORY = sorted([
    ("a1", "good", True, 1970, 1971), ("a1", "good", False, 1972, 1972), ("a1", "good", True, 1973, 1973),
    ("a2", "bad", True, 1970, 1971), ("a2", "star", True, 1972, 1972), ("a2", "star", False, 1973, 1973),
    ("a3", "average", True, 1973, 1973),
])


def test_worked_example_backfill_and_incremental_agree(spark, tmp_path):
    films = _worked_example(spark)
    states = a.yearly_states(films, 1973)
    runs = a.scd2_runs(states, 1973)
    got = sorted((r.actorid, r.quality_class, r.is_active, r.start_year, r.end_year) for r in runs.collect())
    assert got == EXPECTED_HISTORY

    actors = a.actors_table(spark, str(tmp_path / "actors"))
    staged = a.stage_credits(films, str(tmp_path / "credits"))
    a.backfill(actors, staged, 1970, 1973)
    sizes = {r.actorid: len(r.films) for r in actors.read(current_year=1973).collect()}
    assert sizes == {"a1": 4, "a2": 3, "a3": 1}
    assert actors.read().count() == 9

    history = a.history_table(spark, str(tmp_path / "history"))
    history.write_partition(a.scd2_runs(a.yearly_states(films, 1970), 1970), current_year=1970)
    for y in (1971, 1972, 1973):
        a.history_step(history, actors, y)
    got = sorted(
        (r.actorid, r.quality_class, r.is_active, r.start_year, r.end_year)
        for r in history.read(current_year=1973).collect()
    )
    assert got == EXPECTED_HISTORY
    spans = a.state_spans(states, 1973).where("actorid = 'a1' AND is_active").collect()
    assert [(r.start_year, r.end_year) for r in spans] == [(1970, 1973)]


def test_snapshot_rerun_changes_nothing(spark, tmp_path):
    films = _worked_example(spark)
    actors = a.actors_table(spark, str(tmp_path / "actors"))
    staged = a.stage_credits(films, str(tmp_path / "credits"))
    a.advance_to(actors, staged, 1972)
    before = sorted(map(str, actors.read().collect()))
    a.step(actors, staged, 1972)
    assert sorted(map(str, actors.read().collect())) == before


def test_chain_refuses_a_corrupt_resumed_partition(spark, tmp_path):
    from tidemark.sources.tables import KeyViolation

    films = _worked_example(spark)
    actors = a.actors_table(spark, str(tmp_path / "actors"))
    staged = a.stage_credits(films, str(tmp_path / "credits"))
    a.backfill(actors, staged, 1970, 1971)
    stored = actors.read(current_year=1971)
    actors.write_partition(stored.unionByName(stored.limit(1)), current_year=1971)
    with pytest.raises(KeyViolation):
        a.backfill(actors, staged, 1970, 1973)
    assert (1972,) not in actors.stored_partitions()


def test_chain_refuses_credits_without_a_key(spark, tmp_path):
    from tidemark.sources.tables import KeyViolation

    films = _worked_example(spark).unionByName(
        spark.createDataFrame([("Nobody", None, "f9", 1971, 1, 5.0, "t9")], _worked_example(spark).schema)
    )
    actors = a.actors_table(spark, str(tmp_path / "actors"))
    staged = a.stage_credits(films, str(tmp_path / "credits"))
    with pytest.raises(KeyViolation):
        a.backfill(actors, staged, 1970, 1973)


def test_cumulative_step_is_generic_over_column_roles(spark):
    # Made-up seasons of two players; scores are points per game, bands are made up too.
    dim = a.Dimension(
        key="player_id", name="player_name", items=("game_id", "pts"), item_order="game_id", score="pts",
        period="season", history="games", label="tier", active="played", current="as_of_season",
        bands=((25.0, "elite"), (15.0, "starter")), fallback="bench",
    )
    rows = spark.createDataFrame(
        [(1, "Ann", 11, 30, 2020), (1, "Ann", 12, 24, 2020), (2, "Bo", 13, 10, 2020), (2, "Bo B", 21, None, 2021)],
        "player_id int, player_name string, game_id int, pts int, season int",
    )
    empty = spark.createDataFrame(
        [], "player_name string, player_id int, games array<struct<game_id:int,pts:int>>, tier string, "
        "played boolean, as_of_season int",
    )
    s2020 = a.cumulate(empty, rows.where("season = 2020"), 2020, dim)
    s2021 = a.cumulate(s2020, rows.where("season = 2021"), 2021, dim)
    got = {r.player_id: (r.player_name, [g.game_id for g in r.games], r.tier, r.played) for r in s2021.collect()}
    assert got == {1: ("Ann", [11, 12], "elite", False), 2: ("Bo B", [13, 21], "bench", True)}
    one_pass = a.snapshot_as_of(rows, 2021, dim).select(*s2021.columns)
    assert sorted(map(repr, one_pass.collect())) == sorted(map(repr, s2021.collect()))
    assert s2021.where(F.col("as_of_season") != 2021).count() == 0


def test_incremental_history_resumes_after_a_stop(spark, tmp_path):
    films = _worked_example(spark)
    staged = a.stage_credits(films, str(tmp_path / "credits"))
    history = a.history_table(spark, str(tmp_path / "history"))
    actors = a.actors_table(spark, str(tmp_path / "actors"))
    a.advance_history_to(history, actors, staged, 1972)  # seeds 1971, steps 1972, then stops
    assert [p[0] for p in history.stored_partitions()] == [1971, 1972]
    a.advance_history_to(history, actors, staged, 1973)  # resumes at 1973
    got = sorted(
        (r.actorid, r.quality_class, r.is_active, r.start_year, r.end_year)
        for r in history.read(current_year=1973).collect()
    )
    assert got == EXPECTED_HISTORY


def test_history_is_worked_out_once_to_be_checked_and_stored(spark, tmp_path, monkeypatch):
    from tidemark.sources.tables import KeyViolation, PeriodTable

    plans, write = [], PeriodTable.write_partition
    monkeypatch.setattr(PeriodTable, "write_partition", lambda self, df, **k: (plans.append(df._jdf.queryExecution().executedPlan().toString()), write(self, df, **k)))
    table = a.history_table(spark, str(tmp_path / "history"))
    states = a.yearly_states(_worked_example(spark), 1973)
    a._write_history(table, a.scd2_runs(states, 1973), 1973)
    assert "InMemoryTableScan" in plans[0]
    stored = table.read(current_year=1973)
    assert len(stored.inputFiles()) == 1 and stored.count() == len(EXPECTED_HISTORY)
    for bad in (stored.unionByName(stored), stored.withColumn("actorid", F.lit(None).cast("string"))):
        with pytest.raises(KeyViolation):
            a._write_history(table, bad, 1973)
    assert table.read(current_year=1973).count() == len(EXPECTED_HISTORY)
