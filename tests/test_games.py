"""Box-score fact and game reports against DuckDB, plus hand-made edge rows."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_matches_oracle
from tidemark.plans import games as g

ORACLE_CASES = [
    (g.game_details_dedup, g.GAME_DETAILS_DEDUP_SQL),
    (g.player_season_averages, g.PLAYER_SEASON_AVERAGES_SQL),
    (g.player_career_totals, g.PLAYER_CAREER_TOTALS_SQL),
    (g.game_absence_summary, g.GAME_ABSENCE_SUMMARY_SQL),
    (g.team_season_records, g.TEAM_SEASON_RECORDS_SQL),
    (g.home_win_rate_by_season, g.HOME_WIN_RATE_BY_SEASON_SQL),
    (g.game_details_key_violations, g.GAME_DETAILS_KEY_VIOLATIONS_SQL),
    (g.game_domain_violations, g.GAME_DOMAIN_VIOLATIONS_SQL),
]
IDS = [c[0].__name__ for c in ORACLE_CASES]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=IDS)
def test_against_duckdb(spark, sf, job, sql):
    assert_matches_oracle(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=IDS)
def test_against_duckdb_on_odd_rows(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_oracle(job(spark, odd), sql, odd)


def test_minutes_and_flags(spark):
    from tidemark.functions.expressions import clock_minutes, contains_token

    # Made-up minutes and absence notes, including malformed ones.
    rows = [("12:30", "DNP - rest"), ("7", "dnp"), ("abc", None), (None, None), ("-", None), ("", None)]
    df = spark.createDataFrame(rows, "min string, comment string")
    got = df.select(clock_minutes("min").alias("m"), contains_token("comment", "DNP").alias("f")).collect()
    assert [r.m for r in got] == [12.5, 7.0, None, None, None, None]
    assert [r.f for r in got] == [True, False, False, False, False, False]


def test_dedup_ignores_input_order(spark, sf):
    from tidemark.sources.readers import read_table

    details = read_table(spark, sf, "game_details")
    games = read_table(spark, sf, "games")
    a = g.dedup_box_scores(details, games)
    b = g.dedup_box_scores(details.repartition(7).orderBy("pts"), games.repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fact_refuses_duplicate_keys(spark, tmp_path):
    from tidemark.sources.tables import KeyViolation
    from tidemark.sources.readers import read_table

    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    fact = g.dedup_box_scores(read_table(spark, sf, "game_details"), read_table(spark, sf, "games"))
    with pytest.raises(KeyViolation):
        g.store_fact(fact.unionByName(fact.limit(1)), str(tmp_path / "fact"))
