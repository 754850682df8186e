"""Match reports against DuckDB, plus plan checks for the broadcast and bucketed joins."""

from __future__ import annotations

import math

import pytest

from tests.oracle import assert_matches_oracle
from tidemark.plans import matches as m

ORACLE_CASES = [
    (m.player_performance_view, m.PLAYER_PERFORMANCE_VIEW_SQL),
    (m.avg_kills_per_player, m.AVG_KILLS_PER_PLAYER_SQL),
    (m.kill_leaderboard_top20, m.KILL_LEADERBOARD_TOP20_SQL),
    (m.most_played_playlist, m.MOST_PLAYED_PLAYLIST_SQL),
    (m.most_played_map, m.MOST_PLAYED_MAP_SQL),
    (m.killing_spree_by_map, m.KILLING_SPREE_BY_MAP_SQL),
    (m.playlist_map_summary, m.PLAYLIST_MAP_SUMMARY_SQL),
    (m.most_played_playlist_fanout, m.MOST_PLAYED_PLAYLIST_FANOUT_SQL),
    (m.most_played_map_fanout, m.MOST_PLAYED_MAP_FANOUT_SQL),
    (m.playlist_map_summary_fanout, m.PLAYLIST_MAP_SUMMARY_FANOUT_SQL),
    (m.avg_kills_per_player_fanout, m.AVG_KILLS_PER_PLAYER_FANOUT_SQL),
    (m.killing_spree_by_map_fanout, m.KILLING_SPREE_BY_MAP_FANOUT_SQL),
    (m.player_kd_ratio, m.PLAYER_KD_RATIO_SQL),
    (m.player_win_rate_by_playlist, m.PLAYER_WIN_RATE_BY_PLAYLIST_SQL),
    (m.map_plays_weekly, m.MAP_PLAYS_WEEKLY_SQL),
    (m.medal_counts_per_player, m.MEDAL_COUNTS_PER_PLAYER_SQL),
    (m.match_team_results, m.MATCH_TEAM_RESULTS_SQL),
    (m.medal_awards_named, m.MEDAL_AWARDS_NAMED_SQL),
    (m.medals_maps_by_name, m.MEDALS_MAPS_BY_NAME_SQL),
    (m.awards_to_maps_chain, m.AWARDS_TO_MAPS_CHAIN_SQL),
    (m.match_tables_bucketed, m.MATCH_TABLES_BUCKETED_SQL),
    (m.match_bucketed_join, m.MATCH_BUCKETED_JOIN_SQL),
    (m.match_bucketed_join_by_player, m.MATCH_BUCKETED_JOIN_BY_PLAYER_SQL),
    (m.match_integrity_check, m.MATCH_INTEGRITY_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_against_duckdb(spark, sf, job, sql):
    assert_matches_oracle(job(spark, sf), sql, sf)


@pytest.mark.parametrize("job,sql", ORACLE_CASES[:12], ids=[c[0].__name__ for c in ORACLE_CASES[:12]])
def test_against_duckdb_on_odd_rows(spark, job, sql):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_matches_oracle(job(spark, odd), sql, odd)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_are_broadcast(spark, sf):
    plan = _plan(m.medal_awards_named(spark, sf))
    assert "BroadcastHashJoin" in plan
    chain = _plan(m.awards_to_maps_chain(spark, sf))
    assert "BroadcastHashJoin" in chain and "SortMergeJoin" in chain


def test_bucketed_joins_do_not_shuffle(spark, sf):
    m.store_bucketed(spark, sf)
    for df in (m.bucketed_three_way_join(spark), m.bucketed_join_by_player(spark)):
        plan = _plan(df)
        assert "SortMergeJoin" in plan
        assert "Exchange" not in plan, plan


def test_percentiles_are_values_of_the_group(spark, sf):
    from tests.oracle import duckdb_rows

    got = {r.playlist_id: r for r in m.approx_kill_percentiles_per_playlist(spark, sf).collect()}
    cols, rows = duckdb_rows(
        "SELECT m.playlist_id, md.player_total_kills FROM match_details md JOIN matches m USING (match_id)", sf
    )
    by_playlist: dict = {}
    for p, k in rows:
        by_playlist.setdefault(p, []).append(k)
    for p, kills in by_playlist.items():
        kills.sort()
        n = len(kills)
        assert got[p].rows == n
        for q, v in ((0.5, got[p].p50_kills), (0.9, got[p].p90_kills), (0.99, got[p].p99_kills)):
            below = sum(1 for k in kills if k < v)
            at_or_below = sum(1 for k in kills if k <= v)
            assert v in kills
            target = math.ceil(q * n)  # rank of the exact percentile
            assert below + 1 - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_distinct_players_within_error(spark, sf):
    from tests.oracle import duckdb_rows

    got = {r.mapid: r.players for r in m.approx_distinct_players_per_map(spark, sf).collect()}
    _, rows = duckdb_rows(
        "SELECT m.mapid, count(DISTINCT md.player_gamertag) FROM match_details md "
        "JOIN matches m USING (match_id) WHERE m.mapid IS NOT NULL GROUP BY 1",
        sf,
    )
    assert set(got) == {r[0] for r in rows}
    for mapid, exact in rows:
        assert abs(got[mapid] - exact) <= 0.05 * exact


def test_several_files_per_bucket_still_join_without_shuffle(spark, sf, tmp_path):
    from tidemark.session import derived_session
    from tidemark.sources.readers import read_table
    from tidemark.sources.tables import sink_bucketed

    for t in ("match_details", "medals_matches_players"):
        sink_bucketed(read_table(spark, sf, t), f"{t}_by_match_x3", "match_id", 16, str(tmp_path / t), files_per_bucket=3)
    s = derived_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    md = s.table("match_details_by_match_x3").alias("md")
    mp = s.table("medals_matches_players_by_match_x3").alias("mp")
    joined = md.join(mp, md["match_id"] == mp["match_id"])
    assert "Exchange" not in _plan(joined)
    files = s.table("match_details_by_match_x3").inputFiles()
    assert len(files) > 16
    raw = read_table(spark, sf, "match_details").alias("a").join(
        read_table(spark, sf, "medals_matches_players").alias("b"), "match_id"
    )
    assert joined.count() == raw.count()
    for t in ("match_details", "medals_matches_players"):
        spark.sql(f"DROP TABLE {t}_by_match_x3")


def test_avg_kills_reads_bucketed_tables_without_shuffle_before_grouping(spark, sf):
    plan = _plan(m.avg_kills_per_player(spark, sf))
    assert "SortMergeJoin" in plan and "LeftOuter" in plan
    assert plan.count("Exchange") == 1  # only the grouping by player


def _worked_match_tables(spark):
    # Made-up matches: m1 (playlist A, map x) with three players and three awards; m2, m3, m4
    # (playlist B, map y) with one player each; m4 has no awards.
    details = spark.createDataFrame(
        [("m1", "p1", 10, 1), ("m1", "p2", 2, 0), ("m1", "p3", 0, 0), ("m2", "p1", 4, 1),
         ("m3", "p2", 6, 1), ("m4", "p3", 8, 1)],
        "match_id string, player_gamertag string, player_total_kills int, did_win int",
    )
    matches = spark.createDataFrame(
        [("m1", "A", "x"), ("m2", "B", "y"), ("m3", "B", "y"), ("m4", "B", "y")],
        "match_id string, playlist_id string, mapid string",
    )
    awards = spark.createDataFrame(
        [("m1", "p1", 1, 1), ("m1", "p1", 2, 1), ("m1", "p2", 2, 1), ("m2", "p1", 1, 1), ("m3", "p2", 1, 1)],
        "match_id string, player_gamertag string, medal_id bigint, count int",
    )
    medals = spark.createDataFrame([(1, "Killing Spree"), (2, "Other")], "medal_id bigint, name string")
    maps = spark.createDataFrame([("x", "x"), ("y", "y")], "mapid string, name string")
    return details, matches, awards, medals, maps


def test_worked_match_example_both_grains(spark):
    details, matches, awards, medals, maps = _worked_match_tables(spark)

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(m.kills_per_player(details).select("player_gamertag", "avg_kills")) == [
        ("p1", 7.0), ("p2", 4.0), ("p3", 4.0)]
    assert rows(m.fanout_kills_per_award_holder(details, matches, awards)) == [("p1", 4.0), ("p2", 4.5)]
    assert rows(m.plays_per_playlist(matches)) == [("A", 1), ("B", 3)]
    assert rows(m.fanout_plays_per_playlist(details, matches, awards)) == [("A", 9), ("B", 2)]
    assert rows(m.plays_per_map(matches)) == [("x", 1), ("y", 3)]
    assert rows(m.fanout_plays_per_map(details, matches, awards)) == [("x", 9), ("y", 2)]
    assert rows(m.killing_sprees_by_map_name(awards, medals, matches, maps)) == [("x", 1), ("y", 2)]
    assert rows(m.fanout_medals_by_map_name(details, matches, awards, maps)) == [("x", 9), ("y", 2)]
    assert rows(m.playlist_map_kills(details, matches)) == [("A", "x", 4.0, 1), ("B", "y", 6.0, 3)]
    assert rows(m.fanout_playlist_map_kills(details, matches, awards)) == [("A", "x", 4.0, 9), ("B", "y", 5.0, 2)]
