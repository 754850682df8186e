"""Physical-plan properties that keep the jobs scalable."""

from __future__ import annotations

import pytest

from tidemark.plans import datelists, games, hits, matches
from tidemark.sources.readers import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _no_broadcast(spark):
    from tidemark.session import derived_session

    return derived_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


READ_ONLY_JOBS = [
    hits.daily_hits_per_host, hits.top_pages_per_host, hits.sessionize_web_events, hits.dau_wau_mau_by_day,
    hits.user_retention_cohorts, hits.daily_active_keys, datelists.user_datelist_bitmap,
    datelists.user_browser_datelist_map, games.player_season_averages, matches.playlist_map_summary_fanout,
    matches.killing_spree_by_map, matches.avg_kills_per_player_fanout, matches.player_kd_ratio,
]


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_python_in_plans(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_scans_prune_columns_and_push_filters(spark, sf):
    plan = _plan(hits.daily_hits_per_host(spark, sf))
    assert "ReadSchema: struct<user_id:bigint,host:string,event_time:string>" in plan
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(host)]" in plan


def test_matches_is_shuffled_and_lookups_broadcast(spark, sf):
    s = _no_broadcast(spark)
    plan = _plan(matches.killing_spree_by_map(s, sf))
    assert plan.count("BroadcastExchange") == 2  # the filtered medal lookup and the map lookup
    assert "SortMergeJoin" in plan


def test_fanout_reports_never_join_details_to_awards(spark, sf):
    s = _no_broadcast(spark)
    for job in (matches.playlist_map_summary_fanout, matches.most_played_map_fanout,
                matches.killing_spree_by_map_fanout, matches.avg_kills_per_player_fanout):
        df = job(s, sf)
        plan = _plan(df)
        # every join input is a per-match aggregate, so the only joins are on match_id after HashAggregate
        for line in plan.splitlines():
            if "SortMergeJoin" in line:
                assert "match_id" in line
        assert plan.count("HashAggregate(keys=[match_id") >= 2  # both fact sides folded per match
    details = read_table(spark, sf, "match_details").count()
    awards = read_table(spark, sf, "medals_matches_players").count()
    product = matches.fanout_plays_per_playlist(
        read_table(spark, sf, "match_details"), read_table(spark, sf, "matches"),
        read_table(spark, sf, "medals_matches_players"),
    ).agg({"times_played": "sum"}).first()[0]
    assert product > details + awards  # the product is large, yet never materialized


def test_top_pages_keep_a_bounded_top_k_per_task(spark, sf):
    plan = _plan(hits.top_pages_per_host(spark, sf))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_bitmap_packing_adds_no_shuffle(spark, sf):
    act = datelists.activity(read_table(spark, sf, "web_events"), read_table(spark, sf, "devices"))
    import datetime as dt

    lists = datelists.datelists_as_of(act, dt.date(2023, 2, 28))
    before = _plan(lists).count("Exchange")
    after = _plan(datelists.bitmaps(lists)).count("Exchange")
    flags = _plan(datelists.activity_flags(lists)).count("Exchange")
    assert before == after == flags


def test_dedup_fact_uses_aggregation_not_a_window(spark, sf):
    fact = games.dedup_box_scores(read_table(spark, sf, "game_details"), read_table(spark, sf, "games"))
    plan = _plan(fact)
    assert "Window" not in plan and "max(" in plan.lower()


def test_session_window_runs_over_buckets(spark, sf):
    plan = _plan(hits.sessionize_web_events(spark, sf))
    window_lines = [l for l in plan.splitlines() if "Window [" in l]
    assert window_lines and all("_bucket" in l for l in window_lines)


def test_sessions_scan_the_hits_once(spark, sf):
    fixed = _no_broadcast(spark)
    fixed.conf.set("spark.sql.adaptive.enabled", "false")
    assert _plan(hits.sessionize_web_events(fixed, sf)).count("FileScan") == 1
