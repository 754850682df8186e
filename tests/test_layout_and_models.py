"""Layout experiments by their invariants, and the two models by held-out accuracy."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.oracle import duckdb_rows
from tidemark.plans import layout, matches, models


def test_partition_profile_laws(spark, sf):
    prof = layout.partition_size_profile(spark, sf).orderBy("partition_id").collect()
    assert [r.partition_id for r in prof] == list(range(8))
    summary = matches.playlist_map_summary_fanout(spark, sf)
    assert sum(r.row_count for r in prof) == summary.count()
    parts = layout.repartition_hash(summary, 8, "playlist_id").select(
        "playlist_id", F.spark_partition_id().alias("p")
    )
    assert parts.groupBy("playlist_id").agg(F.countDistinct("p").alias("n")).where("n > 1").count() == 0
    chars = summary.select(layout.text_chars(summary).alias("c")).agg(F.sum("c")).first()[0]
    assert sum(r.text_chars for r in prof) == chars


def test_sorted_partitions_have_no_inversions(spark, sf):
    summary = matches.playlist_map_summary_fanout(spark, sf)
    parts = layout.sort_within_partitions(layout.repartition_hash(summary, 4, "mapid"), "mapid")
    rows = parts.select(F.spark_partition_id().alias("p"), "mapid").collect()
    by_part: dict = {}
    for r in rows:
        by_part.setdefault(r.p, []).append(r.mapid)
    for values in by_part.values():
        keyed = [(v is not None, v or "") for v in values]
        assert keyed == sorted(keyed)


def test_layout_sweep_reports_real_bytes(spark, sf):
    rows = layout.layout_sweep(spark, sf).collect()
    assert len(rows) == 6
    assert {(r.sort_column, r.num_partitions) for r in rows} == {
        (c, n) for n in (4, 8, 16) for c in ("playlist_id", "mapid")
    }
    assert all(r.bytes_unsorted > 0 and r.bytes_sorted > 0 for r in rows)
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and best[0].bytes_sorted == min(r.bytes_sorted for r in rows)


def _auc(pairs):
    pos = [p for p, y in pairs if y]
    neg = [p for p, y in pairs if not y]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_match_win_model_held_out_auc(spark, sf):
    scored = models.match_win_model(spark, sf)
    rows = scored.join(matches.match_team_results(spark, sf).select("match_id", "team_id", "won"),
                       ["match_id", "team_id"]).collect()
    _, held = duckdb_rows("SELECT count(*) FROM matches WHERE completion_date >= TIMESTAMP '2016-10-01'", sf)
    assert all(0.0 <= r.win_probability <= 1.0 for r in rows)
    assert len(rows) == scored.count()
    if len(rows) >= 200:
        assert _auc([(r.win_probability, r.won) for r in rows]) >= 0.8


def test_user_return_model_held_out_auc(spark, sf):
    scored = models.user_return_model(spark, sf)
    examples = models.return_examples(matches.read_table(spark, sf, "web_events"))
    rows = scored.join(examples.select("user_id", "returned"), "user_id").collect()
    assert all(r.user_id % 2 != 0 for r in rows)
    assert all(0.0 <= r.return_probability <= 1.0 for r in rows)
    if len(rows) >= 200:
        assert _auc([(r.return_probability, r.returned) for r in rows]) >= 0.7


def test_jobs_leave_the_session_settings_unchanged(spark, tiny):
    before = dict(spark.conf.getAll)
    for job in (layout.layout_sweep, matches.match_bucketed_join, matches.match_bucketed_join_by_player,
                matches.medal_awards_named, matches.avg_kills_per_player):
        job(spark, tiny).count()
    after = dict(spark.conf.getAll)
    assert {k: v for k, v in after.items() if k.startswith("spark.sql.")} == {
        k: v for k, v in before.items() if k.startswith("spark.sql.")
    }
