"""The command-line runner finds every job and stores a job's result."""

from __future__ import annotations

from tidemark.cli import jobs, main


def test_every_job_is_discovered():
    names = set(jobs())
    assert {"actors_scd2_backfill", "dau_wau_mau_by_day", "stream_sessionize", "layout_sweep"} <= names
    assert len(names) >= 78


def test_main_writes_the_result(spark, tiny, tmp_path):
    out = str(tmp_path / "out")
    assert main(["most_played_map", tiny, out]) == 0
    assert spark.read.parquet(out).count() > 0
