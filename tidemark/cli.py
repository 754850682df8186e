"""Run one job from the command line and store its result.

    spark-submit tidemark/cli.py dau_wau_mau_by_day /data/raw /data/out/dau
    python -m tidemark --list
    python -m tidemark stream_sessionize /data/raw /data/out/sessions --state /data/state/sessions

Every public function of the plan and streaming modules taking
``(spark, source_dir)`` and returning a DataFrame is a job; its name is the
function's name.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of the library by name."""
    from tidemark.plans import actors, audience, datelists, deliveries, devices, games, hits, hosts, layout, matches, models, players, published
    from tidemark.streaming import hits as stream_hits
    from tidemark.streaming import medals as stream_medals

    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (actors, audience, datelists, deliveries, devices, games, hits, hosts, layout, matches, models, players, published, stream_hits, stream_medals):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "source_dir"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description="Run one tidemark job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the output")
    parser.add_argument("--state", help="folder where the job keeps its tables and progress; the next run continues from it")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        for name, fn in registry.items():
            summary = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}\t{summary[0] if summary else ''}")
        return 0
    if not (args.job and args.source_dir and args.output):
        parser.error("job, source_dir and output are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    if args.state and "state" not in inspect.signature(registry[args.job]).parameters:
        parser.error(f"{args.job} keeps no state")
    options = {"state": args.state} if args.state else {}
    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    registry[args.job](spark, args.source_dir, **options).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
