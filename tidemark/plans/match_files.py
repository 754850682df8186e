"""Loading match telemetry from CSV exports into typed, stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import run_folder
from tidemark.sources.readers import scan_csv
from tidemark.sources.schemas import RAW_SCHEMAS, parse_schema

MATCH_TABLES = ("match_details", "matches", "medals_matches_players", "medals", "maps")


def loaded_name(table: str) -> str:
    """The catalog name of a table loaded from CSV."""
    return f"{table}_loaded"


def load_match_files(spark: SparkSession, csv_dir: str) -> str:
    """Load ``<csv_dir>/<table>.csv`` for the five match tables; returns the folder that holds them as Parquet.

    The folder serves as ``source_dir`` of every match report. Each load writes a folder of its own and then points the
    catalog tables (:func:`loaded_name`) to it, so readers never see half a table, and a file that doesn't fit its schema
    leaves the earlier copies in place.
    """
    folder = run_folder(spark, "match_files")
    for name in MATCH_TABLES:
        scan_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", parse_schema(RAW_SCHEMAS[name])).write.parquet(f"{folder}/{name}.parquet")
    for name in MATCH_TABLES:
        spark.sql(f"DROP VIEW IF EXISTS {loaded_name(name)}")
        spark.sql(f"CREATE VIEW {loaded_name(name)} AS SELECT * FROM parquet.`{folder}/{name}.parquet`")
    return folder
