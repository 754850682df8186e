"""Storage layout experiments over the playlist-map fan-out summary.

* :func:`partition_profile` hash-partitions a DataFrame and measures each partition:
  rows and the characters of its values written as text, all as one Spark
  aggregate keyed by ``spark_partition_id()``; empty partitions report zeros.
* :func:`layout_sweep` writes the summary once per (partition count, sort column),
  unsorted and sorted within partitions, and measures the Parquet bytes written by
  reading the files' sizes back through the ``binaryFile`` source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.matches import fanout_playlist_map_kills
from tidemark.session import run_folder
from tidemark.sources.readers import read_table

SWEEP_COUNTS = (4, 8, 16)
SWEEP_COLUMNS = ("playlist_id", "mapid")


def repartition_hash(df: DataFrame, n: int, column: str) -> DataFrame:
    """Hash-partition on ``column`` into ``n`` partitions."""
    return df.repartition(n, column)


def sort_within_partitions(df: DataFrame, column: str) -> DataFrame:
    """Sort each partition on ``column`` without a shuffle."""
    return df.sortWithinPartitions(column)


def text_chars(df: DataFrame) -> F.Column:
    """Characters of a row's values written as text; NULL values add nothing."""
    total = F.lit(0).cast("bigint")
    for c in df.columns:
        total = total + F.coalesce(F.length(F.col(c).cast("string")), F.lit(0)).cast("bigint")
    return total


def partition_profile(df: DataFrame, n: int, column: str) -> DataFrame:
    """Rows and text characters of each of the ``n`` hash partitions on ``column``."""
    parts = repartition_hash(df, n, column)
    sized = parts.select(F.spark_partition_id().alias("partition_id"), text_chars(parts).alias("chars"))
    per = sized.groupBy("partition_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.sum("chars").cast("bigint").alias("text_chars"),
    )
    ids = df.sparkSession.range(n).select(F.col("id").cast("int").alias("partition_id"))
    zero = F.lit(0).cast("bigint")
    return ids.join(per, "partition_id", "left").select(
        "partition_id",
        F.coalesce("row_count", zero).alias("row_count"),
        F.coalesce("text_chars", zero).alias("text_chars"),
    )


def _summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return fanout_playlist_map_kills(
        read_table(spark, source_dir, "match_details"),
        read_table(spark, source_dir, "matches"),
        read_table(spark, source_dir, "medals_matches_players"),
    )


def partition_size_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and text size of each of 8 hash partitions of the playlist-map summary."""
    return partition_profile(_summary(spark, source_dir), 8, "playlist_id")


def stored_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every Parquet data file under ``folder``, read from file metadata only."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length")
    )


def layout_sweep_of(
    df: DataFrame,
    folder: str,
    counts: Sequence[int] = SWEEP_COUNTS,
    columns: Sequence[str] = SWEEP_COLUMNS,
) -> DataFrame:
    """Bytes of each layout, unsorted and sorted; ``is_best`` marks the smallest sorted size,
    ties going to the first layout in sweep order (counts outer, columns inner).

    Each layout is written to ``<folder>/<column>-<count>/{unsorted,sorted}``; one
    aggregate over the written files' sizes then gives all rows at once.
    """
    spark = df.sparkSession
    data = df.dropDuplicates().persist(StorageLevel.MEMORY_AND_DISK)
    layouts = [(n, c) for n in counts for c in columns]
    try:
        for n, column in layouts:
            parts = repartition_hash(data, n, column)
            parts.write.mode("overwrite").parquet(f"{folder}/{column}-{n}/unsorted")
            sort_within_partitions(parts, column).write.mode("overwrite").parquet(f"{folder}/{column}-{n}/sorted")
    finally:
        data.unpersist()
    pattern = r"/([A-Za-z_]+)-([0-9]+)/(sorted|unsorted)/[^/]+$"
    files = stored_bytes(spark, folder).select(
        F.regexp_extract("path", pattern, 1).alias("sort_column"),
        F.regexp_extract("path", pattern, 2).cast("int").alias("num_partitions"),
        F.regexp_extract("path", pattern, 3).alias("kind"),
        "length",
    )
    zero = F.lit(0).cast("bigint")
    sizes = files.groupBy("sort_column", "num_partitions").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "unsorted", F.col("length"))), zero).cast("bigint").alias("bytes_unsorted"),
        F.coalesce(F.sum(F.when(F.col("kind") == "sorted", F.col("length"))), zero).cast("bigint").alias("bytes_sorted"),
    )
    order = None
    for i, (n, column) in enumerate(layouts):
        hit = (F.col("num_partitions") == n) & (F.col("sort_column") == column)
        order = F.when(hit, i) if order is None else order.when(hit, i)
    best = Window.orderBy("bytes_sorted", "_order")
    return (
        sizes.withColumn("_order", order)
        .withColumn("is_best", F.row_number().over(best) == 1)
        .select("sort_column", "num_partitions", "bytes_unsorted", "bytes_sorted", "is_best")
    )


def layout_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored bytes of the playlist-map summary under six layouts; the smallest is marked."""
    return layout_sweep_of(_summary(spark, source_dir), run_folder(spark, "layout_sweep"))
