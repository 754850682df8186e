"""Joins with an explicit strategy.

A lookup is broadcast only if the files it is read from are small, which their metadata tells
without reading a row. Any other table joins without a hint, and adaptive execution picks the
strategy from the sizes it meets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import input_bytes

# Largest lookup, in bytes of its files, that is broadcast to every executor.
BROADCAST_MAX_BYTES = 32 * 1024 * 1024


def is_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` comes from files of at most ``max_bytes`` together."""
    return 0 < input_bytes(df) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df``, with a broadcast hint when its files are small."""
    return F.broadcast(df) if is_small(df, max_bytes) else df


def join_lookup(
    fact: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Join a fact to a lookup table, broadcasting the lookup when its size allows."""
    return fact.join(broadcast_if_small(lookup, max_bytes), on, how)


def join_chain(fact: DataFrame, steps: Sequence[tuple[DataFrame, str | Sequence[str], bool]]) -> DataFrame:
    """Join ``fact`` to each ``(table, on, broadcast)`` in turn, inner.

    A step marked for broadcast goes through the size check; the others are
    shuffle joins, for tables that grow with the facts.
    """
    out = fact
    for table, on, broadcast in steps:
        side = broadcast_if_small(table) if broadcast else table.hint("shuffle_merge")
        out = out.join(side, on, "inner")
    return out


def join_as_of(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str) -> DataFrame:
    """Every row of ``left`` with the columns of ``right``'s latest row of the same key at or before its time.

    Rows of ``left`` are neither lost nor repeated; where no row of ``right`` applies, or the key or time is NULL,
    its columns are NULL. Of several rows of ``right`` with one key and time the greatest counts.

    Only the distinct keys and times of ``left`` are lined up with ``right``, so the window of a key is as
    long as its times are many, not its rows. The answers then join back on key and time: a busy key is
    spread over as many partitions as it has times, and rows without a key over all of them.
    """
    values = [c for c in right.columns if c not in (key, right_time)]
    at, found, spread = "_at", "_found", "_spread"
    latest = F.max(F.struct(F.col(right_time), *values)).alias(found)
    known = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).groupBy(key, F.col(right_time).alias(at)).agg(latest)
    asked = left.where(F.col(key).isNotNull() & F.col(left_time).isNotNull()).select(key, F.col(left_time).alias(at)).distinct()
    timeline = known.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    upto = Window.partitionBy(key).orderBy(at, "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answers = timeline.withColumn(found, F.last(found, ignorenulls=True).over(upto)).where(F.col("_asked") & F.col(found).isNotNull())
    answers = answers.select(F.col(key).alias("_key"), at, found, F.lit(0).cast("bigint").alias("_zero"))
    rows = left.withColumn(spread, F.when(F.col(key).isNull(), F.xxhash64(*left.columns)).otherwise(0))
    joined = rows.join(answers, (F.col(key) == F.col("_key")) & (F.col(left_time) == F.col(at)) & (F.col(spread) == F.col("_zero")), "left")
    return joined.select(*left.columns, *(F.col(f"{found}.{c}").alias(c) for c in (right_time, *values)))
