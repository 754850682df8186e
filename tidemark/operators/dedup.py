"""Duplicate detection and removal.

Both operators aggregate instead of sorting: a key that holds a large share of the
rows is folded by map-side partial aggregation, so no single task receives all of
its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_key_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys stored more than once, with ``row_count`` and ``distinct_rows``.

    ``distinct_rows`` compares whole rows exactly, NULL equal to NULL. Rows are first
    grouped on every column (equal rows collapse map-side), then on the key.
    """
    whole = (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        whole.groupBy(*keys)
        .agg(
            F.sum("_copies").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        )
        .where(F.col("row_count") > 1)
    )


def keep_greatest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order``, column after column, NULL lowest.

    Implemented as ``max(struct(order..., rest...))`` per key, a partial aggregate,
    instead of a ``row_number`` window that would sort each key's rows in one task.
    Spark orders structs field by field with NULL below any value. Every non-key
    column takes part, so ties between different rows cannot occur.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = list(order) + rest
    packed = F.struct(*[F.col(c).alias(f"f{i}") for i, c in enumerate(fields)])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(
        *keys, *[F.col(f"_best.f{i}").alias(c) for i, c in enumerate(fields)]
    ).select(*df.columns)
