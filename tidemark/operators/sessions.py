"""Gap-based sessionization that stays balanced when one key holds most rows.

A window sorted by time per user would send all of a heavy user's hits to one
task. Instead hits are first folded into fixed time buckets no wider than the gap:
two hits in one bucket are always closer than the gap, so a session can only break
between buckets. The per-key window then runs over buckets, at most
``span / gap`` rows per key whatever the hit volume, and every other step is a
partial aggregate or a join on ``(key, bucket)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: str, gap_minutes: int):
    minutes = (
        F.datediff(F.to_date(F.col(ts)), F.lit("1970-01-01").cast("date")).cast("bigint") * 1440
        + F.hour(F.col(ts)) * 60
        + F.minute(F.col(ts))
    )
    return F.floor(minutes / F.lit(gap_minutes)).cast("bigint")


def sessionize(
    hits: DataFrame,
    keys: Sequence[str],
    ts: str = "event_ts",
    host: str | None = "host",
    gap_minutes: int = 30,
    entry: str | None = None,
) -> DataFrame:
    """One row per session of each key.

    A session is a maximal run of a key's hits, in time order, with no gap between
    consecutive hits longer than ``gap_minutes`` (a gap of exactly that length
    continues the session). Output: ``keys``, ``session_start``, ``session_end``,
    ``hits`` and, when ``host`` is given, ``distinct_hosts`` (distinct non-NULL values). With
    ``entry``, that column's value at the session's first hit, the least one among hits at the same time.
    """
    keys = list(keys)
    b = hits.withColumn("_bucket", _bucket(ts, gap_minutes))
    folded = [
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.count(F.lit(1)).alias("_hits"),
        *([F.min(F.struct(ts, entry)).alias("_entry")] if entry else []),
    ]
    buckets = b.groupBy(*keys, "_bucket").agg(*folded)
    w = Window.partitionBy(*keys).orderBy("_bucket")
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    prev_last = F.lag("_last").over(w)
    starts = F.when(prev_last.isNull() | ((F.col("_first") - prev_last) > gap), 1).otherwise(0)
    numbered = buckets.withColumn("_start", starts).withColumn(
        "_session", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    merged = [
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.sum("_hits").alias("_hits"),
        *([F.min("_entry").alias("_entry")] if entry else []),
    ]
    if host is not None:
        # Hits without a host are kept here, and no hit is lost in the join: both sides then read the
        # same hits, so Spark prepares and shuffles these only once.
        at = [*keys, "_bucket"]
        sessions_of = numbered.select(*[F.col(c).alias(f"_at_{c}") for c in at], "_session")
        same = [F.col(c).eqNullSafe(F.col(f"_at_{c}")) for c in at]
        known = F.when(reduce(and_, [F.col(c).isNotNull() for c in at]), F.col(host))
        per_host = b.groupBy(*at, host).agg(*folded).join(sessions_of, same, "left")
        numbered = per_host.groupBy(*keys, "_session", known.alias("_host")).agg(*merged)
    return numbered.groupBy(*keys, "_session").agg(
        *merged, *([F.count("_host").alias("distinct_hosts")] if host is not None else [])
    ).select(
        *keys,
        F.col("_first").alias("session_start"),
        F.col("_last").alias("session_end"),
        F.col("_hits").alias("hits"),
        *([F.col("_entry").getField(entry).alias(entry)] if entry else []),
        *(["distinct_hosts"] if host is not None else []),
    )
