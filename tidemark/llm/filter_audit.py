"""How quality filters act together: what each removes, alone and in any order.

Each document fails some set of filters. Spark counts the documents of every such set, so a
corpus of any size becomes at most ``2**filters`` numbers for each part of it. A Gray-code walk
then visits all subsets of active filters, switching one filter at a time: every set of failures
keeps a counter of its active filters, and the survivors change only by the sets whose counter
leaves or reaches zero. The survivors of all subsets are stored; any step of any order of the
filters is the difference of two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.readers import read_table

COUNTS = ("n", "good", "toxic")
AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)
# The text filters in the order of their letters; the last one needs other documents.
TEXT_FILTERS = "ABCD"
COPY_FILTER = "E"


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left under every subset of active filters.

    ``cells[part, failures, count]`` counts the documents that fail exactly the filters in the bits
    of ``failures``; the result has the active filters in its place.
    """
    size = cells.shape[1]
    masks, active_failures = np.arange(size), np.zeros(size, np.int64)
    out = np.empty_like(cells)
    active, left = 0, cells.sum(axis=1)
    out[:, 0] = left
    for turn in range(1, size):
        toggled = turn & -turn
        active ^= toggled
        failing = masks & toggled > 0
        if active & toggled:
            left = left - cells[:, failing & (active_failures == 0)].sum(axis=1)
            active_failures[failing] += 1
        else:
            active_failures[failing] -= 1
            left = left + cells[:, failing & (active_failures == 0)].sum(axis=1)
        out[:, active] = left
    return out


def _steps(cells: np.ndarray, filters: str) -> dict[str, np.ndarray]:
    """The audit's columns, one row for each part, order of the filters and step."""
    left = survivors(cells)
    orders = np.array(list(permutations(range(len(filters)))))
    bits = 1 << orders
    after = np.cumsum(bits, axis=1)
    before = after - bits
    lost = left[:, before] - left[:, after]
    everything = (1 << len(filters)) - 1
    failing = np.stack([cells[:, np.arange(everything + 1) >> f & 1 == 1, 0].sum(axis=1) for f in range(len(filters))], 1)
    alone = np.stack([left[:, everything ^ (1 << f), 0] - left[:, everything, 0] for f in range(len(filters))], 1)
    over_orders = np.stack([lost[:, orders == f, 0].sum(axis=1) for f in range(len(filters))], 1)
    return {
        "kept": left[:, after, 0], "removed": lost[..., 0], "redundant": failing[:, orders] - lost[..., 0],
        "unique_fails": alone[:, orders], "good_lost": lost[..., 1], "toxic_lost": lost[..., 2], "shapley": over_orders[:, orders],
    }


def interaction_audit(failures: DataFrame, filters: str) -> DataFrame:
    """What each of ``filters`` (one letter each) removes, in every order in which they can be applied.

    ``failures`` has a ``part``, the set of failed filters as ``mask`` (bit 0: the first letter) and the
    numbers of documents ``n``, of ``good`` and of ``toxic`` ones among them, in any number of rows. The
    result has one row for each part, ``filter_order`` and ``step``: documents ``kept`` after it and
    ``removed`` by it; ``redundant`` ones that fail its filter but were gone; ``unique_fails`` that fail
    nothing else; good and toxic ones lost; and ``shapley``, what its filter removes over all orders together.
    """
    folded = failures.groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in COUNTS))
    parts = folded.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("cells"))
    names = ["".join(order) for order in permutations(filters)]
    per_part = len(names) * len(filters)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 64):
                some = batch.slice(at, 64)
                cells = np.zeros((len(some), 1 << len(filters), len(COUNTS)), np.int64)
                for k, own in enumerate(some["cells"].to_pylist()):
                    for cell in own:
                        cells[k, cell["mask"]] = [cell[c] for c in COUNTS]
                columns = {
                    "part": some["part"].take(pa.array(np.repeat(np.arange(len(some)), per_part))),
                    "filter_order": pa.array(np.tile(np.repeat(names, len(filters)), len(some))),
                    "step": pa.array(np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(some) * len(names))),
                }
                columns |= {name: pa.array(values.ravel()) for name, values in _steps(cells, filters).items()}
                yield pa.RecordBatch.from_pydict(columns)

    return parts.mapInArrow(audit, AUDIT_SCHEMA)


def text_failures(text: Column | str) -> Column:
    """The failed text filters as bits: A under 50 words; B fewer than 65 distinct of 100 words; C over 5
    capitals A-Z in 100 characters; D any of ``#$%&*|``. A null is an empty text."""
    t = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.array_remove(F.split(t, "[ \\t-\\r]+"), "")
    number = F.size(words)
    capitals = F.length(F.regexp_replace(t, "[^A-Z]+", ""))
    fails = [number < 50, 100 * F.size(F.array_distinct(words)) < 65 * number, 100 * capitals > 5 * F.length(t), t.rlike("[#$%&*|]")]
    return sum((f.cast("int") * (1 << k) for k, f in enumerate(fails)), F.lit(0))


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``source`` and failed filters A to E, ready for :func:`interaction_audit`.

    E fails every document whose text a smaller ``doc_id`` has too, anywhere in the table. A null id is the
    greatest; rows with the same id don't fail each other; a null source is an empty one. A document is good or
    toxic if any of its labels says so. Only digests travel, and copies are folded where they are read,
    so no text and no group of copies meets in one task.
    """
    flags = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("_good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("_toxic")
    )
    facts = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text_failures("text").alias("mask"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
    )
    kind = ["digest", "part", "mask", "_good", "_toxic"]
    facts = facts.join(flags, "doc_id", "left").na.fill(False, ["_good", "_toxic"])
    rows = facts.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    by_id = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "n")
    copies = rows.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(by_id).alias("first"))
    earliest = F.min(F.struct("first.last", "first.doc_id")).over(Window.partitionBy("digest"))
    firsts = F.when(F.struct("first.last", "first.doc_id").eqNullSafe(earliest), F.col("first.n")).otherwise(0)
    split = copies.withColumn("firsts", firsts).select(
        *kind[1:], F.explode(F.array(F.struct(F.lit(0).alias("copy"), F.col("firsts").alias("n")), F.struct(F.lit(1).alias("copy"), (F.col("n") - F.col("firsts")).alias("n")))).alias("c")
    )
    number = F.col("c.n")
    return split.where("c.n > 0").select(
        "part", (F.col("mask") + F.col("c.copy") * (1 << len(TEXT_FILTERS))).alias("mask"), number.alias("n"),
        (number * F.col("_good").cast("int")).alias("good"), (number * F.col("_toxic").cast("int")).alias("toxic"),
    )


def document_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order of five document filters, step by step, for each source."""
    failures = document_failures(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
    return interaction_audit(failures, TEXT_FILTERS + COPY_FILTER)
