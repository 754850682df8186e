"""Questions from chunks of documents to hash buckets, and the answers back.

Many operators must know something about the whole corpus for every word or passage of a
document: how often it occurs, or which document has it first. Here documents are dealt into
chunks of a few megabytes. A chunk asks about each distinct 64-bit key once, so a key that
fills a third of the corpus still sends one entry per chunk; a bucket holds one range of
keys, works out the answers, and returns them to the chunks that asked. No task ever holds
more than one chunk, or one bucket's entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20


def pieces(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> int:
    """How many chunks of about ``chunk_bytes`` the texts fill."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 + size // chunk_bytes


def in_chunks(docs: DataFrame, count: int, *columns: str) -> DataFrame:
    """``chunk``, ``doc_id``, ``text`` and ``columns`` of each document, dealt into ``count`` chunks by its id."""
    chunk = F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int").alias("chunk")
    return docs.select(chunk, F.col("doc_id").cast("long").alias("doc_id"), "text", *columns)


def slices(batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` takes about ``size`` bytes, to bound a task's memory."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def bucket_bounds(keys: np.ndarray, count: int) -> np.ndarray:
    """Where each of ``count`` equal ranges of the 64-bit keys begins in the sorted ``keys``, and the end."""
    edges = np.array([-(-(k << 64) // count) for k in range(1, count)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def pack(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys by byte position, so that their common leading bytes compress in the shuffle."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The keys that :func:`pack` stored."""
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def by_bucket(keys: np.ndarray, count: int) -> Iterator[tuple[int, slice]]:
    """Each bucket that has any of the sorted ``keys``, with their slice."""
    bounds = bucket_bounds(keys, count)
    for bucket in np.flatnonzero(np.diff(bounds)).tolist():
        yield bucket, slice(bounds[bucket], bounds[bucket + 1])


def counted(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with how often each occurs or the sum of its weights."""
    if weights is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else np.empty(0, np.int64)
    return ordered[first], np.add.reduceat(weights[order], first) if len(keys) else weights[:0]


def exchange(
    chunks: DataFrame,
    ask: Callable[[pa.Table], pa.Table],
    answer: Callable[[pa.Table], pa.Table],
    resolve: Callable[[pa.Table, pa.Table], pa.Table],
    asked: str,
    answered: str,
    result: str,
) -> DataFrame:
    """Run the three steps over ``chunks``.

    ``ask`` turns a chunk's documents into rows with a ``bucket`` and a ``chunk``; ``answer``
    turns a bucket's rows into rows with a ``chunk``; ``resolve`` gets a chunk's documents with
    the answers to it, and returns the result. The last three arguments are the rows' schemas.
    """
    answers = chunks.groupBy("chunk").applyInArrow(ask, asked).groupBy("bucket").applyInArrow(answer, answered)
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(resolve, result)
