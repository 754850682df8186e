"""Find benchmark passages in training documents by Wu-Manber multi-pattern search over words.

Every run of ten words of a benchmark item is a pattern. A shift table, keyed by blocks of
two words, says how far a search window may jump; only where the shift is zero can a
pattern end. There the hash of the window's last block selects a bucket of patterns, which
are then compared word by word. All documents of a batch are searched in step, so each
jump is one array operation. Nothing is shuffled: the patterns go to the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.arrays import ALPHANUMERIC, lay_out, ranges, span_hashes, prefix_sums, word_hashes, words
from tidemark.llm.chunks import slices
from tidemark.session import run_folder
from tidemark.sources.readers import read_table

HIT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items array<string>, hit_spans array<struct<start:int,end:int>>"
)
_BLOCK = 2
_SEGMENT = 64


class PatternTable:
    """Patterns of one length in words, with their shift table and suffix buckets."""

    def __init__(self, patterns: dict[tuple[bytes, ...], list[int]], length: int):
        self.length = length
        self.block = min(_BLOCK, length)
        self.texts = list(patterns)
        self.items = list(patterns.values())
        codes = self._codes([w for p in self.texts for w in p]).reshape(-1, length)
        shifts: dict[int, int] = {}
        self.buckets: dict[int, list[int]] = defaultdict(list)
        for at in range(length - self.block + 1):
            blocks = self._blocks(codes[:, at : at + self.block])
            left = length - self.block - at
            for i, h in enumerate(blocks.tolist()):
                shifts[h] = min(left, shifts.get(h, left))
                if left == 0:
                    self.buckets[h].append(i)
        self.keys = np.array(sorted(shifts), np.uint64)
        self.shifts = np.array([shifts[int(k)] for k in self.keys], np.int64)

    @staticmethod
    def _codes(ws: list[bytes]) -> np.ndarray:
        texts = lay_out(pa.array(ws, pa.binary()))
        return word_hashes(texts, texts.starts, texts.ends)

    @staticmethod
    def _blocks(codes: np.ndarray) -> np.ndarray:
        """A hash for each row of consecutive word codes."""
        sums = prefix_sums(np.ascontiguousarray(codes).ravel())
        at = np.arange(len(codes)) * codes.shape[1]
        return span_hashes(sums, at, at + codes.shape[1])

    def ends(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word positions where a pattern may end, with the hash of the block that ends there.

        ``first`` bounds the documents: document *i* has the words ``first[i] .. first[i+1]-1``.
        """
        sizes = np.diff(first) - self.length + 1
        docs = np.flatnonzero(sizes > 0)
        if not len(docs) or not len(self.keys):
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        pieces = -(-sizes[docs] // _SEGMENT)
        at = np.repeat(first[docs] + self.length - 1, pieces) + _SEGMENT * ranges(np.zeros(len(docs), np.int64), pieces)
        stop = np.minimum(at + _SEGMENT, np.repeat(first[docs + 1], pieces))
        sums = prefix_sums(codes)
        found, hashes = [], []
        while len(at):
            h = span_hashes(sums, at - self.block + 1, at + 1)
            k = np.minimum(np.searchsorted(self.keys, h), len(self.keys) - 1)
            shift = np.where(self.keys[k] == h, self.shifts[k], self.length - self.block + 1)
            hit = shift == 0
            found.append(at[hit])
            hashes.append(h[hit])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        return np.concatenate(found), np.concatenate(hashes)


def pattern_tables(items: list[tuple[str, str | None]], window: int) -> list[PatternTable]:
    """Tables of all windows of ``window`` words, and of the items too short for one, by length."""
    by_length: dict[int, dict[tuple[bytes, ...], list[int]]] = defaultdict(dict)
    for i, (_, text) in enumerate(items):
        texts = lay_out(pa.array([text], pa.string()), lower=True)
        starts, ends, _ = words(texts, ALPHANUMERIC)
        ws = [texts.data[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
        n = min(window, len(ws))
        for at in range(len(ws) - n + 1) if n else ():
            owners = by_length[n].setdefault(tuple(ws[at : at + n]), [])
            if not owners or owners[-1] != i:
                owners.append(i)
    return [PatternTable(p, n) for n, p in sorted(by_length.items())]


def search(column: pa.ChunkedArray | pa.Array, tables: list[PatternTable]) -> Iterator[tuple[int, np.ndarray, set[int]]]:
    """For each text its number of words, the byte spans of the words inside an occurrence, and the items found."""
    texts = lay_out(column, lower=True)
    starts, ends, first = words(texts, ALPHANUMERIC)
    codes = word_hashes(texts, starts, ends)
    cover = np.zeros(len(starts) + 1, np.int64)
    found: dict[int, set[int]] = defaultdict(set)
    for table in tables:
        at, hashes = table.ends(codes, first)
        doc = np.searchsorted(first, at, "right") - 1
        for end, h, d in zip(at.tolist(), hashes.tolist(), doc.tolist(), strict=True):
            begin = end - table.length + 1
            for p in table.buckets[h]:
                text = table.texts[p]
                if all(texts.data[starts[begin + j] : ends[begin + j]].tobytes() == text[j] for j in range(table.length)):
                    cover[begin] += 1
                    cover[end + 1] -= 1
                    found[d].update(table.items[p])
    hit = np.cumsum(cover[:-1]) > 0
    for d in range(len(texts.starts)):
        own = np.flatnonzero(hit[first[d] : first[d + 1]]) + first[d]
        yield first[d + 1] - first[d], np.stack([starts[own], ends[own]], 1) - texts.starts[d], found.get(d, set())


Items = list[tuple[str, str | None]]


def _blocks(benchmark: DataFrame, block_items: int) -> Iterator[Items]:
    """The benchmark's items in blocks, one of which is held at a time; at least one, maybe empty."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null")
    rows = items.toLocalIterator()
    yield [tuple(r) for r in islice(rows, block_items)]
    while block := [tuple(r) for r in islice(rows, block_items)]:
        yield block


def _searching(docs: DataFrame, items: Items, window: int, tell: Callable, schema: str | T.StructType) -> tuple[DataFrame, Broadcast]:
    """``tell`` applied to each batch of ``docs`` with what :func:`search` found in it."""
    shared = docs.sparkSession.sparkContext.broadcast((pattern_tables(items, window), [i for i, _ in items]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, names = shared.value
        for batch in slices(batches):
            yield tell(batch, [(int(n), spans, sorted({names[i] for i in found})) for n, spans, found in search(batch["text"], tables)])

    return docs.mapInArrow(run, schema), shared


def _leaks(batch: pa.RecordBatch, found: list[tuple[int, np.ndarray, list[str]]]) -> pa.RecordBatch:
    spans = pa.array([[{"start": a, "end": b} for a, b in s.tolist()] for _, s, _ in found], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
    counts = [pa.array(c, pa.int64()) for c in ([n for n, _, _ in found], [len(s) for _, s, _ in found], [len(i) for _, _, i in found])]
    names = ["row"] * (batch.num_columns == 3) + ["doc_id", "n_words", "n_hit", "n_items", "items", "hit_spans"]
    first = [batch["row"]] if batch.num_columns == 3 else []
    return pa.RecordBatch.from_arrays([*first, batch["doc_id"].cast(pa.int64()), *counts, pa.array([i for _, _, i in found], pa.list_(pa.string())), spans], names)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_items: int = 20_000) -> DataFrame:
    """Every document's words that stand in an occurrence of a benchmark window.

    Words are runs of letters, digits and non-ASCII characters, with A-Z folded. An item shorter
    than ``window`` words is one pattern. Returns for each row of ``docs`` its ``doc_id``, ``n_words``, ``n_hit`` (words
    hit), ``n_items``, ``items`` (ids as sorted strings) and ``hit_spans`` (byte spans of the
    hit words). A null or empty text has no words; a null item never matches; an item id that
    occurs twice counts once. ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id``
    and ``text``; other columns are ignored.

    The benchmark is read in blocks of ``block_items`` items, and one block is held and sent to the executors at a
    time. Each further block searches the documents once more, whose rows are then numbered, so that those with equal
    or missing ids stay apart.
    """
    blocks = _blocks(benchmark, block_items)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return _searching(docs.select("doc_id", "text"), first, window, _leaks, HIT_SCHEMA)[0]
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "leaks")
    docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").write.parquet(f"{folder}/docs")
    numbered = spark.read.parquet(f"{folder}/docs")
    for number, block in enumerate(chain([first, second], blocks)):
        found, shared = _searching(numbered, block, window, _leaks, f"row bigint, {HIT_SCHEMA}")
        found.write.parquet(f"{folder}/found/block={number}")
        shared.destroy()
    merged = spark.read.parquet(f"{folder}/found").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_spans")))).alias("hit_spans"),
    )
    return merged.select(
        "doc_id", "n_words", F.size("hit_spans").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"), "items", "hit_spans"
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items found and a digest of their ids."""
    found = find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _clean(batch: pa.RecordBatch, found: list[tuple[int, np.ndarray, list[str]]]) -> pa.RecordBatch:
    return batch.filter(pa.array([len(spans) == 0 for _, spans, _ in found], pa.bool_()))


def without_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_items: int = 20_000) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage; all columns are kept, and ids play no part.

    Each block of the benchmark searches what the ones before it left.
    """
    blocks = _blocks(benchmark, block_items)
    block, folder, number = next(blocks), run_folder(docs.sparkSession, "clean"), 0
    while True:
        kept, shared = _searching(docs, block, window, _clean, docs.schema)
        block = next(blocks, None)
        if block is None:
            return kept
        kept.write.parquet(f"{folder}/{number}")
        shared.destroy()
        docs, number = docs.sparkSession.read.schema(docs.schema).parquet(f"{folder}/{number}"), number + 1
