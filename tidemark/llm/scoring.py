"""Score texts with a word-pair language model held in a log-frequency Bloom filter.

Counts of word pairs are quantised to powers of two; a pair of level *q* enters a Bloom
filter *q* times, numbered 1 to *q*. Probing 1, 2, ... until a miss reads the level back, and
with it a lower bound of the count. The filter has one part for each hash bucket. There are more
buckets the larger the corpus is, so a part stays small and still keeps every pair. Levels of pairs
and exact counts of single words come to each chunk of documents by a shuffle of what is distinct in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import lay_out, mix, word_hashes, words
from tidemark.llm.chunks import by_bucket, counted, exchange, in_chunks, pack, pieces, slices, unpack
from tidemark.sources.readers import read_table

PAIR_WEIGHT = 0.2
_END, _START = np.uint64(0x51ED270B9F3C1A77), np.uint64(0x2545F4914F6CDD1D)
_PROBES = 4
_BITS_PER_ENTRY = 8


def tokens(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words with an end mark after each text, and the first token of each text."""
    texts = lay_out(column, lower=True)
    starts, ends, first = words(texts)
    at = np.arange(len(texts.starts))
    codes = np.empty(len(starts) + len(at), np.uint64)
    marks = first[1:] + at
    inner = np.ones(len(codes), bool)
    inner[marks] = False
    codes[marks] = _END
    codes[inner] = word_hashes(texts, starts, ends)
    return codes, first[:-1] + at


def pairs(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One code for each token with the token before it in its text."""
    before = np.concatenate([codes[:1], codes[:-1]])
    before[first] = _START
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + codes)


def _places(keys: np.ndarray, level: int, probe: int, bits: np.ndarray | np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """The byte and the bit mask of one probe for each key at a level, in filters of ``bits`` bits."""
    h = mix(keys + np.uint64(level * 0xA0761D6478BD642F % 2**64))
    place = ((h & np.uint64(0xFFFFFFFF)) + np.uint64(probe) * (h >> np.uint64(32))) % bits
    return place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8)


def filter_part(keys: np.ndarray, counts: np.ndarray, most_bytes: int | None = None) -> np.ndarray:
    """The Bloom filter of one range of keys; ``most_bytes``, if given, bounds it at the cost of the rarest."""
    levels = np.frexp(counts.astype(np.float64))[1]
    least = 1
    while most_bytes is not None and levels[levels >= least].sum() * _BITS_PER_ENTRY > most_bytes * 8:
        least += 1
    keys, levels = keys[levels >= least], levels[levels >= least]
    part = np.zeros(max(1, int(levels.sum()) * _BITS_PER_ENTRY // 8), np.uint8)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for probe in range(_PROBES):
            np.bitwise_or.at(part, *_places(keys[levels >= level], level, probe, np.uint64(len(part) * 8)))
    return part


class PairCounts:
    """The parts of the filter side by side, read by repeated membership probes."""

    def __init__(self, parts: list[np.ndarray]):
        self.bits = np.concatenate(parts)
        sizes = np.array([len(p) for p in parts], np.uint64)
        self.starts = np.cumsum(sizes) - sizes
        self.sizes = sizes * np.uint64(8)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key: 0 for an unknown pair, else its count is about 2**(level-1) or more."""
        out = np.zeros(len(keys), np.int64)
        count = np.uint64(len(self.sizes))
        high = keys >> np.uint64(32)
        part = ((high * count) + ((keys & np.uint64(0xFFFFFFFF)) * count >> np.uint64(32)) >> np.uint64(32)).astype(np.int64)
        going, level = np.arange(len(keys)), 1
        while len(going):
            held = going
            for probe in range(_PROBES):
                byte, mask = _places(keys[held], level, probe, self.sizes[part[held]])
                held = held[self.bits[self.starts[part[held]] + byte] & mask != 0]
            out[held] = level
            going, level = held, level + 1
        return out


def _training_counts(count: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words of the training texts, by hash bucket."""
    for batch in slices(batches):
        yield from _dealt(*counted(tokens(batch["text"])[0]), count).to_batches()


def _dealt(keys: np.ndarray, counts: np.ndarray, count: int, first: int = 0) -> pa.Table:
    """Sorted keys with their counts, one row for each of ``count`` buckets that has any; buckets are numbered from ``first``."""
    rows = [(first + b, pack(keys[s]), counts[s].astype(np.uint32).tobytes()) for b, s in by_bucket(keys, count)]
    return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int32()), "keys": pa.array([r[1] for r in rows], pa.binary()), "counts": pa.array([r[2] for r in rows], pa.binary())})


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = [unpack(k) for k in table["keys"].to_pylist()]
    counts = [np.frombuffer(c, np.uint32) for c in table["counts"].to_pylist()]
    return counted(np.concatenate(keys), np.concatenate(counts).astype(np.int64)) if keys else (np.empty(0, np.uint64), np.empty(0, np.int64))


def _bucket_size(table: pa.Table) -> pa.Table:
    counts = _merged(table)[1]
    return pa.table({"types": pa.array([len(counts)], pa.int64()), "tokens": pa.array([int(counts.sum())], pa.int64())})


def training_size(training: DataFrame, count: int) -> tuple[int, int]:
    """Tokens and distinct tokens of the training texts."""
    dealt = training.select("text").mapInArrow(lambda batches: _training_counts(count, batches), "bucket int, keys binary, counts binary")
    total = dealt.groupBy("bucket").applyInArrow(_bucket_size, "types bigint, tokens bigint").agg(F.sum("tokens"), F.sum("types")).first()
    return total[0] or 0, total[1] or 0


def _ask(count: int, chunk: pa.Table) -> pa.Table:
    """The chunk's distinct words, then its word pairs in buckets from ``count`` on, with their counts in training texts."""
    codes, first = tokens(chunk["text"])
    trained = np.repeat(chunk["training"].to_numpy(), np.diff(np.append(first, len(codes)))).astype(np.uint32)
    asked = pa.concat_tables([_dealt(*counted(codes, trained), count), _dealt(*counted(pairs(codes, first), trained), count, count)])
    return asked.add_column(1, "chunk", pa.array([chunk["chunk"][0].as_py()] * len(asked), pa.int32()))


def _answer(count: int, table: pa.Table) -> pa.Table:
    """Exact counts of words; levels of word pairs, read from the filter of their bucket."""
    keys, counts = _merged(table)
    if table["bucket"][0].as_py() < count:
        answers = [counts[np.searchsorted(keys, unpack(k))].astype(np.int64).tobytes() for k in table["keys"].to_pylist()]
    else:
        held = PairCounts([filter_part(keys[counts > 0], counts[counts > 0])])
        levels = held.levels(keys).astype(np.uint8)
        answers = [levels[np.searchsorted(keys, unpack(k))].tobytes() for k in table["keys"].to_pylist()]
    return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "counts": pa.array(answers, pa.binary())})


def _spread(answers: pa.Table, kind: type, keys: np.ndarray) -> np.ndarray:
    """The answer for each of ``keys``, from those for the distinct ones by bucket."""
    found = [np.frombuffer(x, kind) for x in answers.sort_by("bucket")["counts"].to_pylist()]
    return np.concatenate(found).astype(np.int64)[np.unique(keys, return_inverse=True)[1]] if len(keys) else np.empty(0, np.int64)


def _score(count: int, n: int, v: int, pair_weight: float, chunk: pa.Table, answers: pa.Table) -> pa.Table:
    codes, first = tokens(chunk["text"])
    of_words = answers["bucket"].to_numpy() < count
    c = _spread(answers.filter(pa.array(of_words)), np.int64, codes)
    before = np.concatenate([c[:1], c[:-1]])
    before[first] = max(1, int(chunk["training_texts"][0].as_py())) if len(chunk) else 1
    levels = _spread(answers.filter(pa.array(~of_words)), np.uint8, pairs(codes, first))
    single = np.where(c > 0, c, v) / max(1, n + v)
    paired = np.where(levels > 0, np.exp2(levels - 1.0), 0) / np.maximum(before, 1)
    p = (1 - pair_weight) * single + pair_weight * np.minimum(paired, 1)
    total = lambda x: np.add.reduceat(x, first) if len(first) else x[:0]
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": total(np.ones(len(codes), np.int64)),
            "n_known": total((c > 0).astype(np.int64)),
            "train_tokens": np.full(len(first), n, np.int64),
            "base_score": total(np.log10((c + 1) / (n + v + 1))),
            "score": total(np.log10(np.maximum(p, 1e-300))),
        }
    )


def score_texts(docs: DataFrame, training: Column, pair_weight: float = PAIR_WEIGHT) -> DataFrame:
    """The log10 probability of every text, learnt from the rows for which ``training`` holds.

    Tokens are words between white space, with A-Z folded, then one end mark. ``base_score`` uses
    single words with one added to each count; ``score`` mixes the word's own share with
    its share after the word before it, ``pair_weight`` of it. All unknown words are one event,
    as likely as a new word was in training. A null text is empty and has the end mark alone;
    repeated rows each count and are scored alike. Columns but ``doc_id`` and ``text`` are ignored.
    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.
    """
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    count = pieces(rows)
    n, v = training_size(rows.where("training"), count)
    texts = rows.where("training").count()
    chunks = in_chunks(rows, count, "training").withColumn("training_texts", F.lit(texts))
    return exchange(
        chunks,
        lambda chunk: _ask(count, chunk),
        lambda table: _answer(count, table),
        lambda chunk, answers: _score(count, n, v, pair_weight, chunk, answers),
        "bucket int, chunk int, keys binary, counts binary",
        "chunk int, bucket int, counts binary",
        "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )


def held_out() -> Column:
    """True for the seventh of documents kept from training, by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is under a model of the others, and under plain word counts."""
    scored = score_texts(read_table(spark, source_dir, "documents"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
