"""Cut passages of many words that an earlier document has too, by super-k-mers of words.

Consecutive windows that share a minimiser travel as one packed string to its bucket, where
sorting the windows' hashes brings equal ones together and shows which document has each first.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import lay_out, prefix_sums, ranges, span_hashes, word_hashes, words
from tidemark.llm.chunks import CHUNK_BYTES
from tidemark.llm.repeats import Symbols, cut_repeats
from tidemark.sources.readers import read_table


def _read_words(chunk: pa.Table) -> Symbols:
    """The chunk's words, with one space after each."""
    texts = lay_out(chunk["text"])
    starts, ends, first = words(texts)
    codes = word_hashes(texts, starts, ends)
    sizes = ends - starts
    begin = np.cumsum(sizes + 1) - sizes - 1
    return Symbols(codes, first, np.frombuffer(b" ".join(texts.data.tobytes().split()), np.uint8), begin, begin + sizes)


def _earlier_windows(length: int, text: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings and windows in them whose ``length`` words stand in a string of a smaller id."""
    ends = np.cumsum(sizes)
    texts = lay_out(pa.array([text[a:b].tobytes() for a, b in zip(ends - sizes, ends, strict=True)], pa.binary()))
    starts, stops, first = words(texts)
    sums = prefix_sums(word_hashes(texts, starts, stops))
    windows = np.diff(first) - length + 1
    owner = np.repeat(np.arange(len(sizes)), windows)
    place = ranges(np.zeros(len(sizes), np.int64), windows)
    begin = first[owner] + place
    keys = span_hashes(sums, begin, begin + length)
    order = np.argsort(keys)
    ordered, own = keys[order], ids[owner[order]]
    new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    least = np.repeat(np.minimum.reduceat(own, new), np.diff(np.append(new, len(own))))
    earlier = order[least < own]
    return owner[earlier], place[earlier]


def _cut_words(chunk: pa.Table, symbols: Symbols, covered: np.ndarray) -> pa.Table:
    all_words = symbols.data.tobytes().split()
    kept, removed = [], []
    for a, b in zip(symbols.first[:-1].tolist(), symbols.first[1:].tolist(), strict=True):
        own = covered[a:b]
        removed.append(int(own.sum()))
        kept.append(b" ".join(compress(all_words[a:b], (~own).tolist())))
    return pa.table({"doc_id": chunk["doc_id"], "n_words": np.diff(symbols.first).astype(np.int64), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())})


def cut_repeated_passages(docs: DataFrame, length: int = 50, seed: int = 25, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Every text without the words of passages that a document with a smaller id has too.

    A passage is ``length`` consecutive words (runs without white space), compared unchanged; all are
    judged on the input, not on what is left. ``seed`` is the length of a minimiser in words.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words with one space between.
    A null text has no words. Rows with the same id don't cut each other; a null id counts as
    the greatest. Columns but ``doc_id`` and ``text`` are ignored.
    """
    return cut_repeats(
        docs, _read_words, lambda *strings: _earlier_windows(length, *strings), _cut_words,
        "doc_id bigint, n_words bigint, n_removed bigint, kept string", length, seed, chunk_bytes,
    )


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier document's passage, and a digest of the rest."""
    cut = cut_repeated_passages(read_table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
