"""Cut long runs of bytes that an earlier document has too, with a logarithmic family of suffix arrays.

Each hash bucket takes its strings in batches of rising document id. A batch gets a suffix
array: all its positions in the order of the bytes that follow. It is merge-scanned against
the levels already there, which hold earlier documents, and then becomes a level itself; levels of
about equal size merge, so there are only logarithmically many and each suffix moves as rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import lay_out, ranges
from tidemark.llm.repeats import Symbols, cut_repeats
from tidemark.sources.readers import read_table


class SuffixLevels:
    """Suffix arrays over one text: the positions of distinct windows in the order of their bytes.

    A level keeps a position and the least document id for each window, never the bytes. Where two arrays are
    scanned side by side, the windows of a slice of each are read from the text.
    """

    def __init__(self, text: np.ndarray, length: int, slice_rows: int = 1 << 16) -> None:
        self.text, self.length, self.slice_rows = np.lib.stride_tricks.sliding_window_view(text, length), length, slice_rows
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def _windows(self, places: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(self.text[places]).view(f"S{self.length}").ravel()

    def _side_by_side(self, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, np.ndarray, int, np.ndarray]]:
        """Where aligned slices of two suffix arrays begin, and their windows, until one array ends."""
        i = j = 0
        while i < len(a) and j < len(b):
            left, right = self._windows(a[i : i + self.slice_rows]), self._windows(b[j : j + self.slice_rows])
            last = min(left[-1], right[-1])
            left, right = left[: np.searchsorted(left, last, "right")], right[: np.searchsorted(right, last, "right")]
            yield i, left, j, right
            i, j = i + len(left), j + len(right)

    def _merged(self, old: tuple[np.ndarray, np.ndarray], new: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """One level from two; a window of both keeps its older entry, which has the lesser id."""
        parts, i, j = [], 0, 0
        for i, left, j, right in self._side_by_side(old[0], new[0]):
            windows = np.concatenate([left, right])
            order = np.argsort(windows, kind="stable")
            order = order[_begins(windows[order])]
            parts.append(tuple(np.concatenate([x[i : i + len(left)], y[j : j + len(right)]])[order] for x, y in zip(old, new, strict=True)))
            i, j = i + len(left), j + len(right)
        parts += [tuple(x[i:] for x in old), tuple(y[j:] for y in new)]
        return tuple(np.concatenate(x) for x in zip(*parts, strict=True))

    def add(self, places: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """File the windows at ``places``, whose ``ids`` rise and are none less than before; returns each window's least id."""
        windows = self._windows(places)
        order = np.argsort(windows, kind="stable")
        new = _begins(windows[order])
        del windows
        level = places[order[new]], ids[order[new]]
        least = level[1].copy()
        for known, owners in self.levels:
            for i, own, j, held in self._side_by_side(level[0], known):
                at = np.searchsorted(held, own) if len(held) else np.empty(0, np.int64)
                if len(at):
                    at = np.minimum(at, len(held) - 1)
                    same = np.flatnonzero(held[at] == own)
                    least[i + same] = np.minimum(least[i + same], owners[j + at[same]])
        out = np.empty(len(ids), np.int64)
        out[order] = np.repeat(least, np.diff(np.append(new, len(ids))))
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            level = self._merged(self.levels.pop(), level)
        self.levels.append(level)
        return out


def _begins(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value begins in sorted ones."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.empty(0, np.int64)


def _read_bytes(chunk: pa.Table) -> Symbols:
    texts = lay_out(chunk["text"])
    inside = np.ones(len(texts.data), bool)
    inside[texts.ends] = False
    data = texts.data[inside]
    return Symbols(data, np.append(texts.starts - np.arange(len(texts.starts)), len(data)), data)


def _earlier_windows(length: int, batch: int, text: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings and positions in them whose next ``length`` bytes stand in a string of a smaller id."""
    levels, owners, places = SuffixLevels(text, length), [], []
    starts, windows = np.cumsum(sizes) - sizes, sizes - length + 1
    by_id = np.argsort(ids, kind="stable")
    ends = np.cumsum(windows[by_id])
    # Every batch is scanned against the levels before it, so there are few of them however long the text.
    batch = max(batch, int(ends[-1]) // 8)
    at = 0
    while at < len(by_id):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + batch, "right")))
        own = by_id[at:to]
        owner = np.repeat(own.astype(np.int32), windows[own])
        place = ranges(np.zeros(len(own), np.int64), windows[own])
        earlier = levels.add(starts[owner] + place, ids[owner]) < ids[owner]
        owners.append(owner[earlier])
        places.append(place[earlier].astype(np.int32))
        at = to
    return np.concatenate(owners), np.concatenate(places)


def _cut_bytes(chunk: pa.Table, symbols: Symbols, covered: np.ndarray) -> pa.Table:
    rows = []
    for a, b in zip(symbols.first[:-1].tolist(), symbols.first[1:].tolist(), strict=True):
        own = covered[a:b]
        spans = int(own[:1].sum()) + int((own[1:] & ~own[:-1]).sum())
        rows.append((b - a, int(own.sum()), spans, symbols.data[a:b][~own].tobytes()))
    n_bytes, n_removed, n_spans, kept = zip(*rows, strict=True) if rows else ((), (), (), ())
    return pa.table({"doc_id": chunk["doc_id"], "n_bytes": pa.array(n_bytes, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "n_spans": pa.array(n_spans, pa.int64()), "kept": pa.array(kept, pa.binary())})


def cut_repeated_bytes(docs: DataFrame, length: int = 50, seed: int = 20, chunk_bytes: int = 4 << 20, batch: int = 1 << 18) -> DataFrame:
    """Every text's UTF-8 bytes without the runs that a document with a smaller id has too.

    A byte goes if any ``length``-byte string over it also starts in such a document; strings
    never cross documents and are judged on the input, not on what is left. ``seed`` is the length
    of a minimiser and ``batch`` the number of suffixes sorted at a time. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (binary, as a cut
    may fall inside a character). A null text is empty. Rows with the same id don't cut each other; a
    null id counts as the greatest. Columns but ``doc_id`` and ``text`` are ignored.
    """
    return cut_repeats(
        docs, _read_bytes, lambda *strings: _earlier_windows(length, batch, *strings), _cut_bytes,
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", length, seed, chunk_bytes,
    )


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many bytes of each document repeat an earlier document's, and a digest of the rest."""
    cut = cut_repeated_bytes(read_table(spark, source_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
