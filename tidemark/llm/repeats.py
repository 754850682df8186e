"""Find every run of a fixed number of symbols that a document with a smaller id also holds.

Symbols are bytes or words. Each window (run of the asked length) is filed under its
minimiser: the short run inside it with the least hash. Consecutive windows mostly share one,
and equal windows always do. Two exchanges between chunks and hash buckets follow:

1. Chunks ask which minimisers occur more than once. Most don't, and their windows are unique.
2. The windows of the others travel as one packed string for each minimiser to the bucket of its
   hash, which compares them and says which ones a smaller document id has.

A chunk sends each distinct string once, with the least id that has it, so copies in any number
cost one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.arrays import prefix_sums, ranges, sliding_argmin, span_hashes
from tidemark.llm.chunks import by_bucket, counted, in_chunks, pack, pieces, unpack

_LAST = np.iinfo(np.int64).max


@dataclass
class Symbols:
    """The symbols of a chunk: ``codes`` (bytes or word hashes), where each document begins, and their bytes."""

    codes: np.ndarray
    first: np.ndarray
    data: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def span_bytes(self, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the spans of symbols ``[begin, end)`` end to end, and each span's number of bytes."""
        low, high = (begin, end) if self.starts is None else (self.starts[begin], self.ends[end - 1])
        return self.data[ranges(low, high - low)], high - low


@dataclass
class Groups:
    """Consecutive windows that share a minimiser: the first window's start, their number, the minimiser's hash,
    the hash of all their symbols, and the document's number in the chunk."""

    start: np.ndarray
    count: np.ndarray
    key: np.ndarray
    whole: np.ndarray
    doc: np.ndarray

    def only(self, keep: np.ndarray) -> Groups:
        return Groups(*(getattr(self, f)[keep] for f in ("start", "count", "key", "whole", "doc")))


def grouped_windows(symbols: Symbols, length: int, seed: int, block: int = 1 << 20) -> Groups:
    """All windows of ``length`` symbols inside one document, by minimisers of ``seed`` symbols."""
    first, parts, d = symbols.first, [], 0
    while d < len(first) - 1:
        to = max(d + 1, int(np.searchsorted(first, first[d] + block, "right")) - 1)
        low = first[d]
        codes = symbols.codes[low : first[to]]
        inside = np.zeros(len(codes) + 1, np.int32)
        fits = np.flatnonzero(np.diff(first[d : to + 1]) >= length)
        np.add.at(inside, first[d:to][fits] - low, 1)
        np.add.at(inside, first[d + 1 : to + 1][fits] - low - length + 1, -1)
        at = np.flatnonzero(np.cumsum(inside[:-1]))
        if len(at):
            sums = prefix_sums(codes)
            begin = np.arange(len(codes) - seed + 1)
            seeds = span_hashes(sums, begin, begin + seed)
            chosen = sliding_argmin(seeds, length - seed + 1)[at]
            new = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (at[1:] != at[:-1] + 1)]))
            start, count = at[new], np.diff(np.append(new, len(at)))
            whole = span_hashes(sums, start, start + count + length - 1)
            parts.append((start + low, count, seeds[chosen[new]], whole, np.searchsorted(first, start + low, "right") - 1))
        d = to
    if not parts:
        none = np.empty(0, np.int64)
        return Groups(none, none, none.astype(np.uint64), none.astype(np.uint64), none)
    return Groups(*(np.concatenate(x) for x in zip(*parts, strict=True)))


def _ids(chunk: pa.Table) -> np.ndarray:
    """Document ids; a null id counts as the greatest."""
    return chunk["doc_id"].fill_null(_LAST).to_numpy()


def _least_ids(groups: Groups, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct strings by hash, one group that has each, and the least document id that has it."""
    whole, example, which = np.unique(groups.whole, return_index=True, return_inverse=True)
    least = np.full(len(whole), _LAST)
    np.minimum.at(least, which, ids[groups.doc])
    return example, least, which


def _rows(rows: list[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(rows, schema)


_SEEDS = pa.schema([("bucket", pa.int32()), ("chunk", pa.int32()), ("keys", pa.binary()), ("often", pa.binary())])
_REPEATED = pa.schema([("chunk", pa.int32()), ("keys", pa.binary())])
_STRINGS = pa.schema([("bucket", pa.int32()), ("chunk", pa.int32()), ("keys", pa.binary()), ("names", pa.binary()), ("ids", pa.binary()), ("sizes", pa.binary()), ("bytes", pa.int64()), ("text", pa.binary())])
_EARLIER = pa.schema([("chunk", pa.int32()), ("names", pa.binary()), ("masks", pa.binary())])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {({pa.int32(): 'int', pa.int64(): 'bigint'}).get(f.type, 'binary')}" for f in schema)


def _ask_seeds(groups: Groups, chunk: int, count: int) -> pa.Table:
    keys, often = counted(groups.key)
    return _rows([{"bucket": b, "chunk": chunk, "keys": pack(keys[s]), "often": np.packbits(often[s] > 1).tobytes()} for b, s in by_bucket(keys, count)], _SEEDS)


def _repeated_seeds(table: pa.Table) -> pa.Table:
    asked = [unpack(k) for k in table["keys"].to_pylist()]
    often = [1 + np.unpackbits(np.frombuffer(o, np.uint8), count=len(k)) for k, o in zip(asked, table["often"].to_pylist(), strict=True)]
    keys, times = counted(np.concatenate(asked), np.concatenate(often).astype(np.int64))
    keys = keys[times > 1]
    held = [k[np.isin(k, keys, assume_unique=True)] for k in asked]
    return _rows([{"chunk": c, "keys": pack(k)} for c, k in zip(table["chunk"].to_pylist(), held, strict=True) if len(k)], _REPEATED)


def _ask_strings(symbols: Symbols, groups: Groups, ids: np.ndarray, chunk: int, seeds: pa.Table, length: int, count: int) -> pa.Table:
    if not len(seeds):
        return _rows([], _STRINGS)
    groups = groups.only(np.isin(groups.key, np.concatenate([unpack(k) for k in seeds["keys"].to_pylist()])))
    example, least, _ = _least_ids(groups, ids)
    order = np.argsort(groups.key[example], kind="stable")
    groups, least = groups.only(example[order]), least[order]
    rows = []
    for b, s in by_bucket(groups.key, count):
        text, sizes = symbols.span_bytes(groups.start[s], groups.start[s] + groups.count[s] + length - 1)
        rows.append(
            {"bucket": b, "chunk": chunk, "keys": pack(groups.key[s]), "names": groups.whole[s].tobytes(), "ids": least[s].tobytes(), "sizes": sizes.astype(np.int32).tobytes(), "bytes": len(text), "text": pa.compress(text.tobytes(), "zstd", asbytes=True)}
        )
    return _rows(rows, _STRINGS)


def _strings(table: pa.Table, names: list[np.ndarray], sizes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The bytes of the ``wanted`` strings end to end; each chunk's text is unpacked in turn."""
    found: dict[int, bytes] = {}
    numbers, first = np.sort(wanted), 0
    for row, own in enumerate(names):
        here = numbers[np.searchsorted(numbers, first) : np.searchsorted(numbers, first + len(own))]
        if len(here):
            text = pa.decompress(table["text"][row].as_py(), table["bytes"][row].as_py(), "zstd", asbytes=True)
            ends = np.cumsum(sizes[first : first + len(own)])
            found |= {k: text[ends[k - first] - sizes[k] : ends[k - first]] for k in here.tolist()}
        first += len(own)
    return np.frombuffer(b"".join(found[k] for k in wanted.tolist()), np.uint8)


def _earlier(compare: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], table: pa.Table) -> pa.Table:
    """For each string, a bit for each of its windows that a smaller id than the string's has.

    Strings that several chunks sent are compared once, for their least id, and only with other strings of
    the same minimiser; most have none, as they are copied whole.
    """
    join = lambda name, kind: [np.frombuffer(x, kind) for x in table[name].to_pylist()]
    names, ids, sizes = join("names", np.uint64), np.concatenate(join("ids", np.int64)), np.concatenate(join("sizes", np.int32)).astype(np.int64)
    keys = np.concatenate([unpack(k) for k in table["keys"].to_pylist()])
    _, example, which = np.unique(np.concatenate(names), return_index=True, return_inverse=True)
    least = np.full(len(example), _LAST)
    np.minimum.at(least, which, ids)
    _, minimiser, strings = np.unique(keys[example], return_inverse=True, return_counts=True)
    rivals = np.flatnonzero(strings[minimiser] > 1)
    found = np.zeros(len(example), np.uint64)
    if len(rivals):
        own = example[rivals]
        owner, place = compare(_strings(table, names, sizes, own), sizes[own], least[rivals])
        np.bitwise_or.at(found, rivals[owner], np.uint64(1) << place.astype(np.uint64))
    masks = np.where(ids > least[which], ~np.uint64(0), found[which])
    rows, at = [], 0
    for chunk, own in zip(table["chunk"].to_pylist(), names, strict=True):
        mask = masks[at : at + len(own)]
        at += len(own)
        if mask.any():
            rows.append({"chunk": chunk, "names": own[mask > 0].tobytes(), "masks": mask[mask > 0].tobytes()})
    return _rows(rows, _EARLIER)


def _covered(symbols: Symbols, groups: Groups, ids: np.ndarray, answers: pa.Table, length: int) -> np.ndarray:
    """True for each symbol inside a window that a document with a smaller id has."""
    masks = np.zeros(len(groups.start), np.uint64)
    if len(answers):
        names = np.concatenate([np.frombuffer(x, np.uint64) for x in answers["names"].to_pylist()])
        bits = np.concatenate([np.frombuffer(x, np.uint64) for x in answers["masks"].to_pylist()])
        order = np.argsort(names)
        names, bits = names[order], bits[order]
        at = np.minimum(np.searchsorted(names, groups.whole), len(names) - 1)
        masks = np.where(names[at] == groups.whole, bits[at], np.uint64(0))
    _, least, which = _least_ids(groups, ids)
    masks[ids[groups.doc] > least[which]] = ~np.uint64(0)
    some = np.flatnonzero(masks)
    window = ranges(np.zeros(len(some), np.int64), groups.count[some])
    hit = np.repeat(masks[some], groups.count[some]) >> window.astype(np.uint64) & np.uint64(1) == 1
    found = np.zeros(len(symbols.codes) + 1, np.int32)
    found[1 + (np.repeat(groups.start[some], groups.count[some]) + window)[hit]] = 1
    np.cumsum(found, out=found)
    return found[1:] > np.concatenate([np.zeros(length, np.int32), found[1:]])[: len(found) - 1]


def cut_repeats(
    docs: DataFrame,
    read: Callable[[pa.Table], Symbols],
    compare: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    cut: Callable[[pa.Table, Symbols, np.ndarray], pa.Table],
    result: str,
    length: int,
    seed: int,
    chunk_bytes: int,
) -> DataFrame:
    """Apply ``cut`` to each chunk of documents, given which symbols earlier documents have too.

    ``read`` turns documents into symbols. ``compare`` gets strings end to end, their sizes and
    document ids, and returns the (string, window) pairs that a string of a smaller id has.
    """
    if not 0 < length - seed < 64:
        raise ValueError("a window must be 1 to 63 symbols longer than its minimiser")
    count = pieces(docs, chunk_bytes)
    chunks = in_chunks(docs, count)
    number = lambda chunk: chunk["chunk"][0].as_py()

    def seeds(chunk: pa.Table) -> pa.Table:
        return _ask_seeds(grouped_windows(read(chunk), length, seed), number(chunk), count)

    def strings(chunk: pa.Table, repeated: pa.Table) -> pa.Table:
        if not len(chunk) or not len(repeated):
            return _rows([], _STRINGS)
        symbols = read(chunk)
        return _ask_strings(symbols, grouped_windows(symbols, length, seed), _ids(chunk), number(chunk), repeated, length, count)

    def finish(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        symbols = read(chunk)
        return cut(chunk, symbols, _covered(symbols, grouped_windows(symbols, length, seed), _ids(chunk), answers, length))

    asked = chunks.groupBy("chunk").applyInArrow(seeds, _ddl(_SEEDS))
    repeated = asked.groupBy("bucket").applyInArrow(_repeated_seeds, _ddl(_REPEATED))
    sent = chunks.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInArrow(strings, _ddl(_STRINGS))
    earlier = sent.groupBy("bucket").applyInArrow(lambda table: _earlier(compare, table), _ddl(_EARLIER))
    return chunks.groupBy("chunk").cogroup(earlier.groupBy("chunk")).applyInArrow(finish, result)
