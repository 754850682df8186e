"""Whole batches of texts as numpy arrays: word boundaries and hashes of words and word runs.

Texts are laid end to end with a line break between them, so no word or run of bytes
crosses two texts by accident. A span's hash comes from prefix sums of a polynomial
modulo 2**64, so any number of overlapping spans costs one pass over the bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

# Bytes that are not white space (space, tab to carriage return).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
# Bytes of letters and digits, with every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


@dataclass
class Texts:
    """``data`` holds the texts' bytes; text *i* is ``data[starts[i]:ends[i]]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def lay_out(column: pa.ChunkedArray | pa.Array, lower: bool = False) -> Texts:
    """The texts of an Arrow string column; a null is an empty text. ``lower`` folds A-Z."""
    raw = [b"" if t is None else t for t in column.cast(pa.large_binary()).to_pylist()]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1].astype(np.int64)
    joined = b"\n".join(raw) + b"\n"
    return Texts(np.frombuffer(joined.lower() if lower else joined, np.uint8), starts, starts + sizes)


def words(texts: Texts, letters: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word (one more entry closes it)."""
    inside = np.empty(len(texts.data) + 1, bool)
    inside[0] = False
    inside[1:] = letters[texts.data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, np.append(texts.starts, len(texts.data)))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        n = 1 << int(n - 1).bit_length()
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def inverse_powers(n: int) -> np.ndarray:
    """What a difference of :func:`prefix_sums` is multiplied by, for each start, to forget where the run stands."""
    return _powers_to(n)[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hashes` reads the hash of any run of ``values`` (bytes or 64-bit codes)."""
    codes = _BYTE_CODES[values] if values.dtype == np.uint8 else values
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers_to(len(codes))[0][: len(codes)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each run ``[starts, ends)``; equal runs have equal hashes wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _powers_to(len(sums))[1][starts])


def word_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray, block: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of each word, worked out a block of bytes at a time to stay in the processor's cache."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + block, "right")))
        sums = prefix_sums(texts.data[low : ends[to - 1]])
        out[at:to] = span_hashes(sums, starts[at:to] - low, ends[at:to] - low)
        at = to
    return out


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All integers of the ranges ``starts[i] .. starts[i] + sizes[i] - 1``, one range after another."""
    total = int(sizes.sum())
    shift = starts - np.concatenate([[0], np.cumsum(sizes)[:-1]])
    return np.repeat(shift, sizes) + np.arange(total)


def sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the leftmost least value among each ``width`` consecutive ones, by doubling."""
    at = np.arange(len(values), dtype=np.int32)
    done = 1
    while done < width:
        step = min(done, width - done)
        left, right = at[: len(at) - step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        done += step
    return at
