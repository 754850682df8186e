"""Encode texts into several distinct random segmentations of a SentencePiece vocabulary, and decode them.

All ways to cut a text into pieces form a lattice. Gumbel noise on the segmentations and the *k*
greatest sums give *k* samples without replacement. They are found by a perturbed A-star
search that never lists the segmentations: the best one follows the pieces' own probabilities;
every step where a path could have left it bounds a group of other segmentations by the noise of
their joint probability, and the group with the greatest bound is searched next. Noise comes
from a hash of the row's key, so a document has the same samples wherever it is encoded.

Pieces never cross the start of a word, and what can follow in a word depends only on the rest
of it. So the lattice has each distinct rest of a word once per batch, and all texts of the
batch take each step together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from tidemark.llm.arrays import inverse_powers, lay_out, mix, prefix_sums, ranges
from tidemark.llm.chunks import slices
from tidemark.sources.readers import read_table
from tidemark.sources.schemas import parse_schema

SAMPLE_SCHEMA = "doc_id bigint, sample int, pieces array<int>, log_probability double, log_inclusion double"


def model_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


_HIGH = np.uint64(44)


def _span_codes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each run of bytes, equal for equal runs; only its high bits are well spread."""
    return (sums[ends] - sums[starts]) * inverse_powers(len(sums))[starts]


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of one of each distinct code, and for every code which of them it equals."""
    order = np.argsort(codes)
    ordered = codes[order]
    new = np.ones(len(codes), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    which = np.empty(len(codes), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


class Vocabulary:
    """Pieces as bytes, a space for their word mark, with a log probability that falls with their rank."""

    def __init__(self, model: bytes):
        source = SentencePieceProcessor(model_proto=model)
        self.spelling: dict[int, bytes] = {}
        self.byte_ids = np.zeros(256, np.int32)
        for i in range(source.get_piece_size()):
            if source.is_byte(i):
                self.spelling[i] = bytes([int(source.id_to_piece(i)[3:-1], 16)])
                self.byte_ids[self.spelling[i][0]] = i
            elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
                self.spelling[i] = source.id_to_piece(i).replace("▁", " ").encode()
        normal = [i for i in self.spelling if not source.is_byte(i) and b" " not in self.spelling[i][1:] and self.spelling[i] != b"\n"]
        by_score = sorted(normal, key=lambda i: (-source.get_score(i), i))
        spelled = lay_out(pa.array([self.spelling[i] for i in by_score], pa.binary()))
        sums = prefix_sums(spelled.data)
        hashes = _span_codes(sums, spelled.starts, spelled.ends)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(by_score, np.int32)[order]
        self.lengths = np.unique(spelled.ends - spelled.starts)
        # By a hash's high bits: 1 if a piece may have it, 2 if the beginning of a longer piece may.
        self.likely = np.zeros(1 << 20, np.uint8)
        for size in self.lengths:
            longer = spelled.starts[spelled.ends - spelled.starts > size]
            self.likely[_span_codes(sums, longer, longer + size) >> _HIGH] = 2
        self.likely[self.hashes >> _HIGH] |= 1
        # The pieces before each value of a hash's high bits: where to look for it in the sorted hashes.
        self.lowest = np.searchsorted(self.hashes >> _HIGH, np.arange(1 << 20, dtype=np.uint64)).astype(np.int32)
        self.crowd = int(np.bincount((self.hashes >> _HIGH).astype(np.int64)).max())
        self.log_p = -np.log(order + 10.0)
        self.log_p -= np.log(np.exp(self.log_p).sum())
        self.byte_log_p = self.log_p.min() - np.log(256)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash among the pieces, or -1."""
        at = np.minimum(self.lowest[hashes >> _HIGH], len(self.hashes) - 1)
        found = np.where(self.hashes[at] == hashes, at, -1)
        open_ = np.flatnonzero(found < 0)
        for step in range(1, self.crowd):
            place = np.minimum(at[open_] + step, len(self.hashes) - 1)
            same = self.hashes[place] == hashes[open_]
            found[open_[same]] = place[same]
        return found

    def decode(self, pieces: list[int]) -> str:
        """The text whose encoding is ``pieces``."""
        return b"".join(self.spelling[i] for i in pieces)[1:].decode()


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary of ``model``, kept for the next task of the same worker."""
    return Vocabulary(model)


# How many bytes a character takes, by its first; 0 for bytes inside a character.
_WIDTH = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16])


class Lattice:
    """The lattices of some words; a node is a rest of a word, the same for all words that end alike, an edge a piece.

    ``at`` is the node of each byte position in a word, ``far`` the bytes from each node to the end of the word.
    Nodes are numbered by that distance; the one after the last is the end of all words.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        sums, places = prefix_sums(data), ranges(starts, ends - starts)
        stop = np.repeat(ends, ends - starts)
        example, which = _distinct(_span_codes(sums, places, stop))
        far = (stop - places)[example]
        order = np.argsort(far.astype(np.uint16) if far.max(initial=0) < 1 << 16 else far, kind="stable")
        number = len(order)
        rank = np.empty(number, np.int64)
        rank[order] = np.arange(number)
        self.at, self.far, place = np.zeros(len(data) + 1, np.int64), np.append(far[order], 0), places[example[order]]
        self.at[places] = rank[which]
        width = _WIDTH[data[place]]
        parts, spelled = [], width == 0
        left = np.flatnonzero(width)
        at_node, room, before, scale = place[left], self.far[left], sums[place[left]], inverse_powers(len(sums))[place[left]]
        going = np.flatnonzero(room >= vocabulary.lengths[0])
        for size, longer in zip(vocabulary.lengths, [*vocabulary.lengths[1:], len(data)], strict=True):
            # Only nodes where a longer piece may begin are looked at again.
            left, at_node, room, before, scale = (x[going] for x in (left, at_node, room, before, scale))
            h = (sums[at_node + size] - before) * scale
            kind = vocabulary.likely[h >> _HIGH]
            going = np.flatnonzero((kind > 1) & (room >= longer))
            likely = np.flatnonzero(kind & 1)
            at = vocabulary.find(h[likely])
            fits, at = left[likely[at >= 0]], at[at >= 0]
            spelled[fits[width[fits] == size]] = True
            parts.append((fits, size, vocabulary.ids[at], vocabulary.log_p[at]))
        lone = np.unique(self.at[ranges(place[~spelled], width[~spelled])])
        parts.insert(0, (lone, 1, vocabulary.byte_ids[data[place[lone]]], vocabulary.byte_log_p))
        # Edges by node: each part has at most one at a node, and the parts are in order of their pieces' length.
        self.first = np.zeros(number + 2, np.int64)
        for start, *_ in parts:
            self.first[start + 1] += 1
        np.cumsum(self.first, out=self.first)
        free, edges = self.first.copy(), self.first[-1]
        self.start, self.end, self.piece, log_p = np.empty(edges, np.int64), np.empty(edges, np.int64), np.empty(edges, np.int32), np.empty(edges)
        for start, size, piece, own_log_p in parts:
            at = free[start]
            free[start] += 1
            self.start[at], self.piece[at], log_p[at] = start, piece, own_log_p
            self.end[at] = np.where(self.far[start] == size, number, self.at[place[start] + size])
        self.last = self.end == number
        left = np.zeros(number + 1)
        nodes = np.flatnonzero(self.first[1:] > self.first[:-1])
        bounds = np.flatnonzero(np.diff(self.far[nodes], prepend=0))
        for own in np.split(nodes, bounds[1:]) if len(nodes) else []:
            a, b = self.first[own[0]], self.first[own[-1] + 1]
            left[own] = np.logaddexp.reduceat(log_p[a:b] + left[self.end[a:b]], self.first[own] - a)
        self.log_p = np.minimum(log_p + left[self.end] - left[self.start], 0.0)
        p = np.exp(self.log_p)
        running = np.concatenate([[0], np.cumsum(p)])
        self.upto = np.minimum(running[:-1] - running[self.first[self.start]] + p, 1.0)

    def follow(self, node: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """The edge that each ``chance`` in 0..1 picks at its node."""
        edge, last = self.first[node], self.first[node + 1] - 1
        going = np.flatnonzero((edge < last) & (self.upto[edge] <= chance))
        while len(going):
            edge[going] += 1
            at = edge[going]
            going = going[(at < last[going]) & (self.upto[at] <= chance[going])]
        return edge


def _drawn_key(key: np.ndarray, draw: int) -> np.ndarray:
    return mix(key + np.uint64(draw * 0x9E3779B97F4A7C15 % 2**64))


def _chance(key: np.ndarray, draw: int, place: np.ndarray) -> np.ndarray:
    return _chance_at(_drawn_key(key, draw), place)


def _chance_at(drawn_key: np.ndarray, place: np.ndarray) -> np.ndarray:
    h = mix(drawn_key + place.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    return ((h >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52


class Batch:
    """The words of some texts, ready to draw paths through their lattices."""

    def __init__(self, vocabulary: Vocabulary, texts: list[str | None], keys: np.ndarray):
        spaced = lay_out(pa.array([f" {t}" if t else "" for t in texts], pa.string()))
        data = spaced.data
        opens = (data == 32) | (data == 10)
        opens[1:] |= data[:-1] == 10
        opens[spaced.starts[spaced.ends > spaced.starts]] = True
        opens[spaced.ends] = False
        starts = np.flatnonzero(opens)
        owner = np.searchsorted(spaced.starts, starts, "right") - 1
        ends = np.minimum(np.append(starts[1:], len(data)), spaced.ends[owner])
        example, which = _distinct(_span_codes(prefix_sums(data), starts, ends))
        self.lattice = Lattice(vocabulary, data, starts[example], ends[example])
        self.node, self.stop, self.key = self.lattice.at[starts[example]][which], ends - spaced.starts[owner], keys
        self.first = np.searchsorted(owner, np.arange(len(texts) + 1))
        self.owner = owner

    def complete(self, words: np.ndarray, node: np.ndarray, draw: int) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path from ``node`` to the end of each word; all edges in order, and each word's number of them."""
        steps, going, at = [], np.arange(len(words)), node.copy()
        count = np.zeros(len(words), np.int64)
        key, stop = _drawn_key(self.key, draw)[self.owner[words]], self.stop[words]
        while len(going):
            edge = self.lattice.follow(at, _chance_at(key[going], stop[going] - self.lattice.far[at]))
            steps.append((going, edge))
            count[going] += 1
            more = ~self.lattice.last[edge]
            going, at = going[more], self.lattice.end[edge[more]]
        out, first = np.empty(count.sum(), np.int64), np.cumsum(count) - count
        for k, (word, edge) in enumerate(steps):
            out[first[word] + k] = edge
        return out, count


def _bounds(top: np.ndarray | float, log_mass: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """The greatest noisy log probability in groups of the given mass, below ``top``."""
    return -np.logaddexp(-top, np.log(-np.log(chance)) - log_mass)


def sample(vocabulary: Vocabulary, texts: list[str | None], keys: np.ndarray, samples: int) -> Iterator[list[tuple[np.ndarray, float, float]]]:
    """For each text up to ``samples`` distinct segmentations: pieces, log probability, log inclusion probability."""
    batch = Batch(vocabulary, texts, keys)
    lattice = batch.lattice
    every = np.arange(len(batch.node))
    edges, count = batch.complete(every, batch.node, 0)
    word_of = np.repeat(every, count)
    first = np.searchsorted(word_of, batch.first)
    top = -np.log(-np.log(_chance(keys, 1, np.zeros(len(texts)))))
    own = [slice(a, b) for a, b in zip(first[:-1], first[1:], strict=True)]
    found = [[p] for p in _paths(lattice, [(edges[o], word_of[o], 0, 0.0) for o in own], top, keys, 2)]
    for draw in range(1, samples):
        searched, parts = [], []
        for d, paths in enumerate(found):
            path = max(paths, key=lambda p: p["bound"].max(initial=-np.inf))
            if path["bound"].max(initial=-np.inf) == -np.inf:
                continue
            step = int(path["bound"].argmax())
            taken = path["taken"].setdefault(step, {int(path["edges"][step + path["from"]])})
            at = int(path["edges"][step + path["from"]])
            node = lattice.start[at]
            choices = [e for e in range(lattice.first[node], lattice.first[node + 1]) if e not in taken]
            p = np.cumsum(np.exp(lattice.log_p[choices]))
            edge = choices[min(int(np.searchsorted(p, p[-1] * _chance(keys[d : d + 1], 100 * draw + 3, np.array([step]))[0])), len(choices) - 1)]
            taken.add(edge)
            searched.append((d, path, step, edge))
            word = int(path["words"][step + path["from"]])
            open_ = np.arange(word + (1 if lattice.last[edge] else 0), batch.first[d + 1])
            nodes = batch.node[open_]
            if not lattice.last[edge]:
                nodes[0] = lattice.end[edge]
            parts.append((open_, nodes))
        if not searched:
            break
        words, nodes = (np.concatenate(x) for x in zip(*parts, strict=True))
        drawn, count = batch.complete(words, nodes, 100 * draw)
        ends = np.cumsum(np.concatenate([[0], count]))
        at, left_over = 0, []
        for (_, path, step, edge), (open_, _) in zip(searched, parts, strict=True):
            own = slice(ends[at], ends[at + len(open_)])
            full = step + path["from"]
            new_edges = np.concatenate([path["edges"][:full], [edge], drawn[own]])
            new_words = np.concatenate([path["words"][: full + 1], np.repeat(open_, count[at : at + len(open_)])])
            at += len(open_)
            left_over.append((new_edges, new_words, full + 1, path["before"][step] + lattice.log_p[edge]))
        values = np.array([path["bound"][step] for _, path, step, _ in searched])
        fresh = _paths(lattice, left_over, values, keys[[d for d, *_ in searched]], 100 * draw + 1)
        for (d, path, step, edge), value, new in zip(searched, values, fresh, strict=True):
            left = 1 - sum(np.exp(lattice.log_p[e]) for e in path["taken"][step])
            node = lattice.start[edge]
            open_edges = lattice.first[node + 1] - lattice.first[node] > len(path["taken"][step])
            mass = path["before"][step] + np.log(left) if open_edges and left > 1e-12 else -np.inf
            path["bound"][step] = _bounds(value, np.array([mass]), _chance(keys[d : d + 1], 100 * draw + 2, np.array([step])))[0] if mass > -np.inf else -np.inf
            found[d].append(new)
    for paths in found:
        rest = max(p["bound"].max(initial=-np.inf) for p in paths)
        out = []
        for p in paths:
            log_p = float(lattice.log_p[p["edges"]].sum())
            reach = np.exp(min(log_p - rest, 50.0)) if rest > -np.inf else np.inf
            included = log_p - rest if reach < 1e-9 else float(np.log(-np.expm1(-reach)))
            out.append((lattice.piece[p["edges"]], log_p, included))
        yield out


def _paths(lattice: Lattice, drawn: list[tuple[np.ndarray, np.ndarray, int, float]], top: np.ndarray, keys: np.ndarray, draw: int) -> list[dict]:
    """Segmentations with the bounds of the groups that leave them at each step from their start on.

    Each one drawn has its edges, their words, the step where it starts and the log probability up to there.
    """
    sizes = np.array([len(edges) - start for edges, _, start, _ in drawn])
    flat = np.concatenate([edges[start:] for edges, _, start, _ in drawn])
    ends, own = np.cumsum(sizes), lattice.log_p[flat]
    before = np.zeros(len(flat))
    for (*_, prefix), a, b in zip(drawn, (ends - sizes).tolist(), ends.tolist(), strict=True):
        if b > a:
            np.cumsum(own[a : b - 1], out=before[a + 1 : b])
            before[a:b] += prefix
    node = lattice.start[flat]
    other = np.flatnonzero((lattice.first[node + 1] - lattice.first[node] > 1) & (own < -1e-12))
    path = np.repeat(np.arange(len(drawn)), sizes)[other]
    bound = np.full(len(flat), -np.inf)
    mass = before[other] + np.log(-np.expm1(own[other]))
    bound[other] = _bounds(top[path], mass, _chance(keys[path], draw, other - (ends - sizes)[path]))
    return [
        {"edges": edges, "words": words, "from": start, "before": before[b - n : b], "bound": bound[b - n : b], "taken": {}}
        for (edges, words, start, _), b, n in zip(drawn, ends.tolist(), sizes.tolist(), strict=True)
    ]


def encode(docs: DataFrame, model_file: str, samples: int = 2, seed: int = 0, keep: Sequence[str] = ()) -> DataFrame:
    """Up to ``samples`` distinct segmentations of every text, the most strongly drawn first.

    ``model_file`` is read by the caller; its vocabulary goes to the executors. Returns ``doc_id``, ``sample``
    (from 1), ``pieces`` (ids), ``log_probability`` of the segmentation, and ``log_inclusion``, that of
    its being among the samples at all. Characters outside the vocabulary become bytes, so
    decoding gives every text back exactly. A null or empty text has one sample without pieces; a text
    with fewer segmentations than ``samples`` has them all. Rows with equal ``doc_id`` and text have
    equal samples. The columns named in ``keep`` follow; others but ``doc_id`` and ``text`` are ignored.
    """
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in slices(batches, 1 << 19):
            ids = batch["doc_id"].cast(pa.int64())
            keys = mix(ids.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.uint64) + np.uint64(seed * 0xA0761D6478BD642F % 2**64))
            drawn = list(sample(vocabulary, batch["text"].to_pylist(), keys, samples))
            rows = [s for d in drawn for s in d]
            offsets = np.concatenate([[0], np.cumsum([len(r[0]) for r in rows])])
            document = pa.array(np.repeat(np.arange(len(drawn)), [len(d) for d in drawn]))
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(document),
                    pa.array([k for d in drawn for k in range(1, len(d) + 1)], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([r[0] for r in rows]), pa.int32())),
                    pa.array([r[1] for r in rows], pa.float64()),
                    pa.array([r[2] for r in rows], pa.float64()),
                    *(batch[c].take(document) for c in keep),
                ],
                ["doc_id", "sample", "pieces", "log_probability", "log_inclusion", *keep],
            )

    schema = StructType([*parse_schema(SAMPLE_SCHEMA).fields, *docs.select(*keep).schema.fields])
    return docs.select("doc_id", "text", *keep).mapInArrow(run, schema)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``sample`` and the ``text`` of every row that :func:`encode` returned; null pieces give a null text."""
    with open(model_file, "rb") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            texts = [None if p is None else vocabulary.decode(p) for p in batch["pieces"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["sample"], pa.array(texts, pa.string())], ["doc_id", "sample", "text"])

    return encoded.select("doc_id", "sample", "pieces").mapInArrow(run, "doc_id bigint, sample int, text string")


def document_segmentations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document."""
    return encode(read_table(spark, source_dir, "documents"), model_path())
