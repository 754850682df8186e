"""Identify a document's language with a bidirectional gated recurrent network over its bytes.

The network reads a text forwards and backwards in pieces of fixed length, gives every byte a
probability for each language, and pools them over the document. It is trained in numpy by
backpropagation through time on a bounded sample of labelled documents; the weights, a few
kilobytes, go to every executor, and whole texts are labelled there without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import ALPHANUMERIC, lay_out, ranges
from tidemark.llm.chunks import slices
from tidemark.sources.readers import read_table

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_LETTER_BYTES = ALPHANUMERIC.copy()
_LETTER_BYTES[48:58] = False


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function in place, by way of tanh, which is faster on arrays."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class ByteTagger:
    """A bidirectional GRU that labels each byte; arrays keep units first and pieces last."""

    def __init__(self, classes: int, hidden: int = 12, piece: int = 64, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.hidden, self.piece, self.classes = hidden, piece, classes
        self.weights: dict[str, np.ndarray] = {"bias": np.zeros((classes, 1), np.float32)}
        for way in "fb":
            self.weights[f"in_{way}"] = draw(3 * hidden, 256, scale=0.3)
            self.weights[f"state_{way}"] = draw(3 * hidden, hidden, scale=hidden**-0.5)
            self.weights[f"out_{way}"] = draw(classes, hidden, scale=hidden**-0.5)

    def _order(self, way: str) -> range:
        return range(self.piece) if way == "f" else range(self.piece - 1, -1, -1)

    def logits(self, data: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Scores (piece position, class, piece) of bytes (piece position, piece); ``keep`` collects what training needs."""
        n, w = self.hidden, self.weights
        out = np.empty((self.piece, self.classes, data.shape[1]), np.float32)
        out[:] = w["bias"]
        index = data.astype(np.intp)
        for way in "fb":
            table, state_w, out_w = w[f"in_{way}"], w[f"state_{way}"], w[f"out_{way}"]
            h = np.zeros((n, data.shape[1]), np.float32)
            for t in self._order(way):
                x = np.take(table, index[t], axis=1, mode="clip")
                s = state_w @ h
                x[: 2 * n] += s[: 2 * n]
                gates = _sigmoid(x[: 2 * n])
                z, r = gates[:n], gates[n:]
                new = np.tanh(x[2 * n :] + r * s[2 * n :])
                before, h = h, new + z * (h - new)
                out[t] += out_w @ h
                if keep is not None:
                    keep[way, t] = before, z, r, new, s[2 * n :], h
        return out

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        p = self.logits(data)
        p -= p.max(1, keepdims=True)
        np.exp(p, out=p)
        p /= p.sum(1, keepdims=True)
        return p

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes, by backpropagation through time."""
        keep: dict = {}
        n, w = self.hidden, self.weights
        p = self.logits(data, keep)
        p = np.exp(p - p.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        p[:, labels, np.arange(len(labels))] -= 1
        p /= data.size
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        grads["bias"] = p.sum((0, 2))[:, None]
        for way in "fb":
            state_w, out_w = w[f"state_{way}"], w[f"out_{way}"]
            carried = np.zeros((n, data.shape[1]), np.float32)
            inputs = np.empty((self.piece, 3 * n, data.shape[1]), np.float32)
            for t in reversed(self._order(way)):
                before, z, r, new, s_new, h = keep[way, t]
                grads[f"out_{way}"] += p[t] @ h.T
                d_h = out_w.T @ p[t] + carried
                d_new = d_h * (1 - z) * (1 - new * new)
                d_x = inputs[t]
                d_x[:n] = d_h * (before - new) * z * (1 - z)
                d_x[n : 2 * n] = d_new * s_new * r * (1 - r)
                d_x[2 * n :] = d_new
                d_s = np.concatenate([d_x[: 2 * n], d_new * r])
                grads[f"state_{way}"] += d_s @ before.T
                carried = d_h * z + state_w.T @ d_s
            by_byte = inputs.transpose(0, 2, 1).reshape(-1, 3 * n)
            order = np.argsort(data.ravel(), kind="stable")
            seen, first = np.unique(data.ravel()[order], return_index=True)
            grads[f"in_{way}"][:, seen] = np.add.reduceat(by_byte[order], first).T
        return grads

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int = 200, batch: int = 256, rate: float = 0.01, seed: int = 11) -> None:
        """Adam over random pieces; every class is drawn equally often."""
        rng = np.random.default_rng(seed)
        padded = [t.ljust(self.piece) for t in texts]
        groups = [np.flatnonzero(labels == c) for c in np.unique(labels)]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            picked = [int(rng.choice(groups[k % len(groups)])) for k in range(batch)]
            at = [int(rng.integers(len(padded[i]) - self.piece + 1)) for i in picked]
            data = np.stack([np.frombuffer(padded[i], np.uint8, self.piece, a) for i, a in zip(picked, at, strict=True)], 1)
            now = rate * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for k, g in self.gradients(data, labels[picked]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                self.weights[k] -= now * mean[k] / (np.sqrt(square[k]) + 1e-8)

    def pooled(self, column: pa.ChunkedArray | pa.Array, block: int = 2048) -> np.ndarray:
        """The mean probability of each class over the letters of each text; zeros where it has none."""
        texts = lay_out(column)
        sizes = texts.ends - texts.starts
        pieces = -(-sizes // self.piece)
        owner = np.repeat(np.arange(len(sizes)), pieces)
        at = np.repeat(texts.starts, pieces) + self.piece * ranges(np.zeros(len(sizes), np.int64), pieces)
        total = np.zeros((len(sizes), self.classes))
        for k in range(0, len(at), block):
            rows = np.arange(self.piece)[:, None] + at[None, k : k + block]
            inside = rows < texts.ends[owner[k : k + block]]
            data = np.where(inside, texts.data[np.minimum(rows, len(texts.data) - 1)], np.uint8(32))
            p = self.probabilities(data)
            letters = (_LETTER_BYTES[data] & inside).astype(np.float32)
            sums = np.einsum("tcb,tb->bc", p, letters)
            np.add.at(total, owner[k : k + block], sums)
        return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def labelled_sample(labelled: DataFrame, per_language: int) -> tuple[list[str], list[bytes], np.ndarray]:
    """About ``per_language`` documents of each language, picked by the hash of their id."""
    known = labelled.where("lang is not null and length(text) > 0")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return [], [], np.empty(0, np.int64)
    share = F.coalesce(*(F.when(F.col("lang") == k, min(1.0, per_language / n)) for k, n in counts.items()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < share * 1_000_000
    rows = known.where(drawn).select("doc_id", "lang", "text").orderBy("doc_id", "lang", "text").collect()
    names = sorted({r["lang"] for r in rows})
    return names, [r["text"].encode() for r in rows], np.array([names.index(r["lang"]) for r in rows])


def fitted(labelled: DataFrame, per_language: int = 400, steps: int = 200) -> tuple[list[str], ByteTagger]:
    """The languages of ``labelled`` and a network that tells them apart."""
    names, texts, labels = labelled_sample(labelled, per_language)
    model = ByteTagger(max(1, len(names)))
    if len(names) > 1:
        model.fit(texts, labels, steps)
    return names, model


def identify(docs: DataFrame, labelled: DataFrame, per_language: int = 400, steps: int = 200) -> DataFrame:
    """The language of every document of ``docs``, learnt from ``labelled``.

    ``per_language`` bounds the sample the network is fitted on. Returns ``doc_id``, ``lang_pred``
    and ``score`` (its pooled probability). A text that is null or has no letter is ``und``
    with score 0, as is every text when nothing is labelled. Repeated rows are labelled alike;
    columns other than ``doc_id``, ``text`` and, in ``labelled``, ``lang`` are ignored.
    """
    names, model = fitted(labelled, per_language, steps)
    shared = docs.sparkSession.sparkContext.broadcast((model, names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger, languages = shared.value
        for batch in slices(batches):
            pooled = tagger.pooled(batch["text"]) if languages else np.zeros((len(batch), 1))
            readable = batch["readable"].to_numpy(zero_copy_only=False) & bool(languages)
            best = pooled.argmax(1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].cast(pa.int64()),
                    pa.array([languages[k] if ok else UNDETERMINED for k, ok in zip(best, readable, strict=True)], pa.string()),
                    pa.array(np.where(readable, pooled.max(1), 0.0).clip(0, 1), pa.float64()),
                ],
                ["doc_id", "lang_pred", "score"],
            )

    readable = F.coalesce(F.col("text").rlike(_LETTER), F.lit(False)).alias("readable")
    return docs.select("doc_id", "text", readable).mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def held_out(column: str = "doc_id") -> Column:
    """True for the quarter of documents kept from training, by the checksum of the id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document, with the documents never used for training marked."""
    docs = read_table(spark, source_dir, "documents")
    found = identify(docs, docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def in_known_language(docs: DataFrame, sure: float = 0.9) -> DataFrame:
    """``docs`` without texts that are null or have no letter, which are in no language, and with ``lang`` as the texts show it.

    Every text is read by a network learnt from the labels of ``docs`` itself. Where ``lang`` is missing it becomes the
    predicted language, and so it does where the text's pooled probability for another language is ``sure`` or more.
    A text in several languages, or one the network is unsure of, keeps its label. Without any label ``lang`` stays missing.
    """
    names, model = fitted(docs)
    readable = docs.where(F.col("text").rlike(_LETTER))
    if not names:
        return readable
    shared = docs.sparkSession.sparkContext.broadcast((model, names))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger, languages = shared.value
        for batch in slices(batches):
            at = batch.schema.get_field_index("lang")
            pooled = tagger.pooled(batch["text"])
            shown = zip(batch["lang"].to_pylist(), pooled.argmax(1), pooled.max(1) >= sure, strict=True)
            lang = [languages[best] if given is None or clear else given for given, best, clear in shown]
            yield batch.set_column(at, batch.schema.field(at), pa.array(lang, batch["lang"].type))

    return readable.mapInArrow(label, docs.schema)
