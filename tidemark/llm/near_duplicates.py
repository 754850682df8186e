"""Classes of near-duplicate documents by improved consistent weighted sampling.

A document is a bag of five-word shingles. A shingle's weight is its count times the mean inverse
document frequency of its words. Words, not whole shingles, carry the frequency: nearly every
shingle occurs once in a corpus, and shingles that a large group of copies shares would look
common and hide the likeness. Frequencies live in a table indexed by word hash, whose size grows with
the corpus as its vocabulary does.

Each document draws samples that two documents share with the probability of their weighted
Jaccard similarity. Bands of samples file likely pairs together. Within a band, documents are
compared with a few central ones, not all with all, and only pairs whose exact similarity
reaches the threshold are linked. That joins nearly all groups. Where a band still holds
documents that are apart, those are paired by their rarest shingles, of which two documents
as alike as asked must share one, so no link in a band is lost however large it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import lay_out, mix, prefix_sums, ranges, span_hashes, word_hashes, words
from tidemark.llm.chunks import slices
from tidemark.llm.components import connected_components
from tidemark.session import run_folder
from tidemark.sources.readers import read_table

SHINGLE = 5
# Shingles take many times the bytes of their texts while they are worked out, so a task takes few texts at a time.
SLICE_BYTES = 1 << 20
BANDS, ROWS = 10, 3
FEWEST_SLOTS, MOST_SLOTS = 1 << 20, 1 << 24
_DRAWS = np.random.default_rng(33)
_R = _DRAWS.gamma(2, 1, 1 << 16).astype(np.float32)
_LOG_C = np.log(_DRAWS.gamma(2, 1, 1 << 16)).astype(np.float32)
_BETA = _DRAWS.random(1 << 16, np.float32)


def _document_frequencies(slots: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, SLICE_BYTES):
        texts = lay_out(batch["text"])
        starts, ends, first = words(texts)
        slot = word_hashes(texts, starts, ends) % np.uint64(slots)
        doc = np.repeat(np.arange(len(batch)), np.diff(first)).astype(np.uint64)
        slot, count = np.unique(np.unique(doc * np.uint64(slots) + slot) % np.uint64(slots), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array(count.astype(np.int64))], ["slot", "n"])


def word_weights(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of each slot of the word table, scaled to 1 (in every text) .. 2 (in one).

    A vocabulary grows with about the root of its corpus, and so does the table: 16 slots for the root of each byte,
    within bounds that keep it small enough to send to every executor.
    """
    total, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    total, slots = max(2, total), min(MOST_SLOTS, max(FEWEST_SLOTS, 1 << int(16 * size**0.5).bit_length()))
    counts = docs.select("text").mapInArrow(lambda b: _document_frequencies(slots, b), "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    seen = np.ones(slots)
    seen[counts["slot"].to_numpy()] = counts["n"].to_numpy()
    return (2 - np.log(np.minimum(seen, total)) / np.log(total)).astype(np.float32)


def weighted_shingles(column: pa.ChunkedArray | pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order with their weights, where each text's begin, and a hash of all its words.

    A text of fewer words than a shingle is one shingle; a text without words has none.
    """
    texts = lay_out(column)
    starts, ends, first = words(texts)
    codes = word_hashes(texts, starts, ends)
    sums, size = prefix_sums(codes), np.diff(first)
    number = np.where(size > 0, np.maximum(size - SHINGLE + 1, 1), 0)
    doc = np.repeat(np.arange(len(size)), number)
    begin = first[doc] + ranges(np.zeros(len(size), np.int64), number)
    end = np.minimum(begin + SHINGLE, first[doc + 1])
    keys = span_hashes(sums, begin, end)
    idf = np.concatenate([[0], np.cumsum(weights[codes % np.uint64(len(weights))], dtype=np.float64)])
    weight = (idf[end] - idf[begin]) / (end - begin)
    order = np.lexsort((keys, doc))
    keys, doc, weight = keys[order], doc[order], weight[order]
    new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1])])) if len(keys) else np.empty(0, np.int64)
    total = np.add.reduceat(weight, new) if len(new) else weight
    return keys[new], total.astype(np.float32), np.searchsorted(doc[new], np.arange(len(size) + 1)), span_hashes(sums, first[:-1], first[1:])


def band_keys(keys: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash for each text with shingles and band, equal for two texts if all the band's samples are."""
    filled = np.flatnonzero(np.diff(first))
    begin, size = first[filled], np.diff(first)[filled]
    log_weight = np.log(weights)
    out = np.zeros((len(filled), BANDS), np.uint64)
    for sample in range(BANDS * ROWS):
        h = mix(keys + np.uint64((sample + 1) * 0x9E3779B97F4A7C15 % 2**64))
        r, beta = _R[h & np.uint64(0xFFFF)], _BETA[h >> np.uint64(16) & np.uint64(0xFFFF)]
        step = np.floor(log_weight / r + beta)
        value = _LOG_C[h >> np.uint64(32) & np.uint64(0xFFFF)] - r * (step - beta + 1)
        least = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, begin), size)) if len(begin) else begin
        least = least[np.searchsorted(least, begin)]
        drawn = mix(h[least] + step[least].astype(np.int64).astype(np.uint64))
        band = sample // ROWS
        out[:, band] = mix(out[:, band] * np.uint64(3) + drawn + np.uint64(band))
    return out


def _signatures(weights: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, SLICE_BYTES):
        keys, weight, first, whole = weighted_shingles(batch["text"], weights.value)
        bands = iter(band_keys(keys, weight, first).astype(np.int64).tolist())
        filled = np.diff(first) > 0
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].cast(pa.int64()), pa.array(whole.astype(np.int64)), pa.array([next(bands) if x else [] for x in filled], pa.list_(pa.int64()))],
            ["doc_id", "whole", "bands"],
        )


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sorted bags of shingles."""
    at = np.minimum(np.searchsorted(a[0], b[0]), len(a[0]) - 1)
    shared = a[0][at] == b[0]
    both = float(np.minimum(a[1][at[shared]], b[1][shared]).sum())
    return both / (float(a[1].sum()) + float(b[1].sum()) - both)


def _verified(weights: Broadcast, least: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, SLICE_BYTES):
        pivots = batch["other_text"].dictionary_encode()
        bags = []
        for column in (batch["text"], pivots.dictionary):
            keys, weight, first, _ = weighted_shingles(column, weights.value)
            bags.append([(keys[a:b], weight[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)])
        keep = [similarity(bag, bags[1][k]) >= least for bag, k in zip(bags[0], pivots.indices.to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch["a"].filter(pa.array(keep, pa.bool_())), batch["b"].filter(pa.array(keep, pa.bool_()))], ["a", "b"])


def _candidates(members: DataFrame, pivots: int, round_: int) -> DataFrame:
    """Pairs of each member of a band's bucket with the bucket's pivots, unless they are linked already.

    ``members`` has ``band``, ``node``, its ``component`` and ``crowd``, the sizes of all its
    buckets together. Pivots are drawn from the most crowded, which have the most neighbours.
    """
    order = lambda k: F.struct(F.round(F.log2(F.col("crowd") + 1)) if k else F.col("crowd"), F.xxhash64("node", F.lit(round_ * pivots + k)))
    chosen = members.groupBy("band").agg(
        F.array_distinct(F.array(*(F.max_by(F.struct("node", "component"), order(k)) for k in range(pivots)))).alias("pivots"),
        F.min("component").alias("low"), F.max("component").alias("high"),
    )
    pairs = members.join(chosen.where("low <> high").select("band", "pivots"), "band").select("node", "component", F.explode("pivots").alias("p"))
    pairs = pairs.where("component <> p.component")
    return pairs.select(F.greatest("node", "p.node").alias("a"), F.least("node", "p.node").alias("b")).distinct()


def _shingle_rows(weights: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, SLICE_BYTES):
        keys, weight, first, _ = weighted_shingles(batch["text"], weights.value)
        number = np.diff(first)
        total = np.add.reduceat(weight.astype(np.float64), first[:-1][number > 0]) if len(keys) else np.empty(0)
        column = lambda name: pa.array(np.repeat(batch[name].to_numpy(), number))
        yield pa.RecordBatch.from_arrays(
            [column("node"), column("component"), pa.array(keys.astype(np.int64)), pa.array(weight.astype(np.float64)), pa.array(np.repeat(total, number[number > 0]))],
            ["node", "component", "shingle", "weight", "total"],
        )


def _apart(members: DataFrame, texts: DataFrame) -> DataFrame:
    """``node``, ``component`` and ``text`` of the members of buckets that hold several components.

    In a bucket of two, the pivots have compared all there is.
    """
    split = members.groupBy("band").agg(F.count("node").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    nodes = members.join(split.where("n > 2 and low <> high"), "band", "left_semi").select("node", "component").distinct()
    return nodes.join(texts.select(F.col("doc_id").alias("node"), "text"), "node")


def _rarest(shingles: DataFrame, least: float) -> DataFrame:
    """The shingles of each node among which the rarest one shared with a text as alike as ``least`` must be.

    ``rest`` is the weight of a shingle and all more common ones of the node: what a text can have in
    common with it if this is the first shingle they share.
    """
    often = shingles.groupBy("shingle").agg(F.count("node").alias("n"))
    upto = F.sum("weight").over(Window.partitionBy("node").orderBy("n", "shingle").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = shingles.join(often, "shingle").withColumn("rest", F.col("total") - upto + F.col("weight"))
    return ranked.where((F.col("rest") >= (least - 1e-4) * F.col("total")) & (F.col("n") > 1)).select("shingle", "node", "component", "total", "rest")


def _sharing(rarest: DataFrame, least: float) -> DataFrame:
    """Pairs of nodes in different components that share a shingle of :func:`_rarest` and can be as alike as ``least``.

    All nodes but those of a shingle's largest component look for partners, so a large group of copies isn't paired with itself.
    """
    sizes = rarest.groupBy("shingle", "component").agg(F.count("node").alias("n"))
    largest = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("component").alias("components"))
    seekers = rarest.join(largest.where("components > 1"), "shingle").where("component <> largest").select("shingle", F.struct("node", "component", "total", "rest").alias("s"))
    both = rarest.join(seekers, "shingle").where("component <> s.component")
    possible = F.least("rest", "s.rest") >= (least / (1 + least) - 1e-4) * (F.col("total") + F.col("s.total"))
    return both.where(possible).select(F.greatest("node", "s.node").alias("a"), F.least("node", "s.node").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, least: float = 0.8, pivots: int = 6, rounds: int = 1) -> DataFrame:
    """``doc_id`` and ``class_id``, the least id among the documents linked to it, for every row of ``docs``.

    Two texts are linked if the weighted Jaccard similarity of their five-word shingles is ``least``
    or more, directly or through others. Texts with the same words are one class. A text that is
    null or has no words is a class of its own, as are all documents without a link. Repeated rows are
    returned as often as they occur. Columns but ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    weights = spark.sparkContext.broadcast(word_weights(docs))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    signed = stored(docs.mapInArrow(lambda b: _signatures(weights, b), "doc_id bigint, whole bigint, bands array<bigint>"), "signatures")
    worded = signed.where("size(bands) > 0")
    texts = worded.groupBy("whole").agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"))
    filed = texts.select("node", F.explode("bands").alias("band"))
    crowds = filed.groupBy("band").agg(F.count("node").alias("crowd")).where("crowd > 1")
    filed = stored(filed.join(crowds, "band"), "members")
    crowd = filed.groupBy("node").agg(F.sum("crowd").alias("crowd"))
    involved = stored(docs.join(crowd.select(F.col("node").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"]), "texts")
    members = filed.drop("crowd").join(crowd, "node").withColumn("component", F.col("node"))
    links = None
    for k in range(rounds + 1):
        if k < rounds:
            pairs = _candidates(members, pivots, k)
        else:
            shingles = _apart(members, involved).mapInArrow(lambda b: _shingle_rows(weights, b), "node bigint, component bigint, shingle bigint, weight double, total double")
            pairs = stored(_sharing(stored(_rarest(stored(shingles, "shingles"), least), "rarest"), least), "pairs")
        pairs = pairs.join(involved.select(F.col("doc_id").alias("a"), "text"), "a").join(involved.select(F.col("doc_id").alias("b"), F.col("text").alias("other_text")), "b")
        found = stored(pairs.select("a", "b", "text", "other_text").mapInArrow(lambda b: _verified(weights, least, b), "a bigint, b bigint"), f"links-{k}")
        links = found if links is None else links.unionAll(found)
        linked = connected_components(links)
        members = members.drop("component").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = texts.select("whole", "node").join(linked, "node", "left").select("whole", F.coalesce("component", "node").alias("class_id"))
    return (
        worded.select("doc_id", "whole").join(classes, "whole").select("doc_id", "class_id")
        .unionAll(signed.where("size(bands) = 0").select("doc_id", F.col("doc_id").alias("class_id")))
    )


def document_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicate_classes(read_table(spark, source_dir, "documents"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only one row of each class of near duplicates: that of the least id, rows without an id last.

    Rows are told apart by their place, so of repeated rows one stays too. All columns are kept.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "one-of-each")
    # Stored, so that rows keep their numbers whenever a task is repeated.
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    classes = near_duplicate_classes(rows.select(F.col("row").alias("doc_id"), "doc.text")).withColumnRenamed("doc_id", "row")
    first = F.min(F.struct(F.col("doc.doc_id").isNull(), "doc.doc_id", "row")).getField("row")
    kept = rows.select("row", F.struct("doc.doc_id").alias("doc")).join(classes, "row").groupBy("class_id").agg(first.alias("row"))
    return rows.join(kept.select("row"), "row", "left_semi").select("doc.*")
