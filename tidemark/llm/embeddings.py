"""Classes of near-duplicate vectors through a pivot-permutation index.

A vector is described by its nearest reference points, the pivots, in order. Vectors that point
almost the same way have most of these in common, so each vector is filed in the inverted lists of its
first few pivots, and only vectors of one list are compared, by exact cosine. A pair may share
several lists; how many of its shared pivots come before a list's own says whether the pair was counted there
already.

Equal vectors are folded into one entry with a count first, so copies in any number cost nothing.
A long list is cut into blocks, and every two blocks are compared in a task of their own as one matrix product.
A task reports for each vector how many links it has and one representative of the vectors
it is linked to, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.session import run_folder
from tidemark.sources.readers import read_table

# Vectors from which pivots are chosen, the least and most pivots, and the lists in which a vector is filed.
SAMPLE, FEWEST, MOST, LISTS = 8192, 256, 4096, 6
BLOCK_ROWS = 2048
_INDEX = "node bigint, label int, size int, copies bigint, vector array<double>, pivots array<int>"


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, without overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def choose_pivots(sample: np.ndarray, number: int, size: int) -> np.ndarray:
    """Reference points of ``size`` numbers: sampled vectors that lie apart, then random directions up to ``number``.

    In few dimensions many pivots would split close vectors, so there are at most 16 for each dimension.
    """
    number = min(number, 16 * size)
    chosen = np.zeros((number, size))
    count = 0
    for vector in unit(sample) if len(sample) else ():
        if count < number and (count == 0 or (chosen[:count] @ vector).max() < 0.5):
            chosen[count] = vector
            count += 1
    chosen[count:] = unit(np.random.default_rng(size).normal(size=(number, size)))[count:]
    return chosen


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, lists: int = LISTS) -> np.ndarray:
    """The numbers of each vector's nearest pivots, the nearest first."""
    near = vectors @ pivots.T
    some = np.argpartition(-near, lists - 1, axis=1)[:, :lists]
    return np.take_along_axis(some, np.argsort(-np.take_along_axis(near, some, 1), axis=1, kind="stable"), 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _spanning(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a matrix of links one node of its component: the least row number in it."""
    rows = np.arange(len(links))
    none = len(links)
    while True:
        columns = np.where(links, rows[:, None], none).min(axis=0)
        lower = np.minimum(rows, np.where(links, columns, none).min(axis=1))
        if (lower == rows).all():
            return rows, columns
        rows = lower


def _compare(left: list[np.ndarray], right: list[np.ndarray], pivot: int, least: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Links between two blocks of one list: nodes, a node of the component of each, and the links first met in this list.

    A block holds nodes, copies, unit vectors and pivots.
    """
    links = left[2] @ right[2].T >= least
    if same:
        np.fill_diagonal(links, False)
    i, j = np.flatnonzero(links.any(axis=1)), np.flatnonzero(links.any(axis=0))
    if not len(i):
        return
    links = links[np.ix_(i, j)]
    before = np.unique(np.concatenate([left[3][i], right[3][j]]))
    before = before[before < pivot]
    holds = [(own[:, :, None] == before).any(axis=1).astype(np.float32) for own in (left[3][i], right[3][j])]
    new = links & (holds[0] @ holds[1].T == 0)
    rows, columns = _spanning(links | np.eye(len(i), dtype=bool) if same else links)
    roots = left[0][i]
    yield roots, roots[rows], new @ right[1][j]
    if not same:
        yield right[0][j], roots[columns], left[1][i] @ new


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.Table]]:
    """Consecutive rows with the same list and pair of blocks."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        keys = np.stack([batch[c].to_numpy() for c in ("label", "size", "pivot", "low", "high")], 1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)], strict=True):
            if b > a:
                key = tuple(keys[a].tolist())
                if held and key != current:
                    yield current, pa.Table.from_batches(held)
                    held = []
                current = key
                held.append(batch.slice(a, b - a))
    if held:
        yield current, pa.Table.from_batches(held)


def _usable(vector: str) -> Column:
    """Whether a vector has a direction: finite components that are not all zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _index(distinct: DataFrame, pivots: int | None) -> DataFrame:
    spark = distinct.sparkSession
    rows = distinct.count()
    number = pivots or int(min(MOST, max(FEWEST, 2 ** np.ceil(np.log2(4 * np.sqrt(rows + 1))))))
    sample = distinct.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").toArrow()["vector"].to_pylist()
    by_size: dict[int, list] = {}
    for vector in sample:
        by_size.setdefault(len(vector), []).append(vector)
    shared = spark.sparkContext.broadcast({size: choose_pivots(np.array(own, np.float64), number, size) for size, own in by_size.items()})

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = dict(shared.value)
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                own = batch.filter(pa.array(sizes == size))
                if size not in known:
                    known[size] = choose_pivots(np.empty((0, size)), number, size)
                vectors = unit(_matrix(own["vector"]))
                near = nearest_pivots(vectors, known[size]).astype(np.int32)
                lists = [pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * x.shape[1], x.ravel()) for x in (vectors, near)]
                yield pa.RecordBatch.from_arrays([own["node"], own["label"], own["size"], own["copies"], *lists], ["node", "label", "size", "copies", "vector", "pivots"])

    return distinct.select("node", "label", "size", "copies", "vector").mapInArrow(describe, _INDEX)


def _links(index: DataFrame, least: float, block_rows: int) -> DataFrame:
    """``node``, a ``root`` linked to it directly or through others, and ``links`` not counted elsewhere."""
    place = ["label", "size", "pivot"]
    lengths = index.select("label", "size", F.explode("pivots").alias("pivot")).groupBy(*place).agg(F.count(F.lit(1)).alias("rows"))
    long = lengths.where(F.col("rows") > block_rows).select(*place, F.ceil(F.col("rows") / block_rows).cast("int").alias("blocks"))
    filed = index.withColumn("pivot", F.explode("pivots")).join(long, place, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    filed = filed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    filed = filed.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("blocks", "other")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, _, pivot, low, high), table in _blocks(batches):
            table = table.combine_chunks()
            columns = [table["node"].to_numpy(), table["copies"].to_numpy(), *(_matrix(table[c].combine_chunks()) for c in ("vector", "pivots"))]
            left = [c[table["own"].to_numpy() == low] for c in columns]
            right = left if low == high else [c[table["own"].to_numpy() == high] for c in columns]
            for nodes, roots, links in _compare(left, right, pivot, least, low == high):
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots), pa.array(links.astype(np.int64))], ["node", "root", "links"])

    key = [*place, "low", "high"]
    return filed.repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, "node bigint, root bigint, links bigint")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, pivots: int | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for every row of ``vectors``.

    Two rows are linked if their ``label`` is equal and not null and the cosine of their ``embedding`` is ``least`` or more,
    in double precision. ``n_links`` counts the rows linked directly; ``component_id`` is the least ``vec_id`` reachable over
    links, itself included. Vectors that are null, empty or zero, or hold a null or non-finite number, link with nothing, as
    do vectors of different length. Repeated rows are rows of their own; other columns are ignored.

    Links are found with high probability, not all with certainty: in 64 dimensions one at a cosine of 0.93 is missed in 1 of
    500 cases with 1,024 pivots and 1 of 140 with 4,096, and closer ones more rarely. Without ``pivots`` their number grows with
    the root of the rows, from 256 to 4,096.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "vectors")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    compared = F.col("label").isNotNull() & _usable("vector")
    distinct = rows.where(compared).groupBy("label", "vector").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
    distinct = stored(distinct.select("*", F.size("vector").alias("size"), F.monotonically_increasing_id().alias("node")), "distinct")
    links = stored(_links(stored(_index(distinct, pivots), "index"), least, block_rows), "links")
    number = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = distinct.join(number, "node", "left").join(connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b"))), "node", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    ids = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    nodes = nodes.join(ids, "component").select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = rows.where(~compared).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return rows.where(compared).join(nodes, ["label", "vector"]).select("vec_id", "n_links", "component_id").unionAll(alone)


def embedding_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near duplicates of every vector, and whether it is the one to keep of its class."""
    found = near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))
    return found.select("*", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
