"""Stored tables: period-partitioned Parquet datasets, upserts, bucketed tables, key checks.

A period table keeps one folder per period value (``<path>/current_year=2001``).
A job step reads the previous period, computes the next and overwrites only that
period's folder, so other periods are never touched and a rerun replaces the same
folder with the same rows. Reads of a single period prune every other folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.schemas import parse_schema


class KeyViolation(ValueError):
    """Raised when a sink refuses rows with duplicate or null keys, or values outside a domain."""


def primary_key_violations(
    df: DataFrame, keys: Sequence[str], not_null: Sequence[str] | None = None
) -> DataFrame:
    """Keys that occur more than once or hold a NULL in a ``not_null`` column (default: every
    key column), with their row counts. NULL key values group together."""
    any_null = F.lit(False)
    for k in keys if not_null is None else not_null:
        any_null = any_null | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where((F.col("rows") > 1) | any_null)
    )


def enum_violations(df: DataFrame, column: str, labels: Iterable[str]) -> DataFrame:
    """Rows whose non-NULL ``column`` lies outside ``labels``."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(labels)))


def require_valid(
    df: DataFrame,
    keys: Sequence[str] | None,
    domains: dict[str, Sequence[str]] | None,
    what: str = "table",
    not_null: Sequence[str] | None = None,
) -> None:
    """Key and domain checks in one aggregate that reads only the columns they need.

    Selecting just the key and domain columns lets the optimizer prune every other
    column (and the work that builds it) from the check's plan.
    """
    keys = list(keys or [])
    domains = dict(domains or {})
    cols = list(dict.fromkeys(keys + list(domains)))
    if not cols:
        return
    outside = F.lit(False)
    for column, labels in domains.items():
        outside = outside | (F.col(column).isNotNull() & ~F.col(column).isin(list(labels)))
    body = df.select(*cols).withColumn("_outside", outside)
    if keys:
        any_null = F.lit(False)
        for k in keys if not_null is None else not_null:
            any_null = any_null | F.col(k).isNull()
        grouped = body.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("rows"), F.max("_outside").alias("_outside")
        )
        bad = grouped.where((F.col("rows") > 1) | any_null | F.col("_outside"))
    else:
        bad = body.where("_outside")
    found = bad.limit(1).collect()
    if found:
        raise KeyViolation(f"{what}: duplicate or null key, or value outside its domain: {found[0].asDict()}")


def _render(value) -> str:
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def _parse(value: str, dtype: T.DataType):
    if isinstance(dtype, T.DateType):
        return dt.date.fromisoformat(value)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return int(value)
    return value


class PeriodTable:
    """A Parquet dataset partitioned by one or more period columns."""

    def __init__(
        self, spark: SparkSession, path: str, schema: T.StructType | str, partition_cols: Sequence[str]
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = parse_schema(schema) if isinstance(schema, str) else schema
        self.partition_cols = list(partition_cols)
        self.data_cols = [f.name for f in self.schema.fields if f.name not in self.partition_cols]

    def partition_path(self, values: dict) -> str:
        parts = "/".join(f"{c}={_render(values[c])}" for c in self.partition_cols)
        return f"{self.path}/{parts}"

    def read(self, **values) -> DataFrame:
        """All rows, or the rows of the partition given by ``values``; empty when nothing is stored.

        A fully specified partition is read from its own folder, so the cost of
        listing files does not grow with the number of stored periods.
        """
        reader = self.spark.read.schema(self.schema)
        try:
            if values and set(values) == set(self.partition_cols):
                df = reader.option("basePath", self.path).parquet(self.partition_path(values))
            else:
                df = reader.parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)
        for c, v in values.items():
            df = df.where(F.col(c) == F.lit(v))
        return df.select(*self.schema.fieldNames())

    def stored_partitions(self) -> list[tuple]:
        """Partition values that hold at least one data file, in ascending order."""
        try:
            files = self.spark.read.schema(self.schema).parquet(self.path).inputFiles()
        except AnalysisException:
            return []
        types = {f.name: f.dataType for f in self.schema.fields}
        found = set()
        for f in files:
            rel = f.split(self.path.split("://")[-1], 1)[-1]
            segs = dict(
                unquote(s).split("=", 1) for s in rel.split("/") if "=" in s
            )
            if all(c in segs for c in self.partition_cols):
                found.add(tuple(_parse(segs[c], types[c]) for c in self.partition_cols))
        return sorted(found)

    def write_partition(
        self,
        df: DataFrame,
        keys: Sequence[str] | None = None,
        domains: dict[str, Sequence[str]] | None = None,
        not_null: Sequence[str] | None = None,
        **values,
    ) -> None:
        """Replace one partition with ``df``, all or nothing.

        ``keys`` and ``domains`` are checked first by one aggregate that reads only
        those columns. The rows then go through a dynamic partition overwrite, which
        swaps the partition in only when the job commits: a failed check or job leaves
        the stored partition as it was, and the rows may be computed from the very
        partition they replace. Without rows, the overwrite leaves the old files, so these
        are then replaced by an empty partition.
        """
        body = df.select(*self.data_cols)
        require_valid(body, [k for k in (keys or []) if k not in values], domains, self.path, not_null)
        before = self.read(**values).inputFiles()
        self._commit(body, values)
        if before and self.read(**values).inputFiles() == before:
            empty = self.spark.createDataFrame([], T.StructType([f for f in self.schema.fields if f.name in self.data_cols]))
            empty.write.mode("overwrite").parquet(self.partition_path(values))

    def _commit(self, body: DataFrame, values: dict) -> None:
        types = {f.name: f.dataType for f in self.schema.fields}
        parts = [F.lit(values[c]).cast(types[c]).alias(c) for c in self.partition_cols]
        (
            body.select(*self.data_cols, *parts)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_cols)
            .parquet(self.path)
        )

    def write_all(
        self,
        df: DataFrame,
        keys: Sequence[str] | None = None,
        domains: dict[str, Sequence[str]] | None = None,
    ) -> None:
        """Overwrite the whole table, one folder per partition value; refuse bad keys first."""
        body = df.select(*self.schema.fieldNames())
        require_valid(body, keys, domains, self.path)
        rebalance(body, *self.partition_cols).write.mode("overwrite").partitionBy(*self.partition_cols).parquet(self.path)

    def upsert_partition(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        update_cols: Sequence[str],
        merge: dict[str, Callable[[Column, Column], Column]] | None = None,
        checked: bool = True,
        **values,
    ) -> None:
        """Merge ``updates`` into one partition: new keys are inserted; on a key match only
        ``update_cols`` are replaced, by NULL too. ``merge`` may work out a column's new value from the
        stored and the updating one, e.g. to keep the greater.

        The partition is replaced through a dynamic partition overwrite, which reads
        the old rows while the job runs and swaps the folder only at commit. A chain whose stored rows and
        updates hold each key once by construction may skip the check of the keys with ``checked=False``.
        """
        current = self.read(**values).select(*self.data_cols, F.lit(True).alias("_stored")).alias("cur")
        new = updates.select(*self.data_cols, F.lit(True).alias("_updated")).alias("upd")
        cond = [F.col(f"cur.{k}").eqNullSafe(F.col(f"upd.{k}")) for k in keys]
        joined = current.join(new, cond, "full")
        inserted = F.col("_stored").isNull()
        cols: list[Column] = []
        for c in self.data_cols:
            if c in keys:
                cols.append(F.coalesce(F.col(f"cur.{c}"), F.col(f"upd.{c}")).alias(c))
            elif c in update_cols:
                new_value = F.col(f"upd.{c}")
                if merge and c in merge:
                    new_value = F.when(inserted, new_value).otherwise(merge[c](F.col(f"cur.{c}"), new_value))
                cols.append(F.when(F.col("_updated"), new_value).otherwise(F.col(f"cur.{c}")).alias(c))
            else:
                cols.append(
                    F.when(inserted, F.col(f"upd.{c}")).otherwise(F.col(f"cur.{c}")).alias(c)
                )
        merged = joined.select(*cols)
        if checked:
            self.replace_partition(merged, keys=keys, **values)
        else:
            self._commit(merged, values)

    def replace_partition(self, df: DataFrame, keys: Sequence[str] | None = None, **values) -> None:
        """Replace one partition with rows that may have been computed from it."""
        self.write_partition(df, keys=keys, **values)


# Target size of one bucket file when the number of files per bucket is derived.
BUCKET_FILE_BYTES = 512 * 1024 * 1024


def rebalance(df: DataFrame, *columns: str) -> DataFrame:
    """Ask adaptive execution to even out partitions before a write partitioned by ``columns``:
    large periods are split over several tasks and small ones combined, instead of every
    task writing a small file into every period folder."""
    return df.hint("rebalance", *columns)


def input_bytes(df: DataFrame) -> int:
    """Total size of the files ``df`` reads, from file metadata only."""
    files = df.inputFiles()
    if not files:
        return 0
    sizes = df.sparkSession.read.format("binaryFile").load(files).select("length")
    return int(sizes.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def file_version(df: DataFrame) -> str:
    """A hash of the paths, sizes and times of the files ``df`` reads, which changes whenever they do."""
    files = df.inputFiles()
    if not files:
        return "0"
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return str(df.sparkSession.read.format("binaryFile").load(files).agg(F.sum(one)).first()[0])


def is_built_from(spark: SparkSession, name: str, version: str) -> bool:
    """Whether catalog table ``name`` is there and was marked with ``version`` by :func:`mark_built_from`."""
    if not spark.catalog.tableExists(name):
        return False
    described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    if f"built_from={version}" not in (described.get("Table Properties") or "").strip("[]").split(","):
        return False
    try:
        spark.read.schema(spark.table(name).schema).parquet(described["Location"])
    except AnalysisException:
        return False
    return True


def mark_built_from(spark: SparkSession, name: str, version: str) -> None:
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('built_from' = '{version}')")


def sink_bucketed(
    df: DataFrame,
    name: str,
    key: str,
    buckets: int = 16,
    path: str | None = None,
    files_per_bucket: int | None = None,
) -> None:
    """Overwrite catalog table ``name`` with ``df`` hash-bucketed on ``key``.

    Rows are first hash-partitioned on the key into ``buckets * files_per_bucket``
    partitions. Spark's shuffle hash and bucket hash agree, and ``buckets`` divides
    the partition count, so every task writes one file of one bucket and the write
    runs on as many tasks as the data needs. Without ``files_per_bucket`` it is
    derived from the input size (about ``BUCKET_FILE_BYTES`` per file).
    """
    if files_per_bucket is None:
        files_per_bucket = max(1, -(-input_bytes(df) // (buckets * BUCKET_FILE_BYTES)))
    writer = (
        df.repartition(buckets * files_per_bucket, key)
        .write.bucketBy(buckets, key)
        .sortBy(key)
        .mode("overwrite")
    )
    if path is not None:
        writer = writer.option("path", path)
    writer.format("parquet").saveAsTable(name)


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    partition_by: Sequence[str],
    path: str,
) -> None:
    """Declare an empty Parquet catalog table, nested columns included.

    Dynamic partition overwrite is a table option, so ``insert_period`` replaces
    only the periods it writes.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_by)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({parts}) LOCATION '{path}'"
    )


def insert_period(df: DataFrame, table: str) -> None:
    """Insert one period's rows into a catalog table made by :func:`create_table`.

    Refuses tables without dynamic partition overwrite: a static overwrite would
    delete every other period.
    """
    spark = df.sparkSession
    props = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    storage = (props.get("Storage Properties") or "") + (props.get("Table Properties") or "")
    if "partitionOverwriteMode=dynamic" not in storage.replace(" ", ""):
        raise ValueError(f"{table} lacks partitionOverwriteMode=dynamic; refusing to overwrite")
    order = spark.table(table).columns
    df.select(*order).write.insertInto(table, overwrite=True)
