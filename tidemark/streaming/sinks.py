"""Stream sources and idempotent micro-batch sinks.

Every sink here can take the same micro-batch twice (a restart replays the last
batch whose commit was not recorded) without changing its result:

* :func:`merge_into` replaces rows by key. Fed by an update-mode aggregation,
  whose rows carry running totals rather than increments, a replay rewrites the same
  values.
* :func:`append_new` appends only rows not already stored, so a replayed batch
  finds its rows present and appends nothing.
* :func:`write_batch` overwrites a folder named after the batch id.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.sources.schemas import RAW_SCHEMAS, parse_schema
from tidemark.sources.tables import rebalance

# Files of one micro-batch, so that a backlog is worked off in steps.
BATCH_BYTES = 100 << 30
_ADAPTIVE = "spark.sql.adaptive.enabled"


def read_stream(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Stream table ``name`` stored as ``<source_dir>/<name>.parquet`` with its declared schema.

    ``<name>.parquet`` may be one file or a folder that new files arrive in; either
    way progress lives in the query's checkpoint and each file is read once.
    """
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("maxBytesPerTrigger", BATCH_BYTES)
    files = spark.read.schema(RAW_SCHEMAS[name]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
    return reader.parquet(path)


def _existing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: Sequence[str]):
    return [left[k].eqNullSafe(right[k]) if k in null_safe else left[k] == right[k] for k in keys]


@contextmanager
def _adaptive(spark: SparkSession) -> Iterator[None]:
    """Run writes with adaptive execution, without which :func:`rebalance` does nothing.

    Spark turns it off in the session of a stream with state, to keep the partitions of that state. Then each
    task would add a small file to every partition. The rows of a micro-batch come from steps already planned.
    """
    before = spark.conf.get(_ADAPTIVE)
    spark.conf.set(_ADAPTIVE, "true")
    try:
        yield
    finally:
        spark.conf.set(_ADAPTIVE, before)


def merge_into(
    batch: DataFrame,
    path: str,
    schema: T.StructType | str,
    keys: Sequence[str],
    partition_by: str,
) -> None:
    """Replace the stored rows whose key occurs in ``batch`` and insert the new keys.

    Only the partitions the batch touches are read and rewritten, through a dynamic
    partition overwrite, which may read the partitions it replaces. A batch that is compared
    with stored rows is kept meanwhile, so its stateful work runs once.
    """
    spark = batch.sparkSession
    schema = parse_schema(schema) if isinstance(schema, str) else schema
    rows = batch.select(*schema.fieldNames())
    existing = _existing(spark, path, schema)
    out = rows
    if existing is not None:
        rows = rows.persist()
        existing = existing.join(rows.select(partition_by).distinct(), partition_by, "left_semi")
        out = existing.join(rows, _key_match(existing, rows, keys, ()), "left_anti").unionByName(rows)
    with _adaptive(spark):
        writer = rebalance(out, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition_by).parquet(path)
    rows.unpersist()


def append_new(
    batch: DataFrame,
    path: str,
    schema: T.StructType | str,
    columns: Sequence[str],
    partition_by: str | None = None,
) -> None:
    """Append the rows of ``batch`` not already stored (equal on ``columns``, NULL equal to NULL).

    Only the stored partitions the batch touches are compared. Appending leaves the
    compared files in place, so the rows can be written straight from the comparison.
    """
    spark = batch.sparkSession
    schema = parse_schema(schema) if isinstance(schema, str) else schema
    rows = batch.select(*schema.fieldNames()).dropDuplicates(list(columns))
    existing = _existing(spark, path, schema)
    if existing is not None:
        if partition_by:
            existing = existing.join(rows.select(partition_by).distinct(), partition_by, "left_semi")
        rows = rows.join(existing, _key_match(rows, existing, columns, columns), "left_anti")
    if partition_by:
        rows = rebalance(rows, partition_by)
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def write_batch(batch: DataFrame, folder: str, batch_id: int) -> None:
    """Overwrite ``<folder>/batch=<id>`` with the batch's rows."""
    batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; a rerun resumes from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
