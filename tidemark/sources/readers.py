"""Scans: raw Parquet inputs, CSV and catalog tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.sources.schemas import RAW_SCHEMAS, parse_schema


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` with its declared schema.

    The table is ``<source_dir>/<name>.parquet`` or, where that is missing, ``<name>.csv`` with a header.
    """
    path = f"{source_dir.rstrip('/')}/{name}"
    ddl = RAW_SCHEMAS.get(name)
    try:
        return (spark.read.schema(ddl) if ddl is not None else spark.read).parquet(f"{path}.parquet")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND" or ddl is None:
            raise
    return scan_csv(spark, f"{path}.csv", parse_schema(ddl))


# An unquoted empty field is NULL and a quoted one is empty text; this stands for the former while reading.
_NULL = "\u0000"


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Read CSV with a header; types come from ``schema`` or, without one, from inference.

    Fields may be quoted and then hold commas, line breaks and doubled quotes; backslashes and spaces are kept as they
    are. An empty field is NULL, a quoted empty one is empty text. With a ``schema``, a header with other names and a
    value of another type raise an error rather than give NULLs.

    A file whose text may hold line breaks can't be split, so large exports should come in many files. Where none does,
    ``multi_line=False`` reads one file with many tasks.
    """
    reader = spark.read.options(
        header=True, multiLine=multi_line, quote='"', escape='"', nullValue=_NULL, emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    if schema is not None:
        return reader.options(mode="FAILFAST", enforceSchema=False).schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table."""
    return spark.table(name)
