"""Where jobs keep their state, and sessions with job-specific settings.

Stored tables, checkpoints and scratch output live below the folder the cluster
names in ``spark.checkpoint.dir``: a shared location every executor can reach.
Only when that setting is absent (a laptop or a test) do we pick one, under the
session's warehouse folder, and register it so that ``DataFrame.checkpoint()``
works too.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for this library's tables and checkpoints."""
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = default_root(spark.conf.get("spark.sql.warehouse.dir"), spark.sparkContext.master)
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def default_root(warehouse: str, master: str) -> str:
    """The folder below ``warehouse`` to use where none is set; refused if executors on other machines can't reach it."""
    if warehouse.startswith("file:") and not re.fullmatch(r"local(\[.*\])?", master):
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share: the warehouse {warehouse} is local to one machine")
    return warehouse.rstrip("/") + "/_tidemark_checkpoints"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, below :func:`work_root`."""
    return f"{work_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def derived_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """A session sharing ``spark``'s context and catalog, with extra SQL settings.

    DataFrames are planned when an action runs, with the settings of the session
    that built them, so a job that needs e.g. automatic broadcasting off builds
    its plan in a derived session instead of changing the caller's.
    """
    child = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and not key.startswith("spark.sql.catalogImplementation"):
            try:
                child.conf.set(key, value)
            except Exception:  # static settings are shared already
                pass
    for key, value in settings.items():
        child.conf.set(key, value)
    return child
