"""Where jobs keep their state when the cluster names no folder."""

from __future__ import annotations

import pytest

from tidemark.session import default_root


def test_a_cluster_needs_a_shared_folder():
    assert default_root("file:/home/me/spark-warehouse/", "local[8]") == "file:/home/me/spark-warehouse/_tidemark_checkpoints"
    assert default_root("file:/home/me/spark-warehouse", "local").startswith("file:")
    assert default_root("hdfs://data/warehouse", "yarn") == "hdfs://data/warehouse/_tidemark_checkpoints"
    for master in ("yarn", "spark://head:7077", "local-cluster[3,2,3000]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            default_root("file:/home/me/spark-warehouse", master)
