"""Shared working folder for checkpoints, intermediate tables and models.

Jobs that cut lineage, persist models or keep streaming state write below the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be on
shared storage (HDFS, S3, ...), never a machine-local temporary folder, so an
executor or driver restart can pick the files up again.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a folder below the session's warehouse, which is
    shared storage on a cluster, is used. The context's checkpoint folder is
    set once, so ``DataFrame.checkpoint`` works, and the returned folder stays
    the same for the whole session: paths built on it are stable.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = posixpath.join(warehouse, "_checkpoints")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), "tabforge", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared folder, for one run's output."""
    return work_path(spark, *parts, uuid.uuid4().hex)
