"""Session helpers: where jobs keep the tables and checkpoints they write.

Jobs never change session settings that a cluster owner configured.  They read
``spark.checkpoint.dir`` (a shared folder on a cluster) and keep their own files under it;
only when it is unset, as in a local test session, do they fall back to a folder under the
session's warehouse directory.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one under the warehouse only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = posixpath.join(warehouse, "_quarry_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path for a table or state folder that a job owns, under the shared work root."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return posixpath.join(root, "quarry", *parts)


def job_root(spark: SparkSession, job: str, source: str) -> str:
    """A job's own folder for the tables it keeps, one per input folder it reads."""
    import hashlib

    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return work_path(spark, job, tag)
