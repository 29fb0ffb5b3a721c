"""Session settings and scratch locations shared by all jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. UTC keeps timestamp display stable (parsing and
# dates do not depend on it); adaptive execution re-plans joins and partition
# counts from real shuffle sizes and splits skewed join partitions. Writes set
# their partition overwrite mode themselves.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Jobs never fall back to a machine-local folder: on a cluster
    that would break as soon as an executor is lost.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs "
            "that write work tables"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run's work tables."""
    return f"{checkpoint_root(spark)}/chainlake-{name}-{uuid.uuid4().hex[:12]}"
