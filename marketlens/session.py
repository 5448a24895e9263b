"""Session helpers: where the library stores the tables it materialises.

Intermediate tables (the merged and cleaned master, rank bands, stream
checkpoints) are written under the session's ``spark.checkpoint.dir``, which on
a cluster names a shared, fault-tolerant folder.  When the setting is absent
and Spark runs in local mode, a private temporary folder is used instead; on a
cluster an absent setting is an error, because a machine-local folder would not
survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_STATE: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or object storage) before running marketlens jobs"
            )
        configured = tempfile.mkdtemp(prefix="marketlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_dir(spark: SparkSession) -> str:
    """A folder private to this application run, below the checkpoint folder.

    Each application gets its own folder, so tables written by one run never
    collide with another run's tables.
    """
    app = spark.sparkContext.applicationId
    key = f"run:{app}"
    if key not in _STATE:
        base = checkpoint_dir(spark).rstrip("/")
        _STATE[key] = f"{base}/marketlens-{app}-{uuid.uuid4().hex[:8]}"
    return _STATE[key]


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path for a table named ``name`` inside this run's folder."""
    return f"{run_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
