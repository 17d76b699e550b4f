"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job expects.  Timestamps are stored without a zone and hold
#: UTC, so the session zone is pinned to UTC; AQE re-plans joins and coalesces
#: partitions at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators depend on."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write extracts, checkpoints and models below it, so that they
    survive the loss of an executor.  A session on one machine that names no
    folder gets a new temporary one; on a cluster that is an error, since
    executors would not see each other's files.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="touchdown-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """The folder below the shared folder for one run of one job.

    A job that can resume finds its state again under the same ``run_id``;
    without one, the folder is new.
    """
    return f"{shared_dir(spark)}/touchdown/{name}/{run_id or uuid.uuid4().hex}"
