"""Session settings and the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "audience", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster pass no master and let the launcher decide; set
    ``spark.checkpoint.dir`` to a folder every executor can reach.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, read from ``spark.checkpoint.dir``.

    Without that setting, the folder already given to the Spark context is used.
    When neither exists and Spark runs in local mode (a single machine, as in
    tests), a fresh temporary folder is made and given to the context. On a cluster
    a missing setting is an error, because a machine-local folder is not visible
    to other executors.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="audience-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def job_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for one run's output."""
    base = checkpoint_folder(spark)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex}")
