"""Spark session settings and the shared folder that jobs write into.

Jobs cut lineage and keep intermediate tables (staging, snapshots, stream
progress) under the folder that the cluster names in ``spark.checkpoint.dir``.
That folder must be on storage every executor can reach (HDFS, an object
store, a shared mount). Only when the session runs in local mode and no
folder is configured does :func:`shared_dir` create a private temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the library relies on; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tarmac",
                  conf: dict | None = None) -> SparkSession:
    """Return a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by all executors.

    Reads the folder set on the SparkContext, then ``spark.checkpoint.dir``.
    In local mode with neither set, creates a temporary folder and sets it;
    on a cluster a missing setting is an error, because a machine-local
    folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage shared "
                "by all executors")
        configured = tempfile.mkdtemp(prefix="tarmac-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{shared_dir(spark).rstrip('/')}/tarmac/{name}-{uuid.uuid4().hex[:12]}"
