"""Spark session settings and shared working folders for jobs.

Jobs that write intermediate or durable state (stream checkpoints, rule
tables, outputs of a run) put it under the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``, read from the running session.  It must be
set on a cluster; a machine-local folder would not survive a lost executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, app_name: str = "chatsieve", conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with the settings the jobs are written for, plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


class NoSharedFolder(RuntimeError):
    """``spark.checkpoint.dir`` is not set for the session."""


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    In local mode, where the only machine is this one, a session without the
    setting gets a fresh folder of its own; on a cluster the setting is
    required, since a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        if not sc.master.startswith("local"):
            raise NoSharedFolder("set spark.checkpoint.dir to a folder shared by the whole cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/chatsieve/{name}/run-{uuid.uuid4().hex}"
