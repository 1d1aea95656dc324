"""Session helpers shared by the command line and the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "reviewflow", **settings: str) -> SparkSession:
    """Create (or reuse) a session; ``settings`` are Spark settings with ``_`` for the dots.

    Timestamps are zone-less, so the session runs in UTC. Everything else is
    left to the cluster's own settings.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for name, value in ({"spark_sql_session_timeZone": "UTC"} | settings).items():
        builder = builder.config(name.replace("_", "."), value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their tables and stream checkpoints below it so every executor
    can reach them. The setting must be present; the jobs never invent a
    machine-local folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder for their tables")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/reviewflow/{label}-{uuid.uuid4().hex[:12]}"
