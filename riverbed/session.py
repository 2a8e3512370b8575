"""Session helpers: a configured local session and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "riverbed",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the library assumes.

    UTC session clock (timestamps are wall-clock values), adaptive execution with skew
    handling, and no web UI.  ``checkpoint_dir`` is applied only when the cluster has not
    named one already.
    """
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run's tables, logs and stream checkpoints.

    It lives under the cluster's shared checkpoint folder, or under the warehouse folder
    when no checkpoint folder is set, so every executor can reach it.
    """
    base = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/riverbed/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The context's checkpoint folder, taken from the session's ``spark.checkpoint.dir``
    when the context lacks it; only when neither names one, a folder under the
    warehouse."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None) or work_dir(spark, "checkpoints")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()
