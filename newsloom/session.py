"""Session construction and the shared work folder for job outputs."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "newsloom", extra: dict | None = None) -> SparkSession:
    """Session with AQE on, UTC time zone and the UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and stream state.

    It is ``spark.checkpoint.dir`` when the session names one, otherwise the
    folder already registered as the checkpoint directory. Only a local session
    may name none and uses its warehouse folder: on a cluster that could be a
    different disk on each machine. The checkpoint directory is registered when missing so
    that ``DataFrame.checkpoint`` works.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        if not re.match(r"local($|\[)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_newsloom"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base.rstrip("/") + "/checkpoints")
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under :func:`shared_dir` for one job run."""
    return f"{shared_dir(spark)}/newsloom/{name}-{uuid.uuid4().hex[:12]}"
