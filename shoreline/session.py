"""Spark session defaults and shared-storage locations."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every job relies on: UTC rendering of instants, adaptive execution
# (runtime broadcast of small aggregates, skew-join splitting, partition
# coalescing), and instants written as INT64 microseconds (INT96 has no
# statistics, so filters on stored instants could not skip row groups).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

WAREHOUSE_CONF = "spark.shoreline.warehouse"


def build_session(app_name: str = "shoreline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Shared folder for written tables.

    ``spark.shoreline.warehouse`` wins; otherwise the catalog's
    ``spark.sql.warehouse.dir``, which on a cluster names shared storage.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the warehouse root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{warehouse_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Falls back to a folder under the warehouse root when the setting is unset
    (local sessions and tests), and records it on the SparkContext so that
    ``DataFrame.checkpoint()`` uses the same place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"{warehouse_root(spark)}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def to_local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local folders can be used with ``os``."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
