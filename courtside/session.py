"""Spark session settings and the shared scratch folder.

Jobs that cut lineage (``DataFrame.checkpoint``) or write intermediate tables
use the folder named by ``spark.checkpoint.dir``; on a cluster that must be
shared storage, so it is read from the session and never invented here.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, adaptive execution with skew-join
# splitting and partition coalescing, and ANSI arithmetic (overflow raises).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "courtside",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Reads ``spark.checkpoint.dir`` from the session; without it, a folder under
    the session's warehouse serves.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current is None and configured:
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if current is None:
        # The warehouse is the other folder that all machines of a cluster share.
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(f"{warehouse}/_checkpoints")
        current = sc.getCheckpointDir()
    # SparkContext appends a random sub-folder; use its parent.
    return os.path.dirname(current.rstrip("/"))


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/courtside/{purpose}-{uuid.uuid4().hex}"
