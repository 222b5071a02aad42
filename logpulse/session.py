"""Session set-up and the shared scratch folder used by checkpoints and sinks."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every logpulse job relies on.  All report times are UTC, AQE
# re-plans joins (broadcast only when the measured side is small), splits
# skewed partitions and coalesces small ones towards the advisory size, and
# scans split files into input partitions that fit comfortably in an executor
# core's memory.  Set spark.sql.shuffle.partitions high for the cluster (a few
# per core); AQE coalesces what turns out small.  Streaming state lives in
# RocksDB (off the JVM heap, spilling to local disk) and is checkpointed as
# change logs, so large join and dedup state neither exhausts executor memory
# nor rewrites full snapshots every micro-batch.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "logpulse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the logpulse defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: hours, days and printed offsets are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    return root or None


def work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a fresh folder for one run's checkpoints and sink tables.

    The folder lives under the cluster's shared ``spark.checkpoint.dir`` so that
    every executor and a restarted driver see the same files.  Only a local-mode
    session without that setting (a developer laptop, a unit test) falls back to
    a folder under the system temporary directory, which then also becomes the
    session's checkpoint directory.
    """
    root = _checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; streaming jobs and written "
                "tables need a shared folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="logpulse-")
        spark.sparkContext.setCheckpointDir(root)
    return os.path.join(root.rstrip("/"), f"logpulse-{purpose}-{uuid.uuid4().hex[:12]}")
