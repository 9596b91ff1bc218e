"""Session settings and shared storage locations.

Jobs never pick a machine-local scratch folder: durable state (stream
progress, checkpoints, written intermediate tables) goes under the folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the KPI jobs are designed around.  AQE re-plans joins and coalesces
# partitions at run time and splits skewed join partitions (one customer key
# may hold a large share of all purchase rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}

# Streaming state in RocksDB on the executors' disks instead of in their heap, with
# small buffers; a micro-batch saves the entries that it changed.
GROWING_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
}

# Additions for very large inputs: start shuffles wide and let AQE coalesce
# them to ~256 MB partitions, and keep all streaming state in RocksDB.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    **GROWING_STATE_CONF,
}


def build_session(app_name: str = "starkit", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def added_settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Streaming queries started in this block get ``conf``; settings that the
    session makes itself count."""
    added = [k for k in conf if spark.conf.get(k, None) is None]
    for key in added:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def growing_state(spark: SparkSession):
    """Streaming queries started in this block keep their state on disk.

    For queries with an entry per customer or purchase.  A restarted query keeps
    the kind of store it began with.
    """
    return added_settings(spark, GROWING_STATE_CONF)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Raises when the session names none: a job that must survive lost
    executors cannot fall back to a folder only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def warehouse_root(spark: SparkSession) -> str:
    """Where warehouses live unless the caller names a place: a folder that all
    executors share."""
    return f"{checkpoint_root(spark)}/warehouse"
