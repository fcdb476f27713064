"""Session helpers: settings the jobs rely on and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: UTC wall clock, adaptive execution
# (runtime re-planning, coalescing of small shuffle partitions, splitting of
# skewed join partitions) and partitions sized to fit executor memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}

# State store for the streams: keeps dedupe and aggregation state on local
# disk instead of the JVM heap. Set it before a stream first starts; a
# checkpoint keeps the provider it was created with.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Counting the stored rows would look up every key once more.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each batch saves its changes instead of the whole store.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession, streaming: bool = False) -> None:
    """Set the runtime settings the jobs are designed for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    if streaming:
        for key, value in STREAMING_CONF.items():
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, job workspaces and stream progress live below it, so that
    every executor sees them and they survive the loss of any one machine.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found and spark.sparkContext.master.startswith("local"):
        # Local mode runs every task on this machine, so a local folder is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="innflow-local-"))
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by the cluster"
        )
    return found.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared folder."""
    return f"{shared_dir(spark)}/innflow-{purpose}-{uuid.uuid4().hex[:12]}"
