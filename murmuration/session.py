"""Session helpers: the shared working folder and lineage cuts.

Jobs that keep state on disk (stream checkpoints, store folders of a run,
checkpointed intermediate results) live under the cluster's shared checkpoint
folder, read from ``spark.checkpoint.dir``.  A local folder is created only
when a local-mode session names none, as in tests; a cluster session without
the setting is refused.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for; apply them when building the session.
# RocksDB keeps the unbounded state of the event-time views off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating a local one only if none is set."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        # a machine-local folder would not survive the loss of this host
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="murmuration-")
    sc.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    Writing the checkpoint is a second job over the same rows, so ``df`` is
    persisted for the duration and computed once.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
