"""Session settings and the shared working folder.

Jobs that write tables (ingest, merge, streaming sinks) place them under the
folder named by ``spark.checkpoint.dir``: on a cluster that is shared,
reliable storage, which lets a job be rerun or restarted after executor loss.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster this must be configured (shared storage).  A local session
    without one gets a fresh private folder, set as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
        root = tempfile.mkdtemp(prefix="quadrat-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint folder, for tables written by this package."""
    return os.path.join(checkpoint_root(spark), "quadrat", *parts)


def run_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run of the job ``name``, so that no run overwrites another's tables."""
    return shared_path(spark, name, uuid.uuid4().hex)


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings this package is tuned for: AQE with skew handling, UTC, Arrow, RocksDB streaming state.

    The streaming ingest keeps the id of every specimen, so its state grows
    with the table; RocksDB keeps it on local disk with changelog checkpoints
    instead of in executor memory.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
