"""Session settings the jobs rely on, and where they keep their working files."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC for day/hour bucketing and stamp rendering, and
# JSON objects with repeated keys accepted (the last value wins, as in Python's json).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# Keeps streaming state on local disk with changelog checkpoints, rather than
# all of it in executor memory; dedup state over days of positions needs that.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def prefer_disk_state(spark: SparkSession) -> None:
    """Use the RocksDB state store for new stateful streams unless one was chosen.

    Only a session still on the default provider is changed; a stream that
    restarts from a checkpoint keeps the provider recorded there.
    """
    if spark.sparkContext.getConf().contains(STATE_PROVIDER):
        return
    if spark.conf.get(STATE_PROVIDER, DEFAULT_PROVIDER) == DEFAULT_PROVIDER:
        spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def workspace(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    This is the folder named by the context's checkpoint directory or by
    ``spark.checkpoint.dir``.  Only a local-mode session with neither set (a
    test or a laptop run) gets a fresh local folder.  A cluster without one is
    refused, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        try:
            path = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            path = None
        if path:
            sc.setCheckpointDir(path)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor shares (for example on HDFS "
                               "or object storage); checkpoints and job outputs are written below it")
        path = tempfile.mkdtemp(prefix="lodestream-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the workspace for one run of one job."""
    base = workspace(spark)
    folder = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in folder or folder.startswith("file:"):
        os.makedirs(folder.replace("file:", "", 1), exist_ok=True)
    return folder
