"""Session settings and the shared work folder.

Jobs that write intermediate tables, streaming checkpoints or sinks put them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder is
shared by all executors, so a lost executor never takes job state with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Streaming state holds every record seen, or window plus lateness of both
# inputs; RocksDB keeps it off the JVM heap and checkpoints only the changes.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings every job relies on: UTC calendar days, adaptive execution with
# skew splitting, dynamic partition overwrite, a disk-backed state store for
# streaming joins, and no web UI.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    **STATE_STORE,
}


def build_session(master: str = "local[*]", app: str = "keytime", shuffle_partitions: int = 8,
                  local_memory: str = "16g") -> SparkSession:
    """Create or fetch a session with the settings the jobs expect.

    In local mode every task runs in the driver's JVM, so the driver gets
    ``local_memory`` of heap; on a cluster, memory comes from the submit
    settings.
    """
    builder = SparkSession.builder.master(master).appName(app)
    if master.startswith("local"):
        builder = builder.config("spark.driver.memory", local_memory)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only where none is set.

    On a cluster the folder must come from ``spark.checkpoint.dir``; a folder
    local to one machine would be lost with it. Only a local-mode session
    without a setting gets a fresh temporary folder.
    """
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="keytime-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/keytime-runs/{job}/{uuid.uuid4().hex}"
