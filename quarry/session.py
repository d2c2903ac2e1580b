"""Session set-up and shared scratch locations.

Jobs that write (tables, files, checkpoints) need a folder that every executor can reach. On a cluster
that is the folder named by ``spark.checkpoint.dir``; jobs read it from the session and never fall back
to a machine-local folder there. Only a local-mode session without that setting (a laptop run or a
test) gets a fresh folder under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "quarry", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at run time, and splits
    skewed join partitions; the session time zone is UTC so that any timestamp rendering is stable.
    On a cluster set ``shuffle_partitions`` generously (adaptive execution coalesces them down to
    about 64 MB each); for stateful streams it also fixes the number of state partitions for the
    life of the checkpoint.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.orc.impl": "native",
        # Streaming state (redelivery deduplication, running counts) lives in RocksDB on local disk
        # rather than the JVM heap, with changelog checkpoints so each batch uploads only its changes.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the context's checkpoint directory, else ``spark.checkpoint.dir`` from the configuration. If
    neither is set and the session runs in local mode, a fresh folder is made and registered; on a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getConf().get(CHECKPOINT_DIR_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder every executor can reach before running jobs that write")
        configured = tempfile.mkdtemp(prefix="quarry-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, not yet existing path under the shared folder, unique to this call."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A table or view name not used before, so that repeated appends start from an empty table."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """The file-system path of a ``file:`` URI, for checks that list files of a local run."""
    return path[len("file:"):] if path.startswith("file:") else path


def table_path(root: str, name: str) -> str:
    """The Parquet file or folder of table ``name`` under ``root``."""
    return os.path.join(root, f"{name}.parquet")
