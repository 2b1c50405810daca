"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that write tables or streaming restart points place them under the
folder the cluster names in ``spark.checkpoint.dir``; that folder is shared by
all executors, so a lost executor never loses an intermediate table.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "tripline", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, read from ``spark.checkpoint.dir``.

    When the setting is absent, a local session (as in tests) gets a fresh
    local folder, registered as the checkpoint folder.  On a cluster that is an
    error, as its machines don't share local folders.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="tripline-")
        spark.conf.set("spark.checkpoint.dir", root)
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str, root: str | None = None) -> str:
    """A new, unique folder for one run of one job, by default under the shared root."""
    return f"{root or shared_root(spark) + '/tripline'}/{label}-{uuid.uuid4().hex[:12]}"
