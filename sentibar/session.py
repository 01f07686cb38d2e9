"""Session construction and the shared output folder.

Jobs that write tables put them below the folder the cluster names in
``spark.checkpoint.dir`` (a shared, fault-tolerant file system on a real
cluster), or, when none is named, below the session's SQL warehouse folder
(``spark.sql.warehouse.dir``), where Spark keeps managed tables.  The library
never invents a folder of its own.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (current articles, bars, signals) is never expired, so
    # keep it in RocksDB on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def make_session(app_name: str = "sentibar", master: str | None = None,
                 shuffle_partitions: int | None = None,
                 conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the library relies on.

    Timestamps are interpreted in UTC, AQE re-plans joins and coalesces
    small shuffle partitions at run time, and the web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the session names for checkpoints, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def storage_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs: ``<checkpoint dir>/sentibar``,
    else ``<warehouse dir>/sentibar``."""
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError("neither spark.checkpoint.dir nor spark.sql.warehouse.dir is set")
    return root.rstrip("/") + "/sentibar"


def run_folder(spark: SparkSession, job: str, source: str, run_id: str | None = None) -> str:
    """Folder for one run of ``job`` over the tables in ``source``.

    A run writes only inside its own folder.  Passing the same ``run_id``
    again (for example after a stop) resumes the same run; ``None`` starts a
    fresh one.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    return f"{storage_root(spark)}/{job}/{tag}/{run_id}"
