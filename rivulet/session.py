"""Spark session settings and the shared work folder.

Every time-based operator in this library assumes the session time zone is
UTC, so windows are epoch-aligned in UTC and timestamps render the same
everywhere.  Adaptive query execution stays on: it coalesces small shuffle
partitions, splits skewed join partitions and turns joins against small
runtime results into broadcast joins only after measuring their size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings the library relies on; they are applied to sessions built here and
# checked (not overridden) on sessions handed in by a caller.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (de-duplication, running aggregates) in RocksDB: large
    # state spills to local disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "rivulet", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Time windows and text renderings in this library are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, sink tables and lineage cuts.

    It is the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder set
    on the context).  Where neither is set, a subfolder of the SQL warehouse
    is used: the warehouse is where the cluster keeps managed tables, so it is
    shared storage, never a machine-local temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = f"{warehouse.rstrip('/')}/_rivulet_work"
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused subfolder of the work root for one job run."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared work root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/lineage")

