"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC time, ANSI mode on, adaptive execution with
# skew-join splitting, stream state on disk rather than in executor memory, and
# no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "tidewater",
    driver_memory: str = "12g",
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Python workers of a local session find this package through PYTHONPATH;
    on a cluster, ship it with ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join([root, *paths])
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master.startswith("local"):
        # In local mode the driver JVM runs every task, so it gets the memory.
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep stream checkpoints, intermediate tables and sinks there, because
    it is visible to every executor. On a cluster it must be set by whoever
    starts the session; only a local-mode session gets a folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current and sc.master.startswith("local"):
        # In local mode every task runs on this machine, so a folder here is shared.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
        current = sc.getCheckpointDir()
    if not current:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; start the session with a shared folder for checkpoints"
        )
    return current.rstrip("/")


def fresh_subdir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
