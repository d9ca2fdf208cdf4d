"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and shuffle sizes at run
# time (size-checked broadcasts, skew splits), timestamps are read and shown in UTC, the Spark UI
# stays off, and streaming state lives in RocksDB (off the JVM heap, checkpointed as change logs).
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def scale_conf(input_bytes: int, total_cores: int, partition_bytes: int = 128 << 20
               ) -> dict[str, str]:
    """Shuffle and split sizes for reading about ``input_bytes`` on ``total_cores`` cores.

    Scans are cut into ``partition_bytes`` splits. The shuffle starts with enough partitions for
    the whole input to pass a shuffle at that size (at least two per core), and adaptive
    execution merges the small ones at run time, so aggregated, tiny shuffles stay cheap while a
    full-table shuffle (the forest's input, the version merge) never has partitions that outgrow
    executor memory.
    """
    partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(min(partition_bytes, 64 << 20)),
    }


def build_session(master: str | None = None, app_name: str = "roadrisk",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings in ``DEFAULT_CONF`` plus ``conf``.

    For a large cluster pass ``conf=scale_conf(input_bytes, total_cores)`` as well.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. Only a local-mode session
    with no setting gets a fresh folder of its own, which is then recorded in the session.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadrisk-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared checkpoint folder."""
    path = os.path.join(checkpoint_root(spark), "roadrisk", job, uuid.uuid4().hex)
    return path
