"""Idempotent micro-batch sinks.

``foreachBatch`` may run a batch again after a failure; writing each batch to a folder named by
its batch id (overwriting that folder only) makes a replay land on the same files, so a restart
neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadrisk.plans.output import child_names, exists


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id:010d}")


def write_batch_table(df: DataFrame, path: str) -> None:
    """Write a result of this job at ``path``, replacing an unfinished earlier attempt at it.

    The path is one the job itself names (a batch folder); replacing it is what makes a replayed
    batch land on the same files.
    """
    df.write.mode("overwrite").parquet(path)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder under ``root``, replacing a replay."""
    write_batch_table(df, batch_path(root, batch_id))


def _batch_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the batch folders under ``root``, oldest first."""
    return sorted(n for n in child_names(spark, root) if n.startswith("batch_id="))


def newest_batch(spark: SparkSession, root: str) -> str | None:
    """The newest fully written folder under ``root``, looking at no more folders than needed."""
    for name in reversed(_batch_names(spark, root)):
        if exists(spark, os.path.join(root, name, "_SUCCESS")):
            return os.path.join(root, name)
    return None


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """Folders of the fully written batches of a stream, oldest first.

    A stream starts a batch only when the one before is complete, so only the newest folder can be
    unfinished, and only that one is checked.
    """
    names = _batch_names(spark, root)
    if names and not exists(spark, os.path.join(root, names[-1], "_SUCCESS")):
        names.pop()
    return [os.path.join(root, n) for n in names]


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All fully written batches under ``root`` as one table (empty if none)."""
    paths = committed_batches(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def read_latest_batch(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest fully written batch under ``root`` (for sinks that write whole results)."""
    path = newest_batch(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
