"""Intermediate tables written to the shared working folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from roadrisk.session import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and read it back.

    The written rows survive the loss of executors, are never computed again and keep values that
    depend on how the rows were dealt out, such as row numbers.
    """
    spark: SparkSession = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand Python tasks at most ``rows`` rows at a time in jobs that run within the block.

    For rows of a megabyte or so, of which the usual batch would not fit into memory.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)
