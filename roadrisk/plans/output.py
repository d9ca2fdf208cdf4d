"""Writing job results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path`` and return the path.

    By default an existing ``path`` is an error, so a job never replaces files it did not make.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` at ``path`` and return the written table, cutting its lineage."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system Spark reads it from."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_names(spark, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]
