"""Profiling: missing values, column types, distinct counts, summaries and a preview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadrisk.functions import is_number, parse_number


def missing_profile(df: DataFrame) -> DataFrame:
    """Null count and percentage (two decimals, ties to even) for each column of ``df``.

    One aggregate over a single scan counts the nulls of every column; the one-row result is
    unpivoted to ``column_name, n_missing, pct_missing``. The percentage is computed in whole
    numbers so that it is rounded once and exact ties such as 3.125 give 3.12. An empty table gives null
    percentages.
    """
    counts = df.agg(F.count(F.lit(1)).alias("__n"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot("__n", df.columns, "column_name", "n_missing")
    order = F.create_map(*[x for i, c in enumerate(df.columns) for x in (F.lit(c), F.lit(i))])
    # Hundredths of a per cent as a whole number, rounded once.
    scaled = F.col("n_missing") * 10_000
    whole, rest = F.expr("n_missing * 10000 div nullif(__n, 0)"), 2 * (scaled % F.expr("nullif(__n, 0)"))
    up = (rest > F.col("__n")) | ((rest == F.col("__n")) & (whole % 2 == 1))
    pct = (whole + up.cast("long")) / 100
    return long.select(
        "column_name", F.col("n_missing").cast("long").alias("n_missing"),
        pct.cast("double").alias("pct_missing"),
    ).withColumn("__pos", order[F.col("column_name")]).orderBy("__pos").drop("__pos")


def column_types(df: DataFrame) -> DataFrame:
    """``position`` (1-based), ``column_name`` and Spark's simple type name for each column."""
    spark = df.sparkSession
    rows = [(i + 1, name, kind) for i, (name, kind) in enumerate(df.dtypes)]
    schema = T.StructType([T.StructField("position", T.IntegerType()),
                           T.StructField("column_name", T.StringType()),
                           T.StructField("data_type", T.StringType())])
    return spark.createDataFrame(rows, schema)


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    """One row, ``n_distinct``: exact number of distinct non-null values of ``col``."""
    return df.agg(F.count_distinct(F.col(col)).cast("long").alias("n_distinct"))


def numeric_or_category_summary(df: DataFrame, col: str, prefix: str = "") -> DataFrame:
    """Summary of a column that may hold numbers as text, decided over the whole column.

    One row: ``kind`` is ``numeric`` when at least one value is a decimal number in full, with
    ``mean`` the average of those values (others ignored); otherwise ``categorical`` with a null
    mean. ``n_categories`` is the exact number of distinct non-null values. ``prefix`` is put
    before each output name.
    """
    agg = df.agg(
        F.count_if(is_number(col)).alias("__n_numeric"),
        F.avg(parse_number(col)).alias("__mean"),
        F.count_distinct(F.col(col)).cast("long").alias("__n_categories"),
    )
    numeric = F.col("__n_numeric") > 0
    return agg.select(
        F.when(numeric, F.lit("numeric")).otherwise(F.lit("categorical")).alias(prefix + "kind"),
        F.when(numeric, F.col("__mean")).alias(prefix + "mean"),
        F.col("__n_categories").alias(prefix + "n_categories"),
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered from 1 in ``position``.

    Planned as a per-partition top-n followed by a merge of at most ``n`` rows per partition.
    """
    first = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return first.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)


def approx_distinct(df: DataFrame, cols: Sequence[str], lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct non-null values per column, ``column_name, approx_distinct``.

    One HyperLogLog sketch per column is built in each partition and the sketches are merged,
    so the cost is one scan and a shuffle of a few kilobytes per partition whatever the number of
    distinct values. The sketch counts small sets exactly; with ``lg_config_k=14`` the relative
    standard error of larger counts is about 0.8%.
    """
    agg = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_config_k))
                   .cast("double").alias(c) for c in cols])
    return agg.unpivot([], list(cols), "column_name", "approx_distinct")
