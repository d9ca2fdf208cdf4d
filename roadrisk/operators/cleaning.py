"""Cleaning and shape: the complete-row filter every analysis starts from."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def complete_row(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """True when none of ``subset`` (default: every column) is null, or NaN for floats."""
    cols = list(subset) if subset is not None else df.columns
    kinds = dict(df.dtypes)
    conds = []
    for name in cols:
        c = F.col(name)
        conds.append(c.isNotNull())
        if kinds[name] in ("double", "float"):
            conds.append(~F.isnan(c))
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no missing value in any column (or in ``subset``), all columns unchanged.

    Repeated rows stay as often as they occur. The filter is a conjunction of ``isNotNull``, which
    Parquet scans accept as pushed filters, unlike ``dropna``.
    """
    return df.filter(complete_row(df, subset))


def shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and ``n_columns`` of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("long").alias("n_columns"))


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: ``table_name``, ``n_rows``, ``n_columns``.

    Counting reads only Parquet metadata and row-group statistics where it can.
    """
    parts = [shape(df).select(F.lit(name).alias("table_name"), "n_rows", "n_columns")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def clean_shape(raw: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """One row: rows before and after cleaning, and the column count, from one scan."""
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows_raw"),
        F.count_if(complete_row(raw, subset)).alias("n_rows_clean"),
    ).select("n_rows_raw", "n_rows_clean",
             F.lit(len(raw.columns)).cast(T.LongType()).alias("n_columns"))
