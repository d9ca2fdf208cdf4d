"""Binary severity targets: keyword rule, median rule, and the whole-column choice between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.functions import SEVERE_KEYWORDS, contains_any, parse_number


def label_by_keywords(df: DataFrame, col: str = "Accident_severity",
                      keywords: Sequence[str] = SEVERE_KEYWORDS, label: str = "label") -> DataFrame:
    """``df`` with ``label`` 1 when the lower-cased text contains any keyword, else 0."""
    return df.withColumn(label, contains_any(col, keywords).cast("int"))


def numeric_median(df: DataFrame, col: str = "Accident_severity") -> DataFrame:
    """One row: ``median`` of the values that parse as numbers (null if none) and ``n_numeric``.

    The numbers are first counted per distinct value with map-side combining, and the exact
    median is taken over those (value, count) pairs, so its memory follows the number of
    distinct scores, not the number of rows.
    """
    values = (df.select(parse_number(col).alias("v")).where(F.col("v").isNotNull())
              .groupBy("v").agg(F.count(F.lit(1)).alias("w")))
    return values.agg(F.percentile("v", 0.5, F.col("w")).alias("median"),
                      F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("n_numeric"))


def median_value(df: DataFrame, col: str = "Accident_severity") -> float | None:
    """The exact median of the values of ``col`` that parse as numbers, or None if none does.

    Runs one small job; the result is a single number.
    """
    return numeric_median(df, col).first()["median"]


def label_by_median(df: DataFrame, col: str = "Accident_severity", label: str = "label",
                    median: float | None = None) -> DataFrame:
    """``df`` with ``label`` 1 when the value is a number at least the column's median, else 0.

    Values that do not parse get 0. The median is computed first unless given.
    """
    if median is None:
        median = median_value(df, col)
    if median is None:
        return df.withColumn(label, F.lit(0))
    rule = F.coalesce(parse_number(col) >= F.lit(float(median)), F.lit(False))
    return df.withColumn(label, rule.cast("int"))


def label_severity(df: DataFrame, col: str = "Accident_severity", mode: str = "auto",
                   keywords: Sequence[str] = SEVERE_KEYWORDS, label: str = "label") -> DataFrame:
    """``df`` with a 0/1 severity ``label`` chosen for the whole column.

    ``mode="auto"`` applies the median rule to every row when at least one value is numeric,
    else the keyword rule; ``"keywords"`` or ``"median"`` force a rule. The choice is one
    small job that finds the median of the numeric values (none means no value is numeric).
    """
    if mode == "keywords":
        return label_by_keywords(df, col, keywords, label)
    if mode == "median":
        return label_by_median(df, col, label)
    if mode != "auto":
        raise ValueError(f"unknown mode {mode!r}")
    median = median_value(df, col)
    if median is None:
        return label_by_keywords(df, col, keywords, label)
    return label_by_median(df, col, label, median)
