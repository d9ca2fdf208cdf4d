"""Area risk: busiest areas, the quantile threshold, high-risk labels and area statistics.

Risk is the plain count of accidents per area. The threshold is the linearly interpolated
``q`` quantile of the ``top_k`` largest counts (pass ``top_k=None`` for all areas); an area is
high-risk when its count is at least the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.operators.frequency import one_row, value_counts


def top_counts(counts: DataFrame, top_k: int | None = 20, value: str = "value") -> DataFrame:
    """The ``top_k`` rows of a ``value, n`` table by count, ties by value; all if ``None``."""
    if top_k is None:
        return counts
    return counts.orderBy(F.col("n").desc(), F.col(value).asc()).limit(top_k)


def threshold_of(counts: DataFrame, q: float = 0.7, top_k: int | None = 20,
                 value: str = "value") -> DataFrame:
    """One row, ``threshold``: the interpolated ``q`` quantile of the top counts; null if none."""
    top = top_counts(counts, top_k, value)
    return top.agg(F.percentile(F.col("n").cast("double"), q).alias("threshold"))


def high_risk_of(counts: DataFrame, q: float = 0.7, top_k: int | None = 20,
                 value: str = "value") -> DataFrame:
    """Rows of the top counts whose ``n`` reaches the threshold, with ``threshold`` added.

    The threshold is a window aggregate over the top rows themselves (at most ``top_k`` rows),
    so no join is needed.
    """
    top = top_counts(counts, top_k, value)
    thr = F.percentile(F.col("n").cast("double"), q).over(Window.partitionBy())
    return top.withColumn("threshold", thr).where(F.col("n") >= F.col("threshold"))


def risk_threshold(df: DataFrame, col: str = "Area_accident_occured", q: float = 0.7,
                   top_k: int | None = 20) -> DataFrame:
    """One row, ``threshold``, from the row counts per non-null value of ``col``."""
    return threshold_of(value_counts(df, col), q, top_k)


def high_risk_groups(df: DataFrame, col: str = "Area_accident_occured", q: float = 0.7,
                     top_k: int | None = 20) -> DataFrame:
    """``value, n`` for each high-risk value of ``col``."""
    return high_risk_of(value_counts(df, col), q, top_k).select("value", "n")


def label_high_risk(df: DataFrame, col: str = "Area_accident_occured", q: float = 0.7,
                    top_k: int | None = 20, label: str = "label") -> DataFrame:
    """``df`` with ``label`` 1 for rows whose ``col`` is a high-risk value, else 0.

    With a ``top_k`` the high-risk list has at most ``top_k`` rows, so it is broadcast and the
    records are never shuffled. Without one the join is left to adaptive execution, which
    broadcasts only when the measured list is small.
    """
    groups = high_risk_groups(df, col, q, top_k).select(
        F.col("value").alias("__hr_value"), F.lit(1).alias("__hr"))
    if top_k is not None:
        groups = F.broadcast(groups)
    joined = df.join(groups, F.col(col) == F.col("__hr_value"), "left")
    return joined.withColumn(label, F.coalesce(F.col("__hr"), F.lit(0)).cast("int")).drop(
        "__hr_value", "__hr")


def risk_summary(df: DataFrame, col: str = "Area_accident_occured", q: float = 0.7,
                 top_k: int | None = 20) -> DataFrame:
    """One row: ``n_areas`` (all distinct values), ``n_high_risk`` and ``threshold``."""
    counts = value_counts(df, col)
    # Counting ``n`` (not rows) keeps this branch's aggregation identical to the others', so
    # the three share one shuffle of the records.
    n_groups = counts.agg(F.count("n").cast("long").alias("n_areas"))
    high = high_risk_of(counts, q, top_k).agg(
        F.count(F.lit(1)).cast("long").alias("n_high_risk"))
    thr = threshold_of(counts, q, top_k)
    return one_row(n_groups, high, thr).select(
        "n_areas", F.coalesce("n_high_risk", F.lit(0)).cast("long").alias("n_high_risk"),
        "threshold")


def group_statistics(df: DataFrame, col: str = "Area_accident_occured") -> DataFrame:
    """One row over all groups: ``n_groups``, ``n_rows`` and ``mean_per_group``."""
    return df.agg(
        F.count_distinct(F.col(col)).cast("long").alias("n_groups"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
    ).withColumn("mean_per_group", F.try_divide(F.col("n_rows").cast("double"), F.col("n_groups")))


def group_size_buckets(df: DataFrame, col: str = "Area_accident_occured",
                       top_k: int | None = 20) -> DataFrame:
    """How many top groups have exactly 1, 2 to 5, and more than 5 rows."""
    top = top_counts(value_counts(df, col), top_k)
    return top.agg(
        F.count_if(F.col("n") == 1).cast("long").alias("n_one"),
        F.count_if(F.col("n").between(2, 5)).cast("long").alias("n_two_to_five"),
        F.count_if(F.col("n") > 5).cast("long").alias("n_over_five"),
    )
