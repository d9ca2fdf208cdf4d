"""Time patterns: counts by hour of day and weekday, their matrix and their peaks.

Each operator takes the clock-time column (parsed with ``hour_of_day``) or, through
``hour_col``, an hour computed already; ``weight`` makes rows count by a count column, so the
operators also run on an aggregated (hour, day) summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions import DAYS, hour_of_day
from roadrisk.functions.text import as_column
from roadrisk.operators.frequency import count_of


def _hour(time_col: str, hour_col: str | None):
    return F.col(hour_col) if hour_col else hour_of_day(time_col)


def hourly_counts(df: DataFrame, time_col: str = "Time", weight: str | None = None,
                  hour_col: str | None = None) -> DataFrame:
    """``hour, n``: rows per hour of day; bad times count at hour 0; empty hours have no row."""
    return (df.groupBy(_hour(time_col, hour_col).alias("hour"))
            .agg(count_of(weight).alias("n")))


def hourly_counts_by_group(df: DataFrame, group: str, time_col: str = "Time",
                           group_name: str = "group") -> DataFrame:
    """``group, hour, n`` for every (non-null group, hour) pair that occurs."""
    return (df.where(F.col(group).isNotNull())
            .groupBy(F.col(group).alias(group_name), hour_of_day(time_col).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n")))


def _day_counts_row(df: DataFrame, day_col: str, weight: str | None) -> DataFrame:
    """Counts of the exact day names as one pivoted row with seven cells."""
    days = list(DAYS)
    grouped = df.where(as_column(day_col).isin(days)).groupBy().pivot(day_col, days)
    return grouped.count() if weight is None else grouped.agg(F.sum(weight))


def weekday_counts(df: DataFrame, day_col: str = "Day_of_week",
                   weight: str | None = None) -> DataFrame:
    """Exactly seven rows, Monday to Sunday: ``day_number, day, n``.

    Only exact, case-sensitive day names count; a day with no rows has a null ``n``. The counts
    are pivoted over the seven fixed names, so no calendar table or join is needed.
    """
    wide = _day_counts_row(df, day_col, weight)
    long = wide.unpivot([], list(DAYS), "day", "n")
    return long.select(
        F.array_position(F.array(*[F.lit(d) for d in DAYS]), F.col("day")).alias("day_number"),
        "day", F.col("n").cast("long").alias("n"))


def hour_weekday_matrix(df: DataFrame, time_col: str = "Time", day_col: str = "Day_of_week",
                        weight: str | None = None, hour_col: str | None = None) -> DataFrame:
    """Counts by hour of day and weekday with zero fill, in long form: ``hour, day, n``.

    Rows are every hour that occurs, whatever its day label, so an hour seen only with unknown
    labels has all-zero cells. Days are the exact names that occur. The pivot has at most 24
    rows of seven cells, so the window that finds the occurring days is tiny.
    """
    grouped = df.groupBy(_hour(time_col, hour_col).alias("hour")).pivot(day_col, list(DAYS))
    wide = grouped.count() if weight is None else grouped.agg(F.sum(weight))
    long = wide.unpivot(["hour"], list(DAYS), "day", "n")
    seen = F.max("n").over(Window.partitionBy("day"))
    return (long.withColumn("__seen", seen).where(F.col("__seen").isNotNull())
            .select("hour", "day", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def peak_hour(df: DataFrame, time_col: str = "Time", weight: str | None = None,
              hour_col: str | None = None) -> DataFrame:
    """The busiest hour and its count, ``hour, n``; the earliest hour wins a tie."""
    counts = hourly_counts(df, time_col, weight, hour_col)
    return counts.orderBy(F.col("n").desc(), "hour").limit(1)


def peak_weekday(df: DataFrame, day_col: str = "Day_of_week",
                 weight: str | None = None) -> DataFrame:
    """The busiest exact weekday name and its count, ``day, n``; Monday first on a tie."""
    counts = weekday_counts(df, day_col, weight).where(F.col("n").isNotNull())
    return counts.orderBy(F.col("n").desc(), "day_number").limit(1).select("day", "n")
