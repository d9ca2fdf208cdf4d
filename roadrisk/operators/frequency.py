"""Frequency counts, top-k lists, shares and count matrices.

Ties follow one rule everywhere: count descending, then value ascending in code-point order.
Null keys are skipped. Ranked results carry a ``rank`` column starting at 1.

Every counting operator takes an optional ``weight`` column: rows then count as many times as
their weight, so the operators also run on an aggregated summary (one row per distinct value
combination with its count) instead of the records, which lets one scan feed many results.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.functions import as_column


def _by_count(value: str = "value") -> list[Column]:
    return [F.col("n").desc(), F.col(value).asc()]


def count_of(weight: str | None = None) -> Column:
    """Rows counted one each, or by their ``weight`` column."""
    if weight is None:
        return F.count(F.lit(1))
    return F.coalesce(F.sum(weight), F.lit(0)).cast("long")


def value_counts(df: DataFrame, col, value: str = "value", weight: str | None = None
                 ) -> DataFrame:
    """``value, n``: rows per non-null value of ``col`` (partial counts are combined map-side)."""
    c = as_column(col)
    return (df.where(c.isNotNull()).groupBy(c.alias(value))
            .agg(count_of(weight).alias("n")))


def rank_counts(counts: DataFrame, value: str = "value") -> DataFrame:
    """Add ``rank`` to an aggregated ``value, n`` table by the tie rule.

    The ranking window spans the whole table, so use it on aggregated counts (one row per
    distinct value), never on record-level rows.
    """
    w = Window.orderBy(*_by_count(value))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def frequencies(df: DataFrame, col, value: str = "value", weight: str | None = None) -> DataFrame:
    """Every non-null value of ``col`` with its count and rank, most frequent first."""
    return rank_counts(value_counts(df, col, value, weight), value).orderBy("rank")


def top_values(df: DataFrame, col, k: int = 10, value: str = "value",
               weight: str | None = None) -> DataFrame:
    """The ``k`` most frequent non-null values of ``col``: ``value, n, rank``.

    The sort-and-limit is planned as a per-partition top-k merged into one final list, so only
    ``k`` rows per partition leave the aggregation.
    """
    top = value_counts(df, col, value, weight).orderBy(*_by_count(value)).limit(k)
    return rank_counts(top, value)


def top_values_per_group(df: DataFrame, group, col, k: int = 3, group_name: str = "group",
                         value: str = "value", weight: str | None = None) -> DataFrame:
    """The ``k`` most frequent values of ``col`` within each group: ``group, value, n, rank``.

    Counts are aggregated per (group, value) first. The ranking window then keeps ``k`` rows per
    group; Spark applies that limit inside each partition before the shuffle by group, so a hot
    group sends at most ``k`` rows per partition, not all of its distinct values.
    """
    g, c = as_column(group), as_column(col)
    counts = (df.where(g.isNotNull() & c.isNotNull())
              .groupBy(g.alias(group_name), c.alias(value))
              .agg(count_of(weight).alias("n")))
    w = Window.partitionBy(group_name).orderBy(*_by_count(value))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def top_values_by_column(df: DataFrame, cols: Sequence[str], k: int = 8,
                         factor: str = "factor", value: str = "value",
                         weight: str | None = None) -> DataFrame:
    """The ``k`` most frequent values of each column in ``cols``: ``factor, value, n, rank``.

    The columns are unpivoted into ``(factor, value)`` pairs so one scan and one aggregation
    serve all of them.
    """
    ids = [weight] if weight else []
    long = df.select(*ids, *[F.col(c).cast("string") for c in cols]).unpivot(
        ids, list(cols), factor, value)
    return top_values_per_group(long, factor, value, k, group_name=factor, value=value,
                                weight=weight)


def one_row(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row frames side by side in one row.

    The frames are stacked with their own columns and collapsed by a global aggregate, which
    avoids joining single rows to each other.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    names = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])


def top_share(df: DataFrame, col, k: int = 5, weight: str | None = None) -> DataFrame:
    """Share of **all** rows that hold one of the ``k`` most frequent values of ``col``.

    One row: ``n_top`` (sum of the top-k counts), ``n_total`` (all rows, nulls included) and
    ``pct = 100 * n_top / n_total``, null when the table is empty.
    """
    top = top_values(df, col, k, weight=weight).agg(F.sum("n").cast("long").alias("n_top"))
    total = df.agg(count_of(weight).alias("n_total"))
    both = one_row(top, total)
    return both.select(
        F.coalesce(F.col("n_top"), F.lit(0)).cast("long").alias("n_top"),
        F.col("n_total").cast("long").alias("n_total"),
        F.try_divide(F.col("n_top") * F.lit(100.0), F.col("n_total")).alias("pct"),
    )


def with_share(counts: DataFrame, n_total: int, n: str = "n") -> DataFrame:
    """Add ``pct = 100 * n / n_total`` (null when ``n_total`` is 0), unrounded."""
    return counts.withColumn(
        "pct", F.try_divide(F.col(n) * F.lit(100.0), F.lit(n_total).cast("long")))


def first_seen(df: DataFrame, col, order_by: Sequence[str], k: int = 5,
               value: str = "value") -> DataFrame:
    """The first ``k`` distinct non-null values of ``col`` in ``order_by`` order.

    Each value's first occurrence is found by a ``min`` over the ordering columns (combined
    map-side); then the ``k`` earliest are numbered from 0 in ``position``.
    """
    c = as_column(col)
    firsts = (df.where(c.isNotNull()).groupBy(c.alias(value))
              .agg(F.min(F.struct(*order_by)).alias("__first")))
    top = firsts.orderBy("__first", value).limit(k)
    w = Window.orderBy("__first", value)
    return top.select((F.row_number().over(w) - 1).cast("int").alias("position"), value)


def crosstab(df: DataFrame, row: str, col: str, row_name: str = "row_value",
             col_name: str = "col_value", weight: str | None = None) -> DataFrame:
    """Counts for every observed ``row`` value by every observed ``col`` value, zero filled.

    Long form: ``row_name, col_name, n``. Each observed pair is counted once; both axes come from
    those counts, so the number of values on either is not limited. Rows with a null in either
    column are skipped.
    """
    pairs = df.where(F.col(row).isNotNull() & F.col(col).isNotNull()).groupBy(
        F.col(row).alias(row_name), F.col(col).alias(col_name))
    counts = pairs.agg((F.count("*") if weight is None else F.sum(weight)).alias("n")).where("n > 0")
    grid = counts.select(row_name).distinct().crossJoin(counts.select(col_name).distinct())
    return grid.join(counts, [row_name, col_name], "left").select(
        row_name, col_name, F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def approx_top_values(df: DataFrame, col, k: int = 10, capacity: int = 10_000,
                      value: str = "value") -> DataFrame:
    """Approximate ``k`` most frequent values from one frequent-items sketch: ``value, n_est``.

    The sketch tracks up to ``capacity`` values at a time, whatever their number. Counts are exact
    while fewer than three quarters of that occur, and off by at most 3.5 / ``capacity`` of all
    rows otherwise.
    """
    c = as_column(col)
    top = df.where(c.isNotNull()).select(c.cast("string").alias(value)).agg(
        F.expr(f"approx_top_k({value}, {int(k)}, {int(capacity)})").alias("top"))
    return (top.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias(value), F.col("t.count").cast("double").alias("n_est"))
            .orderBy(F.col("n_est").desc(), F.col(value).asc()))
