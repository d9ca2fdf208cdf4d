"""An exact, seeded, class-stratified train/test split that scales with the table.

Sizes follow the usual stratified shuffle split: the test set has ``ceil(test_fraction * n)``
rows; training rows are shared between classes as ``floor(n_train * class / n)`` plus one each
for the classes with the largest remainders (ties to the smaller label).

Rows of a class are ordered by a seeded hash, cut into buckets whose sizes are a small table at any
scale. All buckets before the one that reaches the class's training size are training rows and all
after it are test rows; only the rows of that one bucket per class are ranked. The table itself is
read once and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.session import run_folder

TRAIN, TEST = "train", "test"


def split_sizes(class_counts: dict, test_fraction: float = 0.2) -> dict:
    """Training and test rows per class: ``{label: (n_train, n_test)}``.

    Raises ``ValueError`` for fewer than 10 rows, a class with a single row, or a split too small
    to hold every class.
    """
    n = sum(class_counts.values())
    if n < 10:
        raise ValueError(f"need at least 10 rows to split, got {n}")
    if min(class_counts.values()) < 2:
        raise ValueError("the least populated class has only one row")
    n_test = math.ceil(Fraction(str(test_fraction)) * n)
    n_train = n - n_test
    if n_train < len(class_counts) or n_test < len(class_counts):
        raise ValueError("the split is too small for the number of classes")
    labels = sorted(class_counts)
    base = {c: n_train * class_counts[c] // n for c in labels}
    rest = n_train - sum(base.values())
    by_remainder = sorted(labels, key=lambda c: (-(n_train * class_counts[c] % n), c))
    for c in by_remainder[:rest]:
        base[c] += 1
    return {c: (base[c], class_counts[c] - base[c]) for c in labels}


def stratified_split(df: DataFrame, label: str, key: Sequence[str], test_fraction: float = 0.2,
                     seed: int = 42, n_buckets: int = 65_536, split_col: str = "split") -> DataFrame:
    """``df`` with ``split_col`` set to ``'train'`` or ``'test'``, class proportions kept.

    ``key`` names columns that identify a row (rows equal in ``key`` must be identical), so the
    split is the same however the input is partitioned. The rows are first written to the shared
    checkpoint folder, so select only the columns needed. The rows of every class and bucket are
    counted there (at most ``n_buckets`` counts per class). The result is one pass over the written
    rows that labels those of settled buckets where they are, and a second that ranks about one row
    in ``n_buckets``.
    """
    spark = df.sparkSession
    hashed = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    keyed = df.withColumn("__h", hashed).withColumn(
        "__bucket", F.pmod(F.col("__h"), F.lit(n_buckets)))
    path = run_folder(spark, "stratified_split")
    keyed.write.parquet(path)
    keyed = spark.read.schema(keyed.schema).parquet(path)
    bucket_sizes = keyed.groupBy(label, "__bucket").agg(
        F.count(F.lit(1)).alias("__size")).checkpoint()
    counts = {r[label]: r["n"] for r in
              bucket_sizes.groupBy(label).agg(F.sum("__size").alias("n")).collect()}
    quotas = {c: train for c, (train, _) in split_sizes(counts, test_fraction).items()}

    def by_class(values: dict):
        return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col(label)]

    upto = F.sum("__size").over(Window.partitionBy(label).orderBy("__bucket"))
    cuts = (bucket_sizes.withColumn("__upto", upto).where(F.col("__upto") >= by_class(quotas))
            .groupBy(label).agg(F.min(F.struct(
                "__bucket", (F.col("__upto") - F.col("__size")).alias("before"))).alias("cut"))
            .collect())
    cut = by_class({r[label]: r["cut"]["__bucket"] for r in cuts})
    still_to_take = by_class({r[label]: quotas[r[label]] - r["cut"]["before"] for r in cuts})

    settled = keyed.where(F.col("__bucket") != cut).withColumn(
        split_col, F.when(F.col("__bucket") < cut, TRAIN).otherwise(TEST))
    rank = F.row_number().over(Window.partitionBy(label).orderBy("__h"))
    ranked = keyed.where(F.col("__bucket") == cut).withColumn("__rank", rank).withColumn(
        split_col, F.when(F.col("__rank") <= still_to_take, TRAIN).otherwise(TEST)).drop("__rank")
    return settled.unionByName(ranked).drop("__h", "__bucket")


def split_counts(df: DataFrame, label: str, split_col: str = "split") -> DataFrame:
    """``label, n_train, n_test`` of a split table."""
    return df.groupBy(label).agg(
        F.count_if(F.col(split_col) == TRAIN).cast("long").alias("n_train"),
        F.count_if(F.col(split_col) == TEST).cast("long").alias("n_test"))
