"""Classification metrics from a table of true labels and predictions.

Classes are the sorted union of the label and prediction values that occur. A ratio whose
denominator is zero counts as 0, as in the usual classification report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row, ``accuracy``: share of rows whose prediction equals the label; null if empty."""
    return df.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def confusion_matrix(df: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """``actual, predicted, n`` for every pair of classes, zero for empty cells.

    The class list is one aggregated row (an array of the distinct classes); the grid is made by
    exploding it twice, so only the counts are joined.
    """
    counts = df.groupBy(F.col(label).alias("actual"), F.col(prediction).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    classes = df.agg(F.array_sort(F.array_union(
        F.collect_set(F.col(label)), F.collect_set(F.col(prediction)))).alias("__classes"))
    grid = (classes.select(F.explode("__classes").alias("actual"), "__classes")
            .select("actual", F.explode("__classes").alias("predicted")))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def per_class_scores(matrix: DataFrame) -> DataFrame:
    """``class, precision, recall, f1, support`` from a confusion matrix in long form."""
    as_actual = matrix.select(
        F.col("actual").alias("class"),
        F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0).alias("tp"),
        F.col("n").alias("support"), F.lit(0).cast("long").alias("predicted_n"))
    as_predicted = matrix.select(
        F.col("predicted").alias("class"), F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("support"), F.col("n").alias("predicted_n"))
    sums = as_actual.unionByName(as_predicted).groupBy("class").agg(
        F.sum("tp").alias("tp"), F.sum("support").cast("long").alias("support"),
        F.sum("predicted_n").alias("predicted_n"))
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted_n")),
                           F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    scored = sums.select("class", precision.alias("precision"), recall.alias("recall"),
                         "support")
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return scored.withColumn("f1", f1).select("class", "precision", "recall", "f1", "support")


def classification_report(df: DataFrame, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """``class_name, precision, recall, f1, support`` per class, then macro and weighted means.

    Both mean rows have ``support`` equal to all rows.
    """
    per_class = per_class_scores(confusion_matrix(df, label, prediction))
    total = F.sum("support")

    def mean_row(name: str, weighted: bool) -> DataFrame:
        def m(c):
            if weighted:
                return F.try_divide(F.sum(F.col(c) * F.col("support")), total)
            return F.avg(c)
        return per_class.agg(
            F.lit(name).alias("class_name"), m("precision").alias("precision"),
            m("recall").alias("recall"), m("f1").alias("f1"),
            total.cast("long").alias("support"))

    classes = per_class.select(F.col("class").cast("string").alias("class_name"),
                               "precision", "recall", "f1", "support")
    return classes.unionByName(mean_row("macro avg", False)).unionByName(
        mean_row("weighted avg", True))
