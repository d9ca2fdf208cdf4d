"""Random-forest models for area risk and injury severity, with scoring and importances.

A fitted model is a ``PipelineModel``: the feature stages of ``features`` followed by an MLlib
``RandomForestClassifier``. It carries its encoders and feature list, so it can be saved, loaded
and applied to new reports (streaming ones included) without any other state.

Labels and category codes are computed on all rows before the split, as the analyses define
them; only the forest is fitted on the training rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadrisk.operators.features import (
    FEATURES_COLUMN,
    feature_names,
    fit_feature_stages,
    input_columns,
    plain_inputs,
)
from roadrisk.operators.split import TEST, TRAIN, stratified_split

KEY = ("report_id", "received_at")
SAMPLE_PARTS = 250_000


@dataclass
class FittedForest:
    """A fitted model with the rows it was trained and tested on.

    ``kinds`` has these rows with equal ones put together (see ``weighted_rows``); they get equal predictions.
    """

    model: PipelineModel
    split: DataFrame
    kinds: DataFrame
    features: list[str]
    num_trees: int
    label: str = "label"

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == TEST)

    @property
    def forest(self) -> RandomForestClassificationModel:
        return self.model.stages[-1]

    def sizes(self) -> tuple[int, int]:
        """The numbers of training and test rows."""
        counts = self.kinds.groupBy("split").agg(F.sum("weight").cast("long").alias("n")).collect()
        rows = {r["split"]: r["n"] for r in counts}
        return rows[TRAIN], rows[TEST]

    def release(self) -> None:
        self.kinds.unpersist()


def record_key(df: DataFrame, key: Sequence[str] = KEY) -> list[str]:
    """The columns of ``key`` that ``df`` has; records from a plain CSV file have none."""
    return [c for c in key if c in df.columns]


def spread(df: DataFrame, rows_per_partition: int = 50_000) -> DataFrame:
    """The rows of ``df`` dealt evenly to all cores, in more partitions if there are many rows."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(2 * cores, df.count() // rows_per_partition))


def in_shares(weighted: DataFrame, shares: Column) -> DataFrame:
    """``weighted`` with each row dealt out to ``shares`` equal rows that divide its ``weight``."""
    return weighted.withColumn("__shares", shares.cast("int")).withColumn(
        "weight", F.col("weight") / F.col("__shares")).withColumn(
        "__share", F.explode(F.sequence(F.lit(1), "__shares"))).drop("__shares", "__share")


def weighted_rows(rows: DataFrame, shares: int = 1) -> DataFrame:
    """``rows`` with equal rows put together and their number, or the sum of their weights, as ``weight``.

    Up to ``shares`` rows stand for equal ones.
    """
    weight = F.sum("weight") if "weight" in rows.columns else F.count(F.lit(1)).cast("double")
    together = rows.groupBy(*[c for c in rows.columns if c != "weight"]).agg(weight.alias("weight"))
    return together if shares == 1 else in_shares(together, F.least(F.lit(shares), F.ceil("weight")))


def training_rows(prepared: DataFrame, label: str) -> DataFrame:
    """Rows to grow forests on, from a feature vector, a ``label`` and a ``weight`` (see ``weighted_rows``).

    A tree draws its sample by rows. So that a common kind of row is in every sample about as often as
    among all rows, none weighs more than one part in ``SAMPLE_PARTS`` of them all, or than a single row.
    """
    total = prepared.agg(F.sum("weight")).first()[0]
    return spread(in_shares(prepared.select(FEATURES_COLUMN, label, "weight"),
                            F.ceil(F.col("weight") / max(1.0, total / SAMPLE_PARTS))))


def grow_forest(rows: DataFrame, label: str, num_trees: int, seed: int = 42,
                max_depth: int = 10, feature_subset: str = "2", max_bins: int = 32
                ) -> RandomForestClassificationModel:
    """A forest fitted on ``training_rows``.

    Growing makes a pass over the rows per tree level, so equal rows should be put together first: their
    number follows the different features that occur, not the length of the table.
    """
    return RandomForestClassifier(
        featuresCol=FEATURES_COLUMN, labelCol=label, weightCol="weight", numTrees=num_trees, seed=seed,
        maxDepth=max_depth, featureSubsetStrategy=feature_subset, maxBins=max_bins,
        cacheNodeIds=True, maxMemoryInMB=512).fit(rows)


def fit_forest(labelled: DataFrame, categories: Sequence[str], num_trees: int,
               label: str = "label", key: Sequence[str] = KEY, seed: int = 42,
               max_depth: int = 10, feature_subset: str = "2", max_bins: int = 32,
               test_fraction: float = 0.2) -> FittedForest:
    """Split ``labelled`` by class, fit the feature stages on all rows and a forest on training.

    Only the key, the label and the model inputs are read. Inputs that the table lacks are skipped,
    and without any column of ``key`` the inputs themselves identify a row. ``feature_subset="2"``
    tries two features per split, the integer square root of five or seven features. Fewer than 10
    rows, no feature column, or a one-row class is a ``ValueError``.
    """
    columns = input_columns(labelled, categories)
    if not categories or not columns:
        raise ValueError("no feature column to train on")
    key = record_key(labelled, key)
    rows = labelled.select(*dict.fromkeys([*key, label, *columns]))
    split = stratified_split(rows, label, key or [label, *columns], test_fraction, seed)
    kinds = weighted_rows(plain_inputs(split.select(*dict.fromkeys([label, "split", *columns])))).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        stages = fit_feature_stages(kinds, categories)
        prepared = stages.transform(kinds.where(F.col("split") == TRAIN)).select(
            FEATURES_COLUMN, F.col(label).cast("double").alias(label), "weight")
        forest = grow_forest(training_rows(prepared, label), label, num_trees, seed, max_depth, feature_subset, max_bins)
    except Exception:
        kinds.unpersist()
        raise
    model = PipelineModel(stages=[*stages.stages, forest])
    return FittedForest(model, split, kinds, feature_names(columns), num_trees, label)


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply ``model`` to ``df``: ``keep`` columns plus ``prediction`` (int) and ``probability``.

    ``probability`` is the model's probability of class 1. Works on streaming frames too.
    """
    scored = model.transform(df)
    return scored.select(
        *keep, F.col("prediction").cast("int").alias("prediction"),
        vector_to_array(F.col("probability"))[1].alias("probability"))


def score_table(model: PipelineModel, df: DataFrame, keep: Sequence[str] = KEY) -> DataFrame:
    """What ``score`` gives, for a table with many rows of equal model inputs.

    Asking every tree costs more than a join, so each kind of row is scored once and joined to its rows.
    """
    indexers = [s for s in model.stages if isinstance(s, StringIndexerModel)]
    columns = input_columns(df, [c for s in indexers for c in s.getInputCols()])
    rows = plain_inputs(df.select(*dict.fromkeys([*keep, *columns])))
    kinds = score(model, rows.select(*columns).distinct(), columns).withColumnsRenamed(
        {c: f"__{c}" for c in columns})
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in columns]
    return rows.join(kinds, same).select(*keep, "prediction", "probability")


def evaluate(fitted: FittedForest) -> DataFrame:
    """One row: ``n_train``, ``n_test``, ``num_trees`` and test ``accuracy``."""
    scored = fitted.model.transform(fitted.kinds.where(F.col("split") == TEST))
    right = F.when(F.col("prediction") == F.col(fitted.label), F.col("weight")).otherwise(0)
    acc = scored.agg((F.sum(right) / F.sum("weight")).alias("accuracy"))
    n_train, n_test = fitted.sizes()
    return acc.select(F.lit(n_train).cast("long").alias("n_train"), F.lit(n_test).cast("long").alias("n_test"),
                      F.lit(fitted.num_trees).cast("int").alias("num_trees"), "accuracy")


def held_out_predictions(fitted: FittedForest, key: Sequence[str] = KEY) -> DataFrame:
    """The held-out rows: the columns of ``key`` they have, true ``label`` and ``prediction``."""
    key = record_key(fitted.split, key)
    scored = score_table(fitted.model, fitted.test, keep=[*key, fitted.label])
    return scored.select(*key, F.col(fitted.label).cast("int").alias("label"), "prediction")


def feature_importance(forest: RandomForestClassificationModel, names: Sequence[str],
                       spark, k: int | None = None) -> DataFrame:
    """``feature, importance, rank``: impurity importances, largest first, at most ``k`` rows.

    Ties rank by feature name. The importances come from the fitted model, one per input.
    """
    values = forest.featureImportances.toArray().tolist()
    ordered = sorted(zip(names, values), key=lambda p: (-p[1], p[0]))
    if k is not None:
        ordered = ordered[:k]
    rows = [(name, float(v), i + 1) for i, (name, v) in enumerate(ordered)]
    schema = T.StructType([T.StructField("feature", T.StringType()),
                           T.StructField("importance", T.DoubleType()),
                           T.StructField("rank", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def save_model(model: PipelineModel, path: str) -> str:
    """Save ``model`` (encoders, feature list and forest) at ``path``; ``path`` must be new."""
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a model saved by ``save_model``."""
    return PipelineModel.load(path)
