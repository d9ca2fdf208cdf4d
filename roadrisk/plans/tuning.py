"""Choosing the severity forest's size and depth by cross-validation.

Every report is predicted once per setting, by a forest that saw neither the report nor another version
of it. The setting with the most right predictions is fitted on all reports and kept.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators.features import (
    FEATURES_COLUMN,
    SEVERITY_CATEGORIES,
    fit_feature_stages,
    input_columns,
    plain_inputs,
)
from roadrisk.operators.labels import label_severity
from roadrisk.operators.models import grow_forest, save_model, spread, training_rows, weighted_rows
from roadrisk.plans.common import clean_reports
from roadrisk.plans.output import materialize
from roadrisk.session import run_folder
from roadrisk.sources.schemas import SEVERITY

SETTINGS = ((20, 5), (20, 10), (50, 5), (50, 10))  # trees and greatest depth
FOLDS = 3
FITS_AT_ONCE = 4


def cross_validate(rows: DataFrame, settings: Sequence[tuple[int, int]], folds: int = FOLDS,
                   at_once: int = FITS_AT_ONCE) -> dict[tuple[int, int], tuple[int, int]]:
    """Rows predicted and rows predicted right, for each setting of trees and depth.

    ``rows`` has the feature vector, a double ``label``, its ``fold`` from 0 on and maybe a ``weight``. Equal
    rows are put together and dealt out once per fold, since several fits read them. Several forests grow at
    once, since the upper levels of one don't keep a cluster busy.
    """
    kept = StorageLevel.MEMORY_AND_DISK
    tests = [spread(weighted_rows(rows.where(F.col("fold") == fold))).persist(kept)
             for fold in range(folds)]
    others = [weighted_rows(rows.where(F.col("fold") != fold).drop("fold")).persist(kept)
              for fold in range(folds)]
    trains = [training_rows(table, "label").persist(kept) for table in others]

    def right(task: tuple[tuple[int, int], int]) -> tuple[int, int]:
        (trees, depth), fold = task
        forest = grow_forest(trains[fold], "label", trees, max_depth=depth)
        hit = F.when(F.col("prediction") == F.col("label"), F.col("weight")).otherwise(0)
        return tuple(forest.transform(tests[fold]).agg(
            F.sum("weight").cast("long"), F.sum(hit).cast("long")).first())

    tasks = [(setting, fold) for setting in settings for fold in range(folds)]
    with ThreadPool(at_once) as pool:
        counts = pool.map(inheritable_thread_target(rows.sparkSession)(right), tasks, chunksize=1)
    for table in (*tests, *trains, *others):
        table.unpersist()
    return {s: tuple(map(sum, zip(*(c for (own, _), c in zip(tasks, counts) if own == s))))
            for s in settings}


def tune_severity_model(spark: SparkSession, tables_dir: str,
                        settings: Sequence[tuple[int, int]] = SETTINGS) -> DataFrame:
    """Cross-validated accuracy of the severity forest for each setting, with the best one marked.

    Of equally accurate settings, that with fewer trees is best, then the shallower. Its forest, fitted
    on all clean reports, is kept with its encoders. All versions of a report share a fold. Fewer than 10
    clean reports are a ``ValueError``.
    """
    out = run_folder(spark, "tune_severity_model")
    labelled = label_severity(clean_reports(spark, tables_dir), SEVERITY)
    reports = materialize(weighted_rows(plain_inputs(labelled.select(
        F.pmod(F.xxhash64("report_id"), F.lit(FOLDS)).alias("fold"), "label",
        *input_columns(labelled, SEVERITY_CATEGORIES)))), os.path.join(out, "labelled"))
    if (reports.agg(F.sum("weight")).first()[0] or 0) < 10:
        raise ValueError("need at least 10 reports to train on")
    stages = fit_feature_stages(reports, SEVERITY_CATEGORIES)
    rows = materialize(stages.transform(reports).select(
        FEATURES_COLUMN, F.col("label").cast("double").alias("label"), "fold", "weight"),
        os.path.join(out, "features"))
    counts = cross_validate(rows, settings)
    best = min(settings, key=lambda s: (-counts[s][1], s))
    forest = grow_forest(training_rows(weighted_rows(rows.drop("fold")), "label"), "label", best[0],
                         max_depth=best[1])
    save_model(PipelineModel(stages=[*stages.stages, forest]), os.path.join(out, "model"))
    return spark.createDataFrame(
        [(*s, counts[s][0], counts[s][1] / counts[s][0], s == best) for s in settings],
        "num_trees int, max_depth int, n bigint, accuracy double, best boolean")
