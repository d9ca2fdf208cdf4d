"""Jobs that train, evaluate, keep and apply the area-risk and severity forests.

Area model: 100 trees predicting whether a report lies in a high-risk area from hour, weekday
and the codes of driver sex, vehicle type and weather. Severity model: 50 trees predicting the
severity target from the same inputs plus light and road surface codes. Both use seed 42, a
class-stratified 80/20 split and trees of depth at most 10.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators.features import (
    AREA_CATEGORIES,
    FEATURES_COLUMN,
    SEVERITY_CATEGORIES,
    fit_feature_stages,
    input_columns,
    plain_inputs,
)
from roadrisk.operators.frequency import frequencies
from roadrisk.operators.labels import label_severity
from roadrisk.operators.metrics import confusion_matrix, per_class_scores
from roadrisk.operators.models import (
    FittedForest,
    evaluate,
    feature_importance,
    fit_forest,
    grow_forest,
    load_model,
    save_model,
    held_out_predictions,
    score,
    score_table,
    training_rows,
    weighted_rows,
)
from roadrisk.operators.risk import (
    group_size_buckets,
    group_statistics,
    label_high_risk,
    risk_summary,
)
from roadrisk.plans.common import clean_reports, require_columns
from roadrisk.plans.output import materialize, write_table
from roadrisk.session import run_folder
from roadrisk.sources.schemas import AREA, SEVERITY
from roadrisk.sources.tables import read_incoming_reports

AREA_TREES = 100
SEVERITY_TREES = 50


def fit_area_model(clean: DataFrame, num_trees: int = AREA_TREES) -> FittedForest:
    """Label clean reports by high-risk area and fit the area forest."""
    require_columns(clean, [AREA])
    labelled = label_high_risk(clean, AREA, 0.7, 20)
    return fit_forest(labelled, AREA_CATEGORIES, num_trees)


def fit_severity_model(clean: DataFrame, num_trees: int = SEVERITY_TREES) -> FittedForest:
    """Label clean reports by the whole-column severity rule and fit the severity forest."""
    require_columns(clean, [SEVERITY])
    labelled = label_severity(clean, SEVERITY)
    return fit_forest(labelled, SEVERITY_CATEGORIES, num_trees)


def _fit_report(fitted: FittedForest, out: str) -> DataFrame:
    save_model(fitted.model, os.path.join(out, "model"))
    result = materialize(evaluate(fitted), os.path.join(out, "fit"))
    fitted.release()
    return result


def area_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and keep the area forest; one row of split sizes, tree count and test accuracy."""
    out = run_folder(spark, "area_model_fit")
    return _fit_report(fit_area_model(clean_reports(spark, tables_dir)), out)


def severity_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and keep the severity forest; one row of split sizes, tree count and test accuracy."""
    out = run_folder(spark, "severity_model_fit")
    return _fit_report(fit_severity_model(clean_reports(spark, tables_dir)), out)


def _predictions(fitted: FittedForest, out: str) -> DataFrame:
    result = materialize(held_out_predictions(fitted), os.path.join(out, "test_predictions"))
    fitted.release()
    return result


def area_model_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out clean reports with their true high-risk label and the area forest's prediction."""
    out = run_folder(spark, "area_model_predict")
    return _predictions(fit_area_model(clean_reports(spark, tables_dir)), out)


def severity_model_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out clean reports with their true severity label and the forest's prediction."""
    out = run_folder(spark, "severity_model_predict")
    return _predictions(fit_severity_model(clean_reports(spark, tables_dir)), out)


def _importances(spark: SparkSession, fitted: FittedForest, k: int | None) -> DataFrame:
    result = feature_importance(fitted.forest, fitted.features, spark, k)
    fitted.release()
    return result


def area_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importances of the area forest, largest first, at most ten."""
    return _importances(spark, fit_area_model(clean_reports(spark, tables_dir)), 10)


def severity_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importances of all seven severity inputs, largest first."""
    return _importances(spark, fit_severity_model(clean_reports(spark, tables_dir)), None)


def saved_model_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save and reload the severity model, then score every clean report with the copy."""
    out = run_folder(spark, "saved_model_score")
    clean = clean_reports(spark, tables_dir)
    fitted = fit_severity_model(clean)
    path = save_model(fitted.model, os.path.join(out, "model"))
    fitted.release()
    reloaded = load_model(path)
    return materialize(score_table(reloaded, clean), os.path.join(out, "scores"))


def score_reports(model_path: str, reports: DataFrame, out_path: str) -> DataFrame:
    """Score ``reports`` with the model saved at ``model_path`` and write the predictions.

    Nulls and categories unseen in training get the extra code the encoders keep for them, so
    every row is scored.
    """
    return materialize(score_table(load_model(model_path), reports), out_path)


def score_incoming_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the reports awaiting assessment with a saved severity model fitted on police reports."""
    out = run_folder(spark, "score_incoming_reports")
    fitted = fit_severity_model(clean_reports(spark, tables_dir))
    path = save_model(fitted.model, os.path.join(out, "model"))
    fitted.release()
    return score_reports(path, read_incoming_reports(spark, tables_dir),
                         os.path.join(out, "predictions"))


def severity_model_by_month(spark: SparkSession, tables_dir: str, trained_until: str = "2024-01-01"
                            ) -> DataFrame:
    """Accuracy per later month of a severity model trained on accidents before ``trained_until``.

    The category codes come from the training reports as well, as they would for a model in use;
    values first seen later share one extra code. Keeps the model. Fewer than 10 training reports
    are a ``ValueError``.
    """
    out = run_folder(spark, "severity_model_by_month")
    labelled = label_severity(clean_reports(spark, tables_dir), SEVERITY)
    early = F.col("accident_date") < F.lit(trained_until).cast("date")
    rows = materialize(weighted_rows(plain_inputs(labelled.select(
        F.trunc("accident_date", "month").alias("month"), early.alias("early"), "label",
        *input_columns(labelled, SEVERITY_CATEGORIES)))), os.path.join(out, "labelled"))
    train = weighted_rows(rows.where("early").drop("month", "early"))
    if (train.agg(F.sum("weight")).first()[0] or 0) < 10:
        raise ValueError("need at least 10 reports to train on")
    stages = fit_feature_stages(train, SEVERITY_CATEGORIES)
    forest = grow_forest(training_rows(stages.transform(train).select(
        FEATURES_COLUMN, F.col("label").cast("double").alias("label"), "weight"), "label"),
        "label", SEVERITY_TREES)
    model = PipelineModel(stages=[*stages.stages, forest])
    save_model(model, os.path.join(out, "model"))
    scored = score(model, rows.where("NOT early"), keep=["month", "label", "weight"])
    right = F.when(F.col("prediction") == F.col("label"), F.col("weight")).otherwise(0)
    return materialize(scored.groupBy("month").agg(
        F.sum("weight").cast("long").alias("n"), F.sum(F.col("weight") * F.col("label")).cast("long").alias("n_severe"),
        (F.sum(right) / F.sum("weight")).alias("accuracy")), os.path.join(out, "months"))


def severity_prediction(clean: DataFrame, out_dir: str) -> DataFrame:
    """The severity page over clean reports, writing its side outputs under ``out_dir``.

    Writes the saved model, the test predictions, the confusion matrix, the importances and the
    severity value distribution; returns one row of split sizes, accuracy and class-1 precision
    and recall.
    """
    spark = clean.sparkSession
    fitted = fit_severity_model(clean)
    try:
        save_model(fitted.model, os.path.join(out_dir, "model"))
        preds = materialize(held_out_predictions(fitted),
                            os.path.join(out_dir, "test_predictions"))
        matrix = materialize(confusion_matrix(preds, "label", "prediction"),
                             os.path.join(out_dir, "confusion_matrix"))
        write_table(feature_importance(fitted.forest, fitted.features, spark),
                    os.path.join(out_dir, "feature_importance"))
        write_table(frequencies(clean, SEVERITY), os.path.join(out_dir, "severity_distribution"))
        n_train, n_test = fitted.sizes()
    finally:
        fitted.release()
    total = F.sum("n")
    acc = matrix.agg(F.try_divide(F.sum(F.when(F.col("actual") == F.col("predicted"),
                                               F.col("n"))).cast("double"), total)
                     .alias("accuracy"))
    class_one = per_class_scores(matrix).where(F.col("class") == 1)
    one = class_one.agg(F.first("precision").alias("precision_1"),
                        F.first("recall").alias("recall_1"))
    row = {**acc.first().asDict(), **one.first().asDict()}
    return spark.createDataFrame(
        [(n_train, n_test, row["accuracy"],
          float(row["precision_1"] or 0.0), float(row["recall_1"] or 0.0))],
        "n_train bigint, n_test bigint, accuracy double, precision_1 double, recall_1 double")


def severity_prediction_page(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """The severity page as one job over the clean police reports."""
    out = out_dir or run_folder(spark, "severity_prediction_page")
    return severity_prediction(clean_reports(spark, tables_dir), out)


def area_risk(clean: DataFrame, out_dir: str) -> DataFrame:
    """The area page over clean reports, writing its side outputs under ``out_dir``.

    Writes the labelled clean rows, the saved model, the test predictions and the importances
    (at most ten), and returns one row: areas, high-risk areas, threshold, split sizes and test
    accuracy. If training fails (too few rows or a one-row class), the area statistics and size
    buckets are written instead and the model columns are null.
    """
    spark = clean.sparkSession
    require_columns(clean, [AREA])
    summary = risk_summary(clean, AREA, 0.7, 20).first()
    labelled = materialize(label_high_risk(clean, AREA, 0.7, 20),
                           os.path.join(out_dir, "labelled_reports"))
    n_train = n_test = acc = None
    try:
        fitted = fit_forest(labelled, AREA_CATEGORIES, AREA_TREES)
    except ValueError:
        write_table(group_statistics(clean, AREA), os.path.join(out_dir, "area_statistics"))
        write_table(group_size_buckets(clean, AREA, 20), os.path.join(out_dir, "area_size_buckets"))
    else:
        try:
            save_model(fitted.model, os.path.join(out_dir, "model"))
            write_table(held_out_predictions(fitted), os.path.join(out_dir, "test_predictions"))
            write_table(feature_importance(fitted.forest, fitted.features, spark, 10),
                        os.path.join(out_dir, "feature_importance"))
            fit = evaluate(fitted).first()
            n_train, n_test, acc = fit["n_train"], fit["n_test"], fit["accuracy"]
        finally:
            fitted.release()
    return spark.createDataFrame(
        [(summary["n_areas"], summary["n_high_risk"], summary["threshold"], n_train, n_test, acc)],
        "n_areas bigint, n_high_risk bigint, threshold double, n_train bigint, n_test bigint, "
        "accuracy double")


def area_risk_page(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The high-risk area page as one job over the clean police reports."""
    out = out_dir or run_folder(spark, "area_risk_page")
    return area_risk(clean_reports(spark, tables_dir), out)
