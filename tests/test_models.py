"""Forest models: learning, importances, saving and scoring new data."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from roadrisk.operators.features import AREA_CATEGORIES, SEVERITY_CATEGORIES
from roadrisk.operators.models import (
    evaluate,
    feature_importance,
    fit_forest,
    load_model,
    save_model,
    held_out_predictions,
    score,
    score_table,
    spread,
    weighted_rows,
)
from roadrisk.plans.common import clean_reports
from roadrisk.plans.models import fit_severity_model, severity_model_by_month
from roadrisk.sources.schemas import INCOMING_REPORTS
from roadrisk.sources.tables import read_incoming_reports


@pytest.fixture(scope="module")
def severity_fit(spark, sf_mid):
    fitted = fit_severity_model(clean_reports(spark, sf_mid))
    yield fitted
    fitted.release()


def test_severity_model_beats_majority(spark, severity_fit):
    row = evaluate(severity_fit).first()
    test = severity_fit.test.groupBy("label").count().collect()
    majority = max(r["count"] for r in test) / sum(r["count"] for r in test)
    assert row.num_trees == 50
    assert row.accuracy >= majority + 0.03


def test_severity_importances(spark, severity_fit):
    imp = feature_importance(severity_fit.forest, severity_fit.features, spark).collect()
    assert len(imp) == 7
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    top3 = {r.feature for r in imp if r.rank <= 3}
    assert top3 & {"Road_surface_type_encoded", "Light_conditions_encoded"}
    assert [r.rank for r in imp] == list(range(1, 8))


def test_test_predictions_cover_the_test_rows(spark, severity_fit):
    preds = held_out_predictions(severity_fit)
    assert preds.count() == severity_fit.test.count()
    assert set(preds.columns) == {"report_id", "received_at", "label", "prediction"}


def test_reloaded_model_agrees(spark, severity_fit, sf_small, tmp_path):
    path = save_model(severity_fit.model, str(tmp_path / "model"))
    clean = clean_reports(spark, sf_small)
    keys = ["report_id", "received_at"]
    before = score(severity_fit.model, clean, keys).collect()
    after = score(load_model(path), clean, keys).collect()
    assert len(before) == clean.count()
    assert sorted(map(tuple, before), key=repr) == sorted(map(tuple, after), key=repr)


def test_new_categories_and_nulls_are_scored(spark, severity_fit, sf_small):
    incoming = read_incoming_reports(spark, sf_small)
    # A made-up report with a vehicle and weather never seen in training, and nulls.
    odd = spark.createDataFrame([(
        1, dt.datetime(2024, 12, 1), None, "25:00:00", "Holiday", None, None, None,
        "Electric scooter", None, None, None, "Sandstorm", None, None, None)], INCOMING_REPORTS)
    scored = score(severity_fit.model, incoming.unionByName(odd), ["report_id"])
    assert scored.count() == incoming.count() + 1
    assert scored.where(F.col("prediction").isNull() | F.col("probability").isNull()).count() == 0


def test_area_model_learns_a_planted_signal(spark):
    # Made-up reports in which the vehicle type alone decides the label.
    rows = []
    for i in range(400):
        vehicle = ["Bus", "Car", "Lorry", "Van"][i % 4]
        rows.append((i, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), f"{i % 24}:00:00",
                     "Monday", "Male", vehicle, "Clear", 1 if vehicle in ("Bus", "Lorry") else 0))
    df = spark.createDataFrame(rows, "report_id long, received_at timestamp, Time string, "
                                     "Day_of_week string, Sex_of_driver string, "
                                     "Type_of_vehicle string, Weather_conditions string, "
                                     "label int")
    fitted = fit_forest(df, AREA_CATEGORIES, 20)
    try:
        assert evaluate(fitted).first().accuracy == 1.0
    finally:
        fitted.release()


def _small(spark, n, labels):
    # Made-up reports that differ only in their label.
    rows = [(i, dt.datetime(2024, 1, 1), "7:00:00", "Monday", "Male", "Car", "Clear", "Day",
             "Dry", labels[i % len(labels)]) for i in range(n)]
    return spark.createDataFrame(rows, "report_id long, received_at timestamp, Time string, "
                                       "Day_of_week string, Sex_of_driver string, "
                                       "Type_of_vehicle string, Weather_conditions string, "
                                       "Light_conditions string, Road_surface_type string, "
                                       "label int")


@pytest.mark.parametrize("n,labels,cats", [
    (9, [0, 1], SEVERITY_CATEGORIES),
    (20, [0, 1], ()),
    (20, [0] * 19 + [1], SEVERITY_CATEGORIES),
])
def test_fit_errors(spark, n, labels, cats):
    with pytest.raises(ValueError):
        fit_forest(_small(spark, n, labels), cats, 5)


def test_scoring_incoming_from_a_saved_model(spark, severity_fit, sf_small, tmp_path):
    from roadrisk.plans.models import score_reports
    path = save_model(severity_fit.model, str(tmp_path / "m"))
    out = score_reports(path, read_incoming_reports(spark, sf_small), str(tmp_path / "p"))
    share = out.agg(F.avg("prediction")).first()[0]
    train_share = severity_fit.train.agg(F.avg("label")).first()[0]
    assert abs(share - train_share) <= 0.1
    assert os.path.isdir(str(tmp_path / "p"))


def test_training_rows_lie_evenly_over_all_cores(spark):
    lone = spark.range(20_000).repartition(200, F.lit(1))  # all in one of 200 partitions
    sizes = spread(lone).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(sizes) == 2 * spark.sparkContext.defaultParallelism
    assert max(sizes) < 2 * min(sizes)


def test_the_rows_of_a_forest_follow_the_kinds_of_reports_not_their_number(spark):
    rows = spark.range(20_000).select(
        array_to_vector(F.array((F.col("id") % 5).cast("double"))).alias("features"),
        (F.col("id") % 2).cast("double").alias("label"))
    weighted = weighted_rows(rows, shares=4)
    assert weighted.count() <= 4 * 10
    sums = weighted.groupBy("features", "label").agg(F.sum("weight").alias("n")).collect()
    assert len(sums) == 10 and {r.n for r in sums} == {2000}


def test_reports_with_equal_inputs_are_put_together_before_training(spark):
    # Made-up reports that differ in minute and label only.
    df = _small(spark, 400, [0, 1]).withColumn("Time", F.format_string("7:%d:00", F.col("report_id") % 60))
    fitted = fit_forest(df, SEVERITY_CATEGORIES, 2)
    try:
        assert fitted.kinds.count() == 4  # two labels, in training and held out
        assert fitted.sizes() == (320, 80)
    finally:
        fitted.release()


def test_a_table_scored_by_kind_gets_the_scores_of_its_rows(spark, severity_fit, sf_small):
    incoming, keys = read_incoming_reports(spark, sf_small), ["report_id", "received_at"]
    by_row = score(severity_fit.model, incoming, keys).collect()
    by_kind = score_table(severity_fit.model, incoming, keys).collect()
    assert sorted(map(tuple, by_kind), key=repr) == sorted(map(tuple, by_row), key=repr)


def test_accuracy_by_month_covers_all_later_reports(spark, sf_mid):
    months = severity_model_by_month(spark, sf_mid).collect()
    later = clean_reports(spark, sf_mid).where("accident_date >= '2024-01-01'").count()
    n, severe = sum(r.n for r in months), sum(r.n_severe for r in months)
    assert n == later and len(months) == 12
    assert sum(r.accuracy * r.n for r in months) / n >= max(severe, n - severe) / n + 0.03
