"""Page jobs: every side output equals the standalone job that computes the same thing."""

from __future__ import annotations

import math
import os

import pytest
from conftest import rows_of

from roadrisk.plans import causes, environment, models, overview, temporal
from roadrisk.plans.common import clean_reports
from roadrisk.plans.run_all import PAGES, run_analyses
from roadrisk.sources.csv_records import read_records
from roadrisk.sources.schemas import RECORD_COLUMNS
from roadrisk.sources.tables import read_reports

SIDE_OUTPUTS = {
    "causes": (causes.cause_analysis, {
        "most_common_cause": causes.most_common_cause,
        "top_causes_share": causes.top_causes_share,
        "first_seen_causes": causes.first_seen_causes,
    }),
    "environment": (environment.environment_analysis, {
        "environment_highlights": environment.environment_highlights,
        "weather_light_crosstab": environment.weather_light_crosstab,
    }),
    "temporal": (temporal.temporal_analysis, {
        "weekday_counts": temporal.weekday_counts,
        "hour_weekday_matrix": temporal.hour_weekday_matrix,
        "peak_hour": temporal.peak_hour,
        "peak_weekday": temporal.peak_weekday,
    }),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("page", sorted(SIDE_OUTPUTS))
def test_page_side_outputs(spark, data_root, tmp_path, folder, page):
    tables = os.path.join(data_root, folder)
    run, outputs = SIDE_OUTPUTS[page]
    out = str(tmp_path / page)
    run(clean_reports(spark, tables), out)
    for name, job in outputs.items():
        written = spark.read.parquet(os.path.join(out, name))
        assert rows_of(written) == rows_of(job(spark, tables)), name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_overview_side_outputs(spark, data_root, tmp_path, folder):
    tables = os.path.join(data_root, folder)
    raw = read_reports(spark, tables)
    out = str(tmp_path / "overview")
    result = overview.data_overview(raw, clean_reports(spark, tables), out)
    assert rows_of(result) == rows_of(overview.data_overview_page(spark, tables))
    for name, job in {"preview": overview.preview, "column_types": overview.column_types,
                      "missing_profile": overview.missing_profile}.items():
        written = spark.read.parquet(os.path.join(out, name))
        assert rows_of(written) == rows_of(job(spark, tables)), name


def test_plain_csv_goes_through_every_page(spark, sf_small, tmp_path):
    path = str(tmp_path / "records")
    read_reports(spark, sf_small).select(*RECORD_COLUMNS).write.option("header", True).option(
        "escape", '"').csv(path)
    pages = run_analyses(read_records(spark, path), str(tmp_path / "out")).collect()
    assert [r.page for r in pages] == list(PAGES)
    assert all(r.n_rows > 0 for r in pages)
    area = spark.read.parquet(str(tmp_path / "out" / "area_risk" / "result")).first()
    assert area.n_test == math.ceil((area.n_train + area.n_test) / 5)
    assert area.accuracy > 0.5


def test_missing_columns_are_named(spark, sf_small, tmp_path):
    clean = clean_reports(spark, sf_small)
    for run, column in ((causes.cause_analysis, "Cause_of_accident"),
                        (environment.environment_analysis, "Light_conditions"),
                        (temporal.temporal_analysis, "Day_of_week"),
                        (models.area_risk, "Area_accident_occured"),
                        (models.severity_prediction, "Accident_severity")):
        with pytest.raises(ValueError, match=column):
            run(clean.drop(column), str(tmp_path / "none"))
    small = clean.drop("Area_accident_occured", "Accident_severity")
    row = overview.data_overview(small, small, str(tmp_path / "overview")).first()
    assert (row.n_areas, row.severity_kind, row.severity_mean) == (None, None, None)


def test_area_page_without_enough_reports(spark, sf_small, tmp_path):
    few = clean_reports(spark, sf_small).limit(5)
    row = models.area_risk(few, str(tmp_path)).first()
    assert row.n_areas >= 1 and row.accuracy is None and row.n_train is None
    assert spark.read.parquet(str(tmp_path / "area_statistics")).first().n_rows == 5
    assert spark.read.parquet(str(tmp_path / "area_size_buckets")).count() == 1


def test_severity_page_side_outputs(spark, sf_mid, tmp_path):
    row = models.severity_prediction(clean_reports(spark, sf_mid), str(tmp_path)).first()
    preds = spark.read.parquet(str(tmp_path / "test_predictions"))
    right = preds.where("label = prediction").count()
    said_one = preds.where("prediction = 1").count()
    assert preds.count() == row.n_test
    assert row.accuracy == pytest.approx(right / row.n_test)
    assert row.precision_1 == pytest.approx(
        preds.where("prediction = 1 AND label = 1").count() / said_one)
    cells = spark.read.parquet(str(tmp_path / "confusion_matrix")).agg({"n": "sum"}).first()[0]
    assert cells == row.n_test
    assert rows_of(spark.read.parquet(str(tmp_path / "severity_distribution"))) == rows_of(
        overview.severity_distribution(spark, sf_mid))
