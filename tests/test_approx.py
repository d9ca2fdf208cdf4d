"""Approximate jobs against exact answers, within their stated error bounds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadrisk.operators.frequency import value_counts
from roadrisk.plans import areas, causes, overview
from roadrisk.plans.common import clean_reports
from roadrisk.sources.schemas import RECORD_COLUMNS
from roadrisk.sources.tables import read_reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_distinct_within_five_percent(spark, tables):
    exact = read_reports(spark, tables).agg(
        *[F.count_distinct(c).alias(c) for c in RECORD_COLUMNS]).first().asDict()
    got = {r.column_name: r.approx_distinct
           for r in overview.approx_distinct_values(spark, tables).collect()}
    assert set(got) == set(RECORD_COLUMNS)
    for c in RECORD_COLUMNS:
        assert abs(got[c] - exact[c]) <= 0.05 * exact[c]


def test_approx_top_causes_bounds(spark, tables):
    clean = clean_reports(spark, tables)
    n = clean.count()
    exact = {r.value: r.n for r in value_counts(clean, "Cause_of_accident").collect()}
    got = {r.value: r.n_est for r in causes.approx_top_causes(spark, tables).collect()}
    assert len(got) == min(10, len(exact))
    for value, n_est in got.items():
        assert abs(n_est - exact[value]) <= 0.001 * n
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    for value, c in exact.items():
        if c > tenth + 0.002 * n:
            assert value in got


def test_approx_risk_threshold_bounds(spark, tables):
    exact = areas.risk_summary(spark, tables).first()
    got = areas.approx_risk_threshold(spark, tables).first()
    assert abs(got.threshold_est - exact.threshold) <= 0.01 * exact.threshold
    assert abs(got.n_high_risk_est - exact.n_high_risk) <= 1
