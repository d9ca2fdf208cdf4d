"""Laws the results obey, checked on real tables: sums, ranges, sizes and gapless codes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadrisk.plans import areas, causes, environment, severity, temporal
from roadrisk.plans.common import clean_reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def n_clean(spark, tables):
    return clean_reports(spark, tables).count()


def _sum(df, col="n"):
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0]


def test_counts_sum_to_clean_rows(spark, tables, n_clean):
    assert _sum(temporal.hourly_counts(spark, tables)) == n_clean
    assert _sum(temporal.hour_weekday_matrix(spark, tables)) <= n_clean
    assert _sum(causes.cause_category_counts(spark, tables)) == n_clean
    assert _sum(environment.weather_light_crosstab(spark, tables)) == n_clean
    by_area = temporal.hourly_counts_by_area(spark, tables).groupBy("area").agg(
        F.sum("n").alias("n"))
    assert _sum(by_area) == n_clean


def test_crosstab_is_a_full_grid(spark, tables):
    grid = environment.weather_light_crosstab(spark, tables)
    n_w = grid.select("weather").distinct().count()
    n_l = grid.select("light").distinct().count()
    assert grid.count() == n_w * n_l


def test_hours_in_range(spark, tables):
    hours = temporal.hour_of_day(spark, tables).agg(F.min("hour"), F.max("hour")).first()
    assert hours[0] >= 0 and hours[1] <= 23


def test_codes_are_gapless(spark, tables):
    codes = severity.label_encode(spark, tables).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("k"), F.min("code").alias("lo"), F.max("code").alias("hi"))
    for row in codes.collect():
        assert (row.lo, row.hi) == (0, row.k - 1)


def test_high_risk_label_law(spark, tables):
    labelled = areas.high_risk_label(spark, tables).where("label = 1").count()
    assert labelled == _sum(areas.high_risk_areas(spark, tables))


def test_ranks_are_one_to_k(spark, tables):
    for df, k in [(causes.top_causes(spark, tables), 10), (areas.top_areas(spark, tables), 20)]:
        ranks = sorted(r.rank for r in df.collect())
        assert ranks == list(range(1, min(k, len(ranks)) + 1))
    per_factor = environment.environment_top_values(spark, tables).groupBy("factor").agg(
        F.max("rank").alias("hi"), F.count(F.lit(1)).alias("k"))
    assert all(r.hi == r.k <= 8 for r in per_factor.collect())


def test_size_buckets_cover_top_areas(spark, tables):
    b = areas.area_size_buckets(spark, tables).first()
    assert b.n_one + b.n_two_to_five + b.n_over_five == areas.top_areas(spark, tables).count()
