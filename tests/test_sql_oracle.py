"""Each job that SQL can state exactly, compared with its SQL statement run by DuckDB."""

from __future__ import annotations

import importlib
import os

import pytest
from conftest import duck, rows_of, sql_rows

# (module, job, SQL constant)
CASES = [
    ("overview", "drop_incomplete_reports", "DROP_INCOMPLETE_SQL"),
    ("overview", "load_and_clean_reports", "LOAD_AND_CLEAN_REPORTS_SQL"),
    ("overview", "table_shape", "TABLE_SHAPE_SQL"),
    ("overview", "distinct_areas", "DISTINCT_AREAS_SQL"),
    ("overview", "severity_summary", "SEVERITY_SUMMARY_SQL"),
    ("overview", "partner_severity_summary", "PARTNER_SEVERITY_SUMMARY_SQL"),
    ("overview", "preview", "PREVIEW_SQL"),
    ("overview", "missing_profile", "MISSING_PROFILE_SQL"),
    ("overview", "severity_distribution", "SEVERITY_DISTRIBUTION_SQL"),
    ("overview", "data_overview_page", "DATA_OVERVIEW_PAGE_SQL"),
    ("causes", "top_causes", "TOP_CAUSES_SQL"),
    ("causes", "most_common_cause", "MOST_COMMON_CAUSE_SQL"),
    ("causes", "top_causes_share", "TOP_CAUSES_SHARE_SQL"),
    ("causes", "cause_category", "CAUSE_CATEGORY_QUERY_SQL"),
    ("causes", "cause_category_counts", "CAUSE_CATEGORY_COUNTS_SQL"),
    ("causes", "first_seen_causes", "FIRST_SEEN_CAUSES_SQL"),
    ("causes", "top_causes_per_area", "TOP_CAUSES_PER_AREA_SQL"),
    ("causes", "cause_analysis_page", "CAUSE_ANALYSIS_PAGE_SQL"),
    ("causes", "severity_by_cause_category", "SEVERITY_BY_CAUSE_CATEGORY_SQL"),
    ("environment", "environment_top_values", "ENVIRONMENT_TOP_VALUES_SQL"),
    ("environment", "environment_highlights", "ENVIRONMENT_HIGHLIGHTS_SQL"),
    ("environment", "weather_light_crosstab", "WEATHER_LIGHT_CROSSTAB_SQL"),
    ("environment", "environment_analysis_page", "ENVIRONMENT_ANALYSIS_PAGE_SQL"),
    ("environment", "severity_rate_by_environment", "SEVERITY_RATE_BY_ENVIRONMENT_SQL"),
    ("temporal", "hour_of_day", "HOUR_OF_DAY_SQL"),
    ("temporal", "hour_from_prefix", "HOUR_FROM_PREFIX_SQL"),
    ("temporal", "day_number", "DAY_NUMBER_SQL"),
    ("temporal", "hourly_counts", "HOURLY_COUNTS_SQL"),
    ("temporal", "weekday_counts", "WEEKDAY_COUNTS_SQL"),
    ("temporal", "day_label_counts", "DAY_LABEL_COUNTS_SQL"),
    ("temporal", "hour_weekday_matrix", "HOUR_WEEKDAY_MATRIX_SQL"),
    ("temporal", "peak_hour", "PEAK_HOUR_SQL"),
    ("temporal", "peak_weekday", "PEAK_WEEKDAY_SQL"),
    ("temporal", "hourly_counts_by_area", "HOURLY_COUNTS_BY_AREA_SQL"),
    ("temporal", "temporal_analysis_page", "TEMPORAL_ANALYSIS_PAGE_SQL"),
    ("temporal", "severity_by_hour", "SEVERITY_BY_HOUR_SQL"),
    ("areas", "top_areas", "TOP_AREAS_SQL"),
    ("areas", "risk_threshold", "RISK_THRESHOLD_SQL"),
    ("areas", "high_risk_areas", "HIGH_RISK_AREAS_SQL"),
    ("areas", "high_risk_label", "HIGH_RISK_LABEL_SQL"),
    ("areas", "risk_summary", "RISK_SUMMARY_SQL"),
    ("areas", "area_statistics", "AREA_STATISTICS_SQL"),
    ("areas", "area_size_buckets", "AREA_SIZE_BUCKETS_SQL"),
    ("areas", "merged_high_risk_areas", "MERGED_HIGH_RISK_AREAS_SQL"),
    ("areas", "casualties_by_area", "CASUALTIES_BY_AREA_SQL"),
    ("areas", "severity_by_area", "SEVERITY_BY_AREA_SQL"),
    ("areas", "area_risk_trend", "AREA_RISK_TREND_SQL"),
    ("severity", "parse_number", "PARSE_NUMBER_SQL"),
    ("severity", "severity_keyword_label", "SEVERITY_KEYWORD_LABEL_SQL"),
    ("severity", "severity_median_label", "SEVERITY_MEDIAN_LABEL_SQL"),
    ("severity", "severity_label", "SEVERITY_LABEL_SQL"),
    ("severity", "partner_severity_label", "PARTNER_SEVERITY_LABEL_SQL"),
    ("severity", "label_encode", "LABEL_ENCODE_SQL"),
    ("severity", "area_features", "AREA_FEATURES_SQL"),
    ("severity", "severity_features", "SEVERITY_FEATURES_SQL"),
    ("versions", "curate_report_versions", "CURATE_REPORT_VERSIONS_SQL"),
    ("versions", "merge_partner_feed", "MERGE_PARTNER_FEED_SQL"),
    ("versions", "late_report_share", "LATE_REPORT_SHARE_SQL"),
    ("spellings", "standardise_spellings", "STANDARDISE_SPELLINGS_SQL"),
    ("revisions", "report_revisions", "REPORT_REVISIONS_SQL"),
    ("revisions", "validate_reports", "VALIDATE_REPORTS_SQL"),
    ("revisions", "refresh_monthly_figures", "REFRESH_MONTHLY_FIGURES_SQL"),
    ("conditions", "severe_share_by_conditions", "SEVERE_SHARE_BY_CONDITIONS_SQL"),
    ("drift", "incoming_drift", "INCOMING_DRIFT_SQL"),
    ("incidents", "unusual_area_days", "UNUSUAL_AREA_DAYS_SQL"),
    ("incidents", "accident_runs", "ACCIDENT_RUNS_SQL"),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, tables, module, job, sql):
    path, con = tables
    mod = importlib.import_module(f"roadrisk.plans.{module}")
    got = rows_of(getattr(mod, job)(spark, path))
    expected = sql_rows(con, getattr(mod, sql))
    assert got == expected
