"""Jobs that label severity, build model inputs and split the reports for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions import parse_number as number_of
from roadrisk.operators.features import (
    AREA_CATEGORIES,
    SEVERITY_CATEGORIES,
    category_codes,
    feature_table,
)
from roadrisk.operators.labels import label_by_keywords, label_by_median, label_severity
from roadrisk.operators.split import split_counts, stratified_split
from roadrisk.plans.common import (
    CLEAN_PARTNER_SQL,
    CLEAN_REPORTS_SQL,
    HOUR_SQL,
    IS_NUMBER_SQL,
    SEVERE_LABEL_SQL,
    clean_partner_reports,
    clean_reports,
)
from roadrisk.sources.schemas import SEVERITY
from roadrisk.sources.tables import read_partner_reports

KEY = ("report_id", "received_at")
PARTNER_KEY = ("partner_report_id", "received_at")


def parse_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partner report's severity text and its value as a number, null if not a number."""
    partner = read_partner_reports(spark, tables_dir)
    return partner.select("partner_report_id", SEVERITY, number_of(SEVERITY).alias("number"))


# Partner severity text as a number where it is one in full.
PARSE_NUMBER_SQL = f"""
SELECT partner_report_id, "Accident_severity",
       CASE WHEN {IS_NUMBER_SQL} THEN CAST("Accident_severity" AS DOUBLE) END AS number
FROM partner_reports
"""


def severity_keyword_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reports labelled 1 when the severity text names a severe outcome."""
    labelled = label_by_keywords(clean_reports(spark, tables_dir), SEVERITY)
    return labelled.select(*KEY, SEVERITY, "label")


# Keyword label of clean reports.
SEVERITY_KEYWORD_LABEL_SQL = f"""
SELECT report_id, received_at, "Accident_severity", {SEVERE_LABEL_SQL} AS label
FROM ({CLEAN_REPORTS_SQL})
"""


def severity_median_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean partner reports labelled 1 when their score is at least the median score."""
    labelled = label_by_median(clean_partner_reports(spark, tables_dir), SEVERITY)
    return labelled.select("partner_report_id", SEVERITY, "label")


def _median_label_sql(source: str, key: str) -> str:
    return f"""
WITH clean AS ({source}),
     med AS (SELECT median(CAST("Accident_severity" AS DOUBLE)) AS m FROM clean
             WHERE {IS_NUMBER_SQL})
SELECT {key}, "Accident_severity",
       CAST(coalesce(CASE WHEN {IS_NUMBER_SQL}
                          THEN TRY_CAST("Accident_severity" AS DOUBLE) >= (SELECT m FROM med)
                     END, false) AS INTEGER) AS label
FROM clean
"""


# Median label of clean partner reports.
SEVERITY_MEDIAN_LABEL_SQL = _median_label_sql(CLEAN_PARTNER_SQL, "partner_report_id")


def severity_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reports with the whole-column severity target (keyword rule unless numeric)."""
    labelled = label_severity(clean_reports(spark, tables_dir), SEVERITY)
    return labelled.select(*KEY, SEVERITY, "label")


def labelled_sql(source: str, key: str) -> str:
    """SQL for ``key``, the severity and its whole-column label over the rows of ``source``."""
    return f"""
WITH clean AS ({source}),
     med AS (SELECT median(CAST("Accident_severity" AS DOUBLE)) AS m FROM clean
             WHERE {IS_NUMBER_SQL})
SELECT {key}, "Accident_severity",
       CASE WHEN (SELECT m FROM med) IS NULL THEN {SEVERE_LABEL_SQL}
            ELSE CAST(coalesce(CASE WHEN {IS_NUMBER_SQL}
                          THEN TRY_CAST("Accident_severity" AS DOUBLE) >= (SELECT m FROM med)
                     END, false) AS INTEGER) END AS label
FROM clean
"""


# Whole-column severity label of clean reports.
SEVERITY_LABEL_SQL = labelled_sql(CLEAN_REPORTS_SQL, "report_id, received_at")


def partner_severity_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean partner reports with the whole-column severity target (median rule here)."""
    labelled = label_severity(clean_partner_reports(spark, tables_dir), SEVERITY)
    return labelled.select("partner_report_id", SEVERITY, "label")


# Whole-column severity label of clean partner reports.
PARTNER_SEVERITY_LABEL_SQL = labelled_sql(CLEAN_PARTNER_SQL, "partner_report_id")


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted-order codes of every categorical model input over the clean reports."""
    return category_codes(clean_reports(spark, tables_dir), SEVERITY_CATEGORIES)


# Code of every distinct value of each categorical input, in code-point order.
LABEL_ENCODE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, value, CAST(row_number() OVER (ORDER BY value) - 1 AS BIGINT) "
    f"AS code FROM (SELECT DISTINCT \"{c}\" AS value FROM ({CLEAN_REPORTS_SQL}))"
    for c in SEVERITY_CATEGORIES)


def _features_sql(categories) -> str:
    days = ("(VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), "
            "(5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) AS d(day_number, day)")
    joins, cols = [], []
    for i, c in enumerate(categories):
        joins.append(
            f"JOIN (SELECT value, row_number() OVER (ORDER BY value) - 1 AS code FROM "
            f"(SELECT DISTINCT \"{c}\" AS value FROM clean)) e{i} ON e{i}.value = r.\"{c}\"")
        cols.append(f"CAST(e{i}.code AS DOUBLE) AS \"{c}_encoded\"")
    return f"""
WITH clean AS ({CLEAN_REPORTS_SQL})
SELECT r.report_id, r.received_at, CAST({HOUR_SQL.replace('"Time"', 'r."Time"')} AS DOUBLE) AS hour,
       CAST(coalesce(d.day_number, 1) AS DOUBLE) AS day_number, {", ".join(cols)}
FROM clean r LEFT JOIN {days} ON d.day = r."Day_of_week" {" ".join(joins)}
"""


def area_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric inputs of the area-risk model for every clean report."""
    return feature_table(clean_reports(spark, tables_dir), AREA_CATEGORIES, KEY)


# Area-model inputs of every clean report.
AREA_FEATURES_SQL = _features_sql(AREA_CATEGORIES)


def severity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric inputs of the severity model for every clean report."""
    return feature_table(clean_reports(spark, tables_dir), SEVERITY_CATEGORIES, KEY)


# Severity-model inputs of every clean report.
SEVERITY_FEATURES_SQL = _features_sql(SEVERITY_CATEGORIES)


def stratified_split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and test rows per severity class of the seeded 80/20 stratified split."""
    labelled = label_severity(clean_reports(spark, tables_dir), SEVERITY).select(*KEY, "label")
    return split_counts(stratified_split(labelled, "label", KEY, 0.2, 42), "label").select(
        F.col("label").cast("int").alias("label"), "n_train", "n_test")
