"""Jobs that load, clean and profile the report tables (the overview page)."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions import is_number, parse_number
from roadrisk.operators.cleaning import complete_row, drop_incomplete, table_shapes
from roadrisk.operators.frequency import frequencies
from roadrisk.operators.profiling import (
    approx_distinct,
    column_types as schema_types,
    distinct_count,
    missing_profile as null_profile,
    numeric_or_category_summary,
    preview as first_rows,
)
from roadrisk.plans.common import (
    CLEAN_PARTNER_SQL,
    CLEAN_REPORTS_SQL,
    IS_NUMBER_SQL,
    arrival_order,
    clean_partner_reports,
    clean_reports,
    top_k_sql,
)
from roadrisk.plans.output import materialize, write_table
from roadrisk.session import run_folder
from roadrisk.sources.schemas import ACCIDENT_REPORTS, AREA, RECORD_COLUMNS, SEVERITY
from roadrisk.sources.tables import read_reports, read_table, table_path

TABLE_NAMES = ("accident_reports", "partner_reports", "incoming_reports", "upload_lines")


def drop_incomplete_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean police reports, all 17 columns, each row as often as in the input."""
    return clean_reports(spark, tables_dir)


# Clean police reports.
DROP_INCOMPLETE_SQL = CLEAN_REPORTS_SQL


def load_and_clean(raw: DataFrame, clean_path: str) -> DataFrame:
    """Write the clean rows of ``raw`` to ``clean_path`` and report the shape before and after.

    Only the write reads every column. The two row counts read no columns, so Parquet answers
    them from file metadata: the raw count from the input, the clean count from the written
    table.
    """
    spark = raw.sparkSession
    write_table(drop_incomplete(raw), clean_path)
    n_raw = raw.count()
    n_clean = spark.read.parquet(clean_path).count()
    return spark.createDataFrame([(n_raw, n_clean, len(raw.columns))],
                                 "n_rows_raw bigint, n_rows_clean bigint, n_columns bigint")


def load_and_clean_reports(spark: SparkSession, tables_dir: str,
                           clean_path: str | None = None) -> DataFrame:
    """Clean the police reports into a table of their own; one row of counts before and after."""
    path = clean_path or os.path.join(run_folder(spark, "load_and_clean_reports"), "clean")
    return load_and_clean(read_reports(spark, tables_dir), path)


# Rows before and after cleaning, and the column count.
LOAD_AND_CLEAN_REPORTS_SQL = f"""
SELECT CAST((SELECT count(*) FROM accident_reports) AS BIGINT) AS n_rows_raw,
       CAST((SELECT count(*) FROM ({CLEAN_REPORTS_SQL})) AS BIGINT) AS n_rows_clean,
       CAST(17 AS BIGINT) AS n_columns
"""


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of each report table."""
    return table_shapes({name: read_table(spark, tables_dir, name) for name in TABLE_NAMES})


# Row and column counts of the four report tables.
TABLE_SHAPE_SQL = """
SELECT 'accident_reports' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(17 AS BIGINT) AS n_columns FROM accident_reports
UNION ALL SELECT 'partner_reports', count(*), 18 FROM partner_reports
UNION ALL SELECT 'incoming_reports', count(*), 16 FROM incoming_reports
UNION ALL SELECT 'upload_lines', count(*), 5 FROM upload_lines
"""


def distinct_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct areas among clean reports."""
    return distinct_count(clean_reports(spark, tables_dir), AREA)


# Distinct areas among clean reports.
DISTINCT_AREAS_SQL = f"""
SELECT CAST(count(DISTINCT "Area_accident_occured") AS BIGINT) AS n_distinct
FROM ({CLEAN_REPORTS_SQL})
"""


def severity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean severity if any clean value is numeric, else the number of severity categories."""
    return numeric_or_category_summary(clean_reports(spark, tables_dir), SEVERITY)


def _summary_sql(source: str) -> str:
    return f"""
SELECT CASE WHEN n_num > 0 THEN 'numeric' ELSE 'categorical' END AS kind,
       CASE WHEN n_num > 0 THEN mean_num END AS mean, n_categories
FROM (SELECT count(*) FILTER (WHERE {IS_NUMBER_SQL}) AS n_num,
             avg(CASE WHEN {IS_NUMBER_SQL} THEN CAST("Accident_severity" AS DOUBLE) END)
               AS mean_num,
             CAST(count(DISTINCT "Accident_severity") AS BIGINT) AS n_categories
      FROM ({source}))
"""


# Severity summary of clean police reports.
SEVERITY_SUMMARY_SQL = _summary_sql(CLEAN_REPORTS_SQL)


def partner_severity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same summary over the partner feed's severity scores."""
    return numeric_or_category_summary(clean_partner_reports(spark, tables_dir), SEVERITY)


# Severity summary of clean partner reports.
PARTNER_SEVERITY_SUMMARY_SQL = _summary_sql(CLEAN_PARTNER_SQL)


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten clean reports in arrival order, numbered from 1."""
    clean = clean_reports(spark, tables_dir)
    return first_rows(clean, arrival_order(clean), 10)


# First ten clean reports by (received_at, report_id).
PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY received_at, report_id) AS INTEGER) AS position, *
FROM ({CLEAN_REPORTS_SQL}) ORDER BY received_at, report_id LIMIT 10
"""


def column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name and Spark type of each column of the police report table."""
    return schema_types(spark.read.parquet(table_path(tables_dir, "accident_reports")))


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and percentage per column of the raw police reports."""
    return null_profile(read_reports(spark, tables_dir))


# Null count and share per column of the raw police reports.
MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) "
    f"AS n_missing, CASE WHEN count(*) = 0 THEN NULL ELSE round_even(CAST(count(*) FILTER "
    f"(WHERE \"{c}\" IS NULL) AS DOUBLE) * 100 / count(*), 2) END AS pct_missing "
    f"FROM accident_reports" for c in ACCIDENT_REPORTS.fieldNames())


def approx_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct values of each record column of the raw police reports."""
    return approx_distinct(read_reports(spark, tables_dir), RECORD_COLUMNS)


def severity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reports per raw severity value, ranked."""
    return frequencies(clean_reports(spark, tables_dir), SEVERITY)


# Clean reports per raw severity value.
SEVERITY_DISTRIBUTION_SQL = top_k_sql(CLEAN_REPORTS_SQL, SEVERITY, None)


def data_overview(raw: DataFrame, clean: DataFrame, out_dir: str) -> DataFrame:
    """The overview page, written under ``out_dir``.

    ``result`` is one row: ``n_rows`` and ``n_columns`` of the clean table, its distinct areas
    and the severity summary. Beside it are the ten-row preview, the column types and the
    missing-value profile of the raw table. One grouping of the raw table by area and severity
    yields both the clean-table figures (rows are tested for completeness inside the aggregate)
    and the null counts of every column; the preview is a per-partition top ten of ``clean``.
    """
    spark = raw.sparkSession
    ok = complete_row(raw)
    # Figures about a column that the table lacks are null.
    area, sev = (F.col(c) if c in raw.columns else F.lit(None).cast("string")
                 for c in (AREA, SEVERITY))
    counts = {"__rows": F.count(F.lit(1)), "n_rows": F.count_if(ok),
              "n_numeric": F.count_if(ok & is_number(sev)),
              **{f"__null_{i}": F.count_if(F.col(c).isNull()) for i, c in enumerate(raw.columns)}}
    groups = raw.groupBy(F.when(ok, area).alias("area"), F.when(ok, sev).alias("severity")).agg(
        F.sum(F.when(ok, parse_number(sev))).alias("total"),
        *[count.alias(name) for name, count in counts.items()])
    row = groups.agg(
        F.count_distinct("area").alias("n_areas"),
        F.count_distinct("severity").alias("n_categories"),
        F.try_divide(F.sum("total"), F.sum("n_numeric")).alias("mean"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts],
    ).first()
    has_area, has_severity = AREA in raw.columns, SEVERITY in raw.columns
    numeric = row["n_numeric"] > 0
    kind = "numeric" if numeric else "categorical"
    result = spark.createDataFrame(
        [(row["n_rows"], len(clean.columns), row["n_areas"] if has_area else None,
          kind if has_severity else None, row["mean"] if numeric else None,
          row["n_categories"] if has_severity else None)],
        "n_rows bigint, n_columns bigint, n_areas bigint, severity_kind string, "
        "severity_mean double, n_severity_categories bigint")
    nulls = [(c, row[f"__null_{i}"]) for i, c in enumerate(raw.columns)]
    profile = spark.createDataFrame(
        [(c, n, _pct(n, row["__rows"])) for c, n in nulls],
        "column_name string, n_missing bigint, pct_missing double")
    write_table(first_rows(clean, arrival_order(clean), 10), os.path.join(out_dir, "preview"))
    write_table(schema_types(raw), os.path.join(out_dir, "column_types"))
    write_table(profile, os.path.join(out_dir, "missing_profile"))
    return materialize(result, os.path.join(out_dir, "result"))


def _pct(n: int, total: int) -> float | None:
    """``100 * n / total`` rounded to two decimals, ties to even; None when ``total`` is 0."""
    if not total:
        return None
    return float((Decimal(n) * 100 / Decimal(total)).quantize(Decimal("0.01"), ROUND_HALF_EVEN))


def data_overview_page(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """The overview page as one job over the police reports."""
    raw = read_reports(spark, tables_dir)
    out = out_dir or run_folder(spark, "data_overview_page")
    return data_overview(raw, drop_incomplete(raw), out)


# Overview of clean police reports.
DATA_OVERVIEW_PAGE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(17 AS BIGINT) AS n_columns,
       CAST(count(DISTINCT "Area_accident_occured") AS BIGINT) AS n_areas,
       CASE WHEN count(*) FILTER (WHERE {IS_NUMBER_SQL}) > 0 THEN 'numeric'
            ELSE 'categorical' END AS severity_kind,
       avg(CASE WHEN {IS_NUMBER_SQL} THEN CAST("Accident_severity" AS DOUBLE) END)
         AS severity_mean,
       CAST(count(DISTINCT "Accident_severity") AS BIGINT) AS n_severity_categories
FROM ({CLEAN_REPORTS_SQL})
"""
