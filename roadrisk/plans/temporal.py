"""Jobs about time: clock-time and day-name parsing, hourly and weekday patterns."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.functions import day_number as day_number_of
from roadrisk.functions import hour_from_prefix as prefix_hour
from roadrisk.functions import hour_of_day as clock_hour
from roadrisk.operators.frequency import frequencies, with_share
from roadrisk.operators.temporal import (
    hour_weekday_matrix as matrix_of,
    hourly_counts as counts_by_hour,
    hourly_counts_by_group,
    peak_hour as busiest_hour,
    peak_weekday as busiest_weekday,
    weekday_counts as counts_by_weekday,
)
from roadrisk.operators.labels import label_by_keywords
from roadrisk.plans.common import (
    CLEAN_REPORTS_SQL,
    HOUR_SQL,
    REPORTS_SQL,
    SEVERE_LABEL_SQL,
    clean_reports,
    require_columns,
    top_k_sql,
)
from roadrisk.plans.output import materialize, write_table
from roadrisk.session import run_folder
from roadrisk.sources.schemas import AREA, DAY, TIME
from roadrisk.sources.tables import read_reports

# The seven exact day names with their numbers, for the SQL statements of the results.
_DAYS_SQL = ("(VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'), "
             "(5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) AS d(day_number, day)")


def hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report with the hour of its clock time; bad times give hour 0."""
    reports = read_reports(spark, tables_dir)
    return reports.select("report_id", "received_at", TIME, clock_hour(TIME).alias("hour"))


# Hour of every report's clock time.
HOUR_OF_DAY_SQL = f'SELECT report_id, received_at, "Time", {HOUR_SQL} AS hour FROM ({REPORTS_SQL})'


def hour_from_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report with the whole number before the first colon of its clock time, else 0."""
    reports = read_reports(spark, tables_dir)
    return reports.select("report_id", "received_at", TIME, prefix_hour(TIME).alias("hour"))


# Whole number before the first colon, no range check.
HOUR_FROM_PREFIX_SQL = f"""
SELECT report_id, received_at, "Time",
       coalesce(CASE WHEN regexp_full_match(split_part("Time", ':', 1), '\\s*[+-]?[0-9]+\\s*')
                     THEN TRY_CAST(trim(split_part("Time", ':', 1), ' \t\n\r\f' || chr(11))
                                   AS BIGINT) END, 0) AS hour
FROM ({REPORTS_SQL})
"""


def day_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report with its weekday number; unrecognised names count as Monday."""
    reports = read_reports(spark, tables_dir)
    return reports.select("report_id", "received_at", DAY, day_number_of(DAY).alias("day_number"))


# Weekday number of every report's day name.
DAY_NUMBER_SQL = f"""
SELECT r.report_id, r.received_at, r."Day_of_week", CAST(coalesce(d.day_number, 1) AS BIGINT)
       AS day_number
FROM ({REPORTS_SQL}) r LEFT JOIN {_DAYS_SQL} ON d.day = r."Day_of_week"
"""


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reports per hour of day; bad times at hour 0."""
    return counts_by_hour(clean_reports(spark, tables_dir), TIME)


# Clean reports per hour.
HOURLY_COUNTS_SQL = f"""
SELECT {HOUR_SQL} AS hour, CAST(count(*) AS BIGINT) AS n FROM ({CLEAN_REPORTS_SQL}) GROUP BY 1
"""


def weekday_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reports per exact weekday name: seven rows, null for an absent day."""
    return counts_by_weekday(clean_reports(spark, tables_dir), DAY)


# Seven weekday rows with the count of exact names.
WEEKDAY_COUNTS_SQL = f"""
SELECT CAST(d.day_number AS BIGINT) AS day_number, d.day, c.n
FROM {_DAYS_SQL} LEFT JOIN (SELECT "Day_of_week" AS day, CAST(count(*) AS BIGINT) AS n
                            FROM ({CLEAN_REPORTS_SQL}) GROUP BY 1) c ON c.day = d.day
"""


def day_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reports per raw day label, unknown labels included, ranked."""
    return frequencies(clean_reports(spark, tables_dir), DAY)


# Clean reports per raw day label.
DAY_LABEL_COUNTS_SQL = top_k_sql(CLEAN_REPORTS_SQL, DAY, None)


def hour_weekday_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reports by hour and exact weekday name, zero filled, in long form."""
    return matrix_of(clean_reports(spark, tables_dir), TIME, DAY)


# Every occurring hour by every occurring exact day name.
HOUR_WEEKDAY_MATRIX_SQL = f"""
WITH clean AS (SELECT {HOUR_SQL} AS hour, "Day_of_week" AS day FROM ({CLEAN_REPORTS_SQL})),
     h AS (SELECT DISTINCT hour FROM clean),
     dd AS (SELECT DISTINCT d.day FROM {_DAYS_SQL} JOIN clean c ON c.day = d.day),
     c AS (SELECT hour, day, count(*) AS n FROM clean GROUP BY 1, 2)
SELECT h.hour, dd.day, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM h CROSS JOIN dd LEFT JOIN c ON c.hour = h.hour AND c.day = dd.day
"""


def peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest hour among clean reports; the earliest wins a tie."""
    return busiest_hour(clean_reports(spark, tables_dir), TIME)


# Busiest hour, ties to the smallest.
PEAK_HOUR_SQL = f"{HOURLY_COUNTS_SQL} ORDER BY n DESC, hour LIMIT 1"


def peak_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest exact weekday among clean reports; Monday first on a tie."""
    return busiest_weekday(clean_reports(spark, tables_dir), DAY)


# Busiest exact weekday, ties to the earlier day.
PEAK_WEEKDAY_SQL = f"""
SELECT day, n FROM ({WEEKDAY_COUNTS_SQL}) WHERE n IS NOT NULL ORDER BY n DESC, day_number LIMIT 1
"""


def hourly_counts_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reports per area and hour of day."""
    return hourly_counts_by_group(clean_reports(spark, tables_dir), AREA, TIME, "area")


# Clean reports per (area, hour).
HOURLY_COUNTS_BY_AREA_SQL = f"""
SELECT "Area_accident_occured" AS area, {HOUR_SQL} AS hour, CAST(count(*) AS BIGINT) AS n
FROM ({CLEAN_REPORTS_SQL}) GROUP BY 1, 2
"""


def temporal_analysis(clean: DataFrame, out_dir: str) -> DataFrame:
    """The time page over clean reports, written under ``out_dir``.

    ``result`` holds the clean reports per hour with ``pct`` of all clean rows; beside it are the
    weekday counts, the hour-by-weekday table and the peak hour and weekday. The reports are
    scanned once, into counts per (hour, raw day label), and every output is derived from them.
    """
    require_columns(clean, [TIME, DAY])
    cells = clean.groupBy(clock_hour(TIME).alias("hour"), F.col(DAY)).agg(
        F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = cells.agg(F.sum("n")).first()[0] or 0
        hourly = with_share(counts_by_hour(cells, weight="n", hour_col="hour"), total)
        hourly = materialize(hourly.select("hour", "n", "pct"), os.path.join(out_dir, "result"))
        write_table(counts_by_weekday(cells, DAY, weight="n"),
                    os.path.join(out_dir, "weekday_counts"))
        write_table(matrix_of(cells, day_col=DAY, weight="n", hour_col="hour"),
                    os.path.join(out_dir, "hour_weekday_matrix"))
        write_table(busiest_hour(cells, weight="n", hour_col="hour"),
                    os.path.join(out_dir, "peak_hour"))
        write_table(busiest_weekday(cells, DAY, weight="n"), os.path.join(out_dir, "peak_weekday"))
    finally:
        cells.unpersist()
    return hourly


def temporal_analysis_page(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """The time page as one job over the clean police reports."""
    out = out_dir or run_folder(spark, "temporal_analysis_page")
    return temporal_analysis(clean_reports(spark, tables_dir), out)


# Clean reports per hour with share.
TEMPORAL_ANALYSIS_PAGE_SQL = f"""
SELECT hour, n, 100.0 * n / sum(n) OVER () AS pct FROM ({HOURLY_COUNTS_SQL})
"""


def severity_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reports and the share of severe ones (keyword label) per hour of day."""
    labelled = label_by_keywords(clean_reports(spark, tables_dir), "Accident_severity")
    rates = labelled.groupBy(clock_hour(TIME).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").cast("long").alias("n_severe"))
    return rates.withColumn("severe_pct", F.col("n_severe") * F.lit(100.0) / F.col("n"))


# Clean reports and severe share per hour.
SEVERITY_BY_HOUR_SQL = f"""
SELECT {HOUR_SQL} AS hour, CAST(count(*) AS BIGINT) AS n,
       CAST(sum({SEVERE_LABEL_SQL}) AS BIGINT) AS n_severe,
       100.0 * sum({SEVERE_LABEL_SQL}) / count(*) AS severe_pct
FROM ({CLEAN_REPORTS_SQL}) GROUP BY 1
"""
