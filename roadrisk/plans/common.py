"""Inputs shared by the named jobs, and SQL fragments their SQL statements reuse.

Every job takes a ``SparkSession`` and the folder holding the ``<table>.parquet`` files. The SQL
constants state the same results in plain SQL over views named after the tables; the tests run
them with DuckDB and compare.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from roadrisk.operators.cleaning import drop_incomplete
from roadrisk.sources.schemas import ACCIDENT_REPORTS, PARTNER_REPORTS
from roadrisk.sources.tables import read_partner_reports, read_reports


def clean_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Police reports with no null in any of their columns; repeats and amendments kept."""
    return drop_incomplete(read_reports(spark, tables_dir))


def clean_partner_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner reports with no null in any of their columns; repeats kept."""
    return drop_incomplete(read_partner_reports(spark, tables_dir))


def arrival_order(df: DataFrame) -> tuple[str, ...]:
    """The columns that put the records of ``df`` in order.

    Reports go by arrival time and id, uploaded records by upload and line. Records with neither
    have no order of their own; all their columns together give one that is always the same.
    """
    for order in (("received_at", "report_id"), ("upload_id", "line_no")):
        if set(order) <= set(df.columns):
            return order
    return tuple(df.columns)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` that names those of ``columns`` that ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def _all_filled(names) -> str:
    return " AND ".join(f'"{n}" IS NOT NULL' for n in names)


# The tables with arrival times as plain UTC timestamps, as Spark returns them.
REPORTS_SQL = ("SELECT * REPLACE (timezone('UTC', received_at) AS received_at) "
               "FROM accident_reports")
PARTNER_SQL = ("SELECT * REPLACE (timezone('UTC', received_at) AS received_at) "
               "FROM partner_reports")

# Clean police reports: rows of accident_reports with no null in any column.
CLEAN_REPORTS_SQL = (
    f"SELECT * FROM ({REPORTS_SQL}) WHERE " + _all_filled(ACCIDENT_REPORTS.fieldNames()))

# Clean partner reports: rows of partner_reports with no null in any column.
CLEAN_PARTNER_SQL = (
    f"SELECT * FROM ({PARTNER_SQL}) WHERE " + _all_filled(PARTNER_REPORTS.fieldNames()))

# Hour of day of "Time": the hour of a full H:M:S clock text, else 0.
HOUR_SQL = (
    "CASE WHEN regexp_full_match(\"Time\", '([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]') "
    "THEN CAST(regexp_extract(\"Time\", '^([0-9]+):', 1) AS BIGINT) ELSE 0 END")

# Whether "Accident_severity" is a decimal number in full.
IS_NUMBER_SQL = (
    "coalesce(regexp_full_match(\"Accident_severity\", "
    "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'), false)")

# Keyword category of "Cause_of_accident".
CAUSE_CATEGORY_SQL = (
    "CASE WHEN contains(lower(\"Cause_of_accident\"), 'speed') THEN 'Speeding' "
    "WHEN contains(lower(\"Cause_of_accident\"), 'drunk') "
    "OR contains(lower(\"Cause_of_accident\"), 'alcohol') THEN 'Drunk Driving' "
    "WHEN contains(lower(\"Cause_of_accident\"), 'distract') THEN 'Distracted Driving' "
    "WHEN contains(lower(\"Cause_of_accident\"), 'weather') THEN 'Weather' "
    "ELSE 'Other' END")

# Severity keyword label of "Accident_severity".
SEVERE_LABEL_SQL = (
    "CAST(coalesce(contains(lower(\"Accident_severity\"), 'fatal') "
    "OR contains(lower(\"Accident_severity\"), 'serious') "
    "OR contains(lower(\"Accident_severity\"), 'severe') "
    "OR contains(lower(\"Accident_severity\"), 'major') "
    "OR contains(lower(\"Accident_severity\"), 'high'), false) AS INTEGER)")


def top_k_sql(source: str, col: str, k: int | None, value: str = "value") -> str:
    """SQL ranking the non-null values of ``col`` in ``source`` by count, ties by value."""
    limit = f" WHERE rank <= {k}" if k is not None else ""
    return (
        f"SELECT {value}, n, rank FROM (SELECT \"{col}\" AS {value}, CAST(count(*) AS BIGINT) AS n, "
        f"CAST(row_number() OVER (ORDER BY count(*) DESC, \"{col}\") AS INTEGER) AS rank "
        f"FROM ({source}) WHERE \"{col}\" IS NOT NULL GROUP BY \"{col}\"){limit}")
