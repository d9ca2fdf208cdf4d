"""Jobs about accident causes: rankings, shares, keyword categories and first sightings."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.functions import keyword_category
from roadrisk.operators.frequency import (
    approx_top_values,
    first_seen,
    rank_counts,
    top_share,
    top_values,
    top_values_per_group,
    value_counts,
    with_share,
)
from roadrisk.operators.labels import label_by_keywords
from roadrisk.plans.common import (
    CAUSE_CATEGORY_SQL,
    CLEAN_REPORTS_SQL,
    REPORTS_SQL,
    SEVERE_LABEL_SQL,
    arrival_order,
    clean_reports,
    require_columns,
    top_k_sql,
)
from roadrisk.plans.output import materialize, write_table
from roadrisk.session import run_folder
from roadrisk.sources.schemas import AREA, CAUSE
from roadrisk.sources.tables import read_reports


def top_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent raw causes among clean reports: ``value, n, rank``."""
    return top_values(clean_reports(spark, tables_dir), CAUSE, 10)


# The ten most frequent raw causes among clean reports.
TOP_CAUSES_SQL = top_k_sql(CLEAN_REPORTS_SQL, CAUSE, 10)


def most_common_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent raw cause and its count, ``value, n``; no row on empty input."""
    return top_values(clean_reports(spark, tables_dir), CAUSE, 1).select("value", "n")


# The single most frequent cause among clean reports, ties to the smallest value.
MOST_COMMON_CAUSE_SQL = f"SELECT value, n FROM ({top_k_sql(CLEAN_REPORTS_SQL, CAUSE, 1)})"


def top_causes_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all clean reports whose cause is one of the five most frequent."""
    return top_share(clean_reports(spark, tables_dir), CAUSE, 5)


# Sum of the five largest cause counts against all clean rows.
TOP_CAUSES_SHARE_SQL = f"""
SELECT n_top, n_total, CASE WHEN n_total = 0 THEN NULL ELSE 100.0 * n_top / n_total END AS pct
FROM (SELECT CAST(coalesce((SELECT sum(n) FROM ({top_k_sql(CLEAN_REPORTS_SQL, CAUSE, 5)})), 0)
                  AS BIGINT) AS n_top,
             CAST((SELECT count(*) FROM ({CLEAN_REPORTS_SQL})) AS BIGINT) AS n_total)
"""


def cause_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report with the keyword category of its cause text."""
    reports = read_reports(spark, tables_dir)
    return reports.select("report_id", "received_at", CAUSE,
                          keyword_category(CAUSE).alias("category"))


# Keyword category of every report's cause.
CAUSE_CATEGORY_QUERY_SQL = f"""
SELECT report_id, received_at, "Cause_of_accident", {CAUSE_CATEGORY_SQL} AS category
FROM ({REPORTS_SQL})
"""


def cause_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reports per keyword cause category, with share and rank."""
    counts = value_counts(clean_reports(spark, tables_dir), keyword_category(CAUSE), "category")
    ranked = rank_counts(counts, "category")  # every report has a category, five at most
    total = F.sum("n").over(Window.partitionBy())
    return ranked.withColumn("pct", F.col("n") * F.lit(100.0) / total).select("category", "n", "pct", "rank")


# Clean reports per cause category.
CAUSE_CATEGORY_COUNTS_SQL = f"""
SELECT category, CAST(count(*) AS BIGINT) AS n,
       100.0 * count(*) / sum(count(*)) OVER () AS pct,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS rank
FROM (SELECT {CAUSE_CATEGORY_SQL} AS category FROM ({CLEAN_REPORTS_SQL}))
GROUP BY category
"""


def first_seen_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five distinct causes in arrival order, numbered from 0, with their category."""
    clean = clean_reports(spark, tables_dir)
    firsts = first_seen(clean, CAUSE, arrival_order(clean), 5)
    return firsts.select("position", "value", keyword_category("value").alias("category"))


# First five distinct causes by (received_at, report_id) among clean rows.
FIRST_SEEN_CAUSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY first_at, first_id, value) - 1 AS INTEGER) AS position,
       value, {CAUSE_CATEGORY_SQL.replace('"Cause_of_accident"', 'value')} AS category
FROM (SELECT "Cause_of_accident" AS value, received_at AS first_at, report_id AS first_id,
             row_number() OVER (PARTITION BY "Cause_of_accident"
                                ORDER BY received_at, report_id) AS rn
      FROM ({CLEAN_REPORTS_SQL}))
WHERE rn = 1
ORDER BY first_at, first_id, value LIMIT 5
"""


def top_causes_per_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area's three most frequent raw causes: ``area, value, n, rank``."""
    return top_values_per_group(clean_reports(spark, tables_dir), AREA, CAUSE, 3,
                                group_name="area")


# Top three causes per area among clean rows.
TOP_CAUSES_PER_AREA_SQL = f"""
SELECT area, value, n, rank FROM (
  SELECT "Area_accident_occured" AS area, "Cause_of_accident" AS value,
         CAST(count(*) AS BIGINT) AS n,
         CAST(row_number() OVER (PARTITION BY "Area_accident_occured"
                                 ORDER BY count(*) DESC, "Cause_of_accident") AS INTEGER) AS rank
  FROM ({CLEAN_REPORTS_SQL}) GROUP BY 1, 2) WHERE rank <= 3
"""


def approx_top_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ten most frequent causes, ``value, n_est``, with count error under 0.1%."""
    return approx_top_values(clean_reports(spark, tables_dir), CAUSE, 10)


def cause_summary(clean: DataFrame) -> DataFrame:
    """One row per cause: ``value, n`` and ``first_seen``, its earliest place in ``arrival_order``.

    One scan with map-side combining; every result of the causes page is derived from it.
    """
    return clean.groupBy(F.col(CAUSE).alias("value")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*arrival_order(clean))).alias("first_seen"))


def cause_analysis(clean: DataFrame, out_dir: str) -> DataFrame:
    """The causes page over clean reports, written under ``out_dir``.

    ``result`` holds the ten most frequent causes with ``pct`` of all clean rows and their
    keyword ``category``; beside it are the most common cause, the top-five share and the first
    five causes seen. The reports are scanned once, into the per-cause summary.
    """
    require_columns(clean, [CAUSE])
    summary = cause_summary(clean).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = summary.agg(F.sum("n")).first()[0] or 0
        top = with_share(top_values(summary, "value", 10, weight="n"), total).withColumn(
            "category", keyword_category("value"))
        top = materialize(top.select("value", "n", "rank", "pct", "category"),
                          os.path.join(out_dir, "result"))
        write_table(top.where(F.col("rank") == 1).select("value", "n"),
                    os.path.join(out_dir, "most_common_cause"))
        write_table(top_share(summary, "value", 5, weight="n"),
                    os.path.join(out_dir, "top_causes_share"))
        known = summary.where(F.col("value").isNotNull())
        firsts = known.orderBy("first_seen", "value").limit(5).select(
            (F.row_number().over(Window.orderBy("first_seen", "value")) - 1).cast("int")
            .alias("position"), "value", keyword_category("value").alias("category"))
        write_table(firsts, os.path.join(out_dir, "first_seen_causes"))
    finally:
        summary.unpersist()
    return top


def cause_analysis_page(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """The causes page as one job over the clean police reports."""
    out = out_dir or run_folder(spark, "cause_analysis_page")
    return cause_analysis(clean_reports(spark, tables_dir), out)


# Ten most frequent causes with share of all clean rows and keyword category.
CAUSE_ANALYSIS_PAGE_SQL = f"""
SELECT t.value, t.n, t.rank,
       100.0 * t.n / (SELECT count(*) FROM ({CLEAN_REPORTS_SQL})) AS pct,
       {CAUSE_CATEGORY_SQL.replace('"Cause_of_accident"', 't.value')} AS category
FROM ({top_k_sql(CLEAN_REPORTS_SQL, CAUSE, 10)}) t
"""


def severity_by_cause_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reports and the share of severe ones (keyword label) per keyword cause category."""
    labelled = label_by_keywords(clean_reports(spark, tables_dir), "Accident_severity")
    rates = labelled.groupBy(keyword_category(CAUSE).alias("category")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").cast("long").alias("n_severe"))
    return rates.withColumn("severe_pct", F.col("n_severe") * F.lit(100.0) / F.col("n"))


# Clean reports and severe share per cause category.
SEVERITY_BY_CAUSE_CATEGORY_SQL = f"""
SELECT {CAUSE_CATEGORY_SQL} AS category, CAST(count(*) AS BIGINT) AS n,
       CAST(sum({SEVERE_LABEL_SQL}) AS BIGINT) AS n_severe,
       100.0 * sum({SEVERE_LABEL_SQL}) / count(*) AS severe_pct
FROM ({CLEAN_REPORTS_SQL}) GROUP BY 1
"""
