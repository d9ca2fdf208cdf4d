"""Jobs about accident areas: busiest areas, the risk threshold and high-risk labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators.frequency import approx_top_values, one_row, top_values
from roadrisk.operators.labels import label_severity
from roadrisk.operators.risk import (
    group_size_buckets,
    group_statistics,
    high_risk_groups,
    high_risk_of,
    label_high_risk,
    risk_summary as summary_of,
    risk_threshold as threshold_for,
    threshold_of,
)
from roadrisk.plans.common import (
    CLEAN_PARTNER_SQL,
    CLEAN_REPORTS_SQL,
    clean_partner_reports,
    clean_reports,
    top_k_sql,
)
from roadrisk.plans.severity import labelled_sql
from roadrisk.sources.schemas import AREA, SEVERITY


def top_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty areas with the most clean reports, ranked."""
    return top_values(clean_reports(spark, tables_dir), AREA, 20)


# Twenty busiest areas.
TOP_AREAS_SQL = top_k_sql(CLEAN_REPORTS_SQL, AREA, 20)


def risk_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interpolated 0.7 quantile of the top-20 area counts."""
    return threshold_for(clean_reports(spark, tables_dir), AREA, 0.7, 20)


# The 0.7 quantile of the top-20 area counts, interpolated.
RISK_THRESHOLD_SQL = f"""
SELECT quantile_cont(CAST(n AS DOUBLE), 0.7) AS threshold
FROM ({top_k_sql(CLEAN_REPORTS_SQL, AREA, 20)})
"""


def high_risk_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-20 areas whose count reaches the risk threshold: ``value, n``."""
    return high_risk_groups(clean_reports(spark, tables_dir), AREA, 0.7, 20)


# Top-20 areas with count at least the threshold.
HIGH_RISK_AREAS_SQL = f"""
SELECT value, n FROM ({top_k_sql(CLEAN_REPORTS_SQL, AREA, 20)})
WHERE n >= ({RISK_THRESHOLD_SQL})
"""


def high_risk_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean report labelled 1 when its area is high-risk, else 0."""
    labelled = label_high_risk(clean_reports(spark, tables_dir), AREA, 0.7, 20)
    return labelled.select("report_id", "received_at", AREA, "label")


# Clean reports with the high-risk area label.
HIGH_RISK_LABEL_SQL = f"""
SELECT report_id, received_at, "Area_accident_occured",
       CAST(CASE WHEN "Area_accident_occured" IN (SELECT value FROM ({HIGH_RISK_AREAS_SQL}))
                 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM ({CLEAN_REPORTS_SQL})
"""


def risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of areas, number of high-risk areas and the threshold, in one row."""
    return summary_of(clean_reports(spark, tables_dir), AREA, 0.7, 20)


# Areas, high-risk areas and threshold.
RISK_SUMMARY_SQL = f"""
SELECT CAST((SELECT count(DISTINCT "Area_accident_occured") FROM ({CLEAN_REPORTS_SQL})) AS BIGINT)
         AS n_areas,
       CAST((SELECT count(*) FROM ({HIGH_RISK_AREAS_SQL})) AS BIGINT) AS n_high_risk,
       ({RISK_THRESHOLD_SQL}) AS threshold
"""


def area_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas, clean reports and mean reports per area over all areas."""
    return group_statistics(clean_reports(spark, tables_dir), AREA)


# Areas, rows and mean rows per area.
AREA_STATISTICS_SQL = f"""
SELECT CAST(count(DISTINCT "Area_accident_occured") AS BIGINT) AS n_groups,
       CAST(count(*) AS BIGINT) AS n_rows,
       CASE WHEN count(DISTINCT "Area_accident_occured") = 0 THEN NULL
            ELSE count(*) / count(DISTINCT "Area_accident_occured") END AS mean_per_group
FROM ({CLEAN_REPORTS_SQL})
"""


def area_size_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the twenty busiest areas have 1, 2 to 5, and over 5 clean reports."""
    return group_size_buckets(clean_reports(spark, tables_dir), AREA, 20)


# Size buckets of the twenty busiest areas.
AREA_SIZE_BUCKETS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS n_one,
       CAST(count(*) FILTER (WHERE n BETWEEN 2 AND 5) AS BIGINT) AS n_two_to_five,
       CAST(count(*) FILTER (WHERE n > 5) AS BIGINT) AS n_over_five
FROM ({top_k_sql(CLEAN_REPORTS_SQL, AREA, 20)})
"""


def approx_risk_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk threshold and high-risk count from approximate area counts.

    The counts come from one bounded sketch (see ``approx_top_values``), whatever the table's size.
    """
    estimates = approx_top_values(clean_reports(spark, tables_dir), AREA, 20, capacity=100_000)
    counts = estimates.select("value", F.col("n_est").alias("n"))
    thr = threshold_of(counts, 0.7, 20).select(F.col("threshold").alias("threshold_est"))
    high = high_risk_of(counts, 0.7, 20).agg(
        F.count(F.lit(1)).cast("long").alias("n_high_risk_est"))
    return one_row(thr, high).select(
        "threshold_est", F.coalesce("n_high_risk_est", F.lit(0)).cast("long").alias(
            "n_high_risk_est"))


def merged_high_risk_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-risk areas over both agencies' clean reports: ``value, n, n_police, n_partner``."""
    police = clean_reports(spark, tables_dir).select(F.col(AREA), F.lit(1).alias("__police"))
    partner = clean_partner_reports(spark, tables_dir).select(F.col(AREA),
                                                              F.lit(0).alias("__police"))
    both = police.unionByName(partner)
    counts = (both.where(F.col(AREA).isNotNull()).groupBy(F.col(AREA).alias("value"))
              .agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.col("__police") == 1).cast("long").alias("n_police"),
                   F.count_if(F.col("__police") == 0).cast("long").alias("n_partner")))
    return high_risk_of(counts, 0.7, 20).select("value", "n", "n_police", "n_partner")


# High-risk areas over both feeds.
MERGED_HIGH_RISK_AREAS_SQL = f"""
WITH both_feeds AS (
  SELECT "Area_accident_occured" AS area, 1 AS police FROM ({CLEAN_REPORTS_SQL})
  UNION ALL SELECT "Area_accident_occured", 0 FROM ({CLEAN_PARTNER_SQL})),
counts AS (
  SELECT area AS value, CAST(count(*) AS BIGINT) AS n,
         CAST(count(*) FILTER (WHERE police = 1) AS BIGINT) AS n_police,
         CAST(count(*) FILTER (WHERE police = 0) AS BIGINT) AS n_partner,
         row_number() OVER (ORDER BY count(*) DESC, area) AS rank
  FROM both_feeds WHERE area IS NOT NULL GROUP BY area),
top AS (SELECT * FROM counts WHERE rank <= 20)
SELECT value, n, n_police, n_partner FROM top
WHERE n >= (SELECT quantile_cont(CAST(n AS DOUBLE), 0.7) FROM top)
"""


def casualties_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reports, total casualties and mean casualties per report for every area."""
    clean = clean_reports(spark, tables_dir)
    return clean.groupBy(F.col(AREA).alias("area")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("Number_of_casualties").cast("long").alias("casualties"),
        F.avg("Number_of_casualties").alias("mean_casualties"))


# Casualties per area among clean reports.
CASUALTIES_BY_AREA_SQL = f"""
SELECT "Area_accident_occured" AS area, CAST(count(*) AS BIGINT) AS n,
       CAST(sum("Number_of_casualties") AS BIGINT) AS casualties,
       avg("Number_of_casualties") AS mean_casualties
FROM ({CLEAN_REPORTS_SQL}) GROUP BY 1
"""


def severity_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reports and the share of severe ones for every area."""
    labelled = label_severity(clean_reports(spark, tables_dir), SEVERITY)
    rates = labelled.groupBy(F.col(AREA).alias("area")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").cast("long").alias("n_severe"))
    return rates.withColumn("severe_share", F.col("n_severe") / F.col("n"))


# Clean reports and severe share per area.
SEVERITY_BY_AREA_SQL = f"""
SELECT area, CAST(count(*) AS BIGINT) AS n, CAST(sum(label) AS BIGINT) AS n_severe,
       sum(label) / count(*) AS severe_share
FROM ({labelled_sql(CLEAN_REPORTS_SQL, f'"{AREA}" AS area')}) GROUP BY 1
"""


def area_risk_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reports per month for each of the twenty busiest areas: ``area, month, n``.

    Every month from the first to the last accident of any area has a row, with 0 if the area had
    none. Reports are counted once per area and month; areas and months come from those counts.
    """
    counts = clean_reports(spark, tables_dir).groupBy(
        F.col(AREA).alias("area"), F.trunc("accident_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"))
    busiest = top_values(counts, "area", 20, weight="n").select(F.col("value").alias("area"))
    span = counts.agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    # At most twenty areas by the months of the span.
    return busiest.crossJoin(span).join(counts, ["area", "month"], "left").select(
        "area", "month", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


# Clean reports per month in the twenty busiest areas, months without any included.
AREA_RISK_TREND_SQL = f"""
WITH clean AS ({CLEAN_REPORTS_SQL}),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(accident_date)), max(accident_date),
                                     INTERVAL 1 MONTH)) AS DATE) AS month FROM clean)
SELECT area, month, CAST(count(clean.report_id) AS BIGINT) AS n
FROM (SELECT value AS area FROM ({top_k_sql(CLEAN_REPORTS_SQL, AREA, 20)})) CROSS JOIN months
LEFT JOIN clean ON clean."{AREA}" = area AND date_trunc('month', accident_date) = month
GROUP BY 1, 2
"""
