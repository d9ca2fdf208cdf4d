"""Jobs that curate report versions and combine the two agencies' feeds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.operators.versions import (
    COMMON_COLUMNS,
    latest_versions,
    merge_feeds,
)
from roadrisk.plans.common import PARTNER_SQL, REPORTS_SQL
from roadrisk.plans.output import exists, write_table
from roadrisk.session import run_folder
from roadrisk.sources.schemas import ACCIDENT_REPORTS
from roadrisk.sources.tables import read_partner_reports, read_reports


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The current version of every report in the table of versions at ``path``."""
    return latest_versions(spark.read.schema(ACCIDENT_REPORTS).parquet(path))


def merge_into_curated(batch: DataFrame, path: str) -> DataFrame:
    """Upsert a batch of report versions into the curated table at ``path`` and return the table.

    The batch's newest versions are appended, so the cost follows the batch. Which version is current
    is decided on reading: batches may come in any order, or again after a failure. A first batch is
    the table as it is.
    """
    spark = batch.sparkSession
    first = not exists(spark, path)
    rows = latest_versions(batch.select(*ACCIDENT_REPORTS.fieldNames()))
    write_table(rows, path, mode="append")
    return spark.read.schema(ACCIDENT_REPORTS).parquet(path) if first else read_curated(spark, path)


def curate_report_versions(spark: SparkSession, tables_dir: str,
                           curated_path: str | None = None) -> DataFrame:
    """Merge all police report versions into the curated one-row-per-report table."""
    path = curated_path or os.path.join(run_folder(spark, "curate_report_versions"), "curated")
    return merge_into_curated(read_reports(spark, tables_dir), path)


# The latest version of every report.
CURATE_REPORT_VERSIONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY received_at DESC) AS rn
  FROM ({REPORTS_SQL})) WHERE rn = 1
"""


def merge_partner_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The police and partner feeds as one current table tagged by source."""
    return merge_feeds(read_reports(spark, tables_dir), read_partner_reports(spark, tables_dir))


_COMMON_SQL = ", ".join(f'"{c}"' for c in COMMON_COLUMNS)

# Latest version per source and id over both feeds.
MERGE_PARTNER_FEED_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source, source_id ORDER BY received_at DESC) AS rn
  FROM (SELECT 'police' AS source, report_id AS source_id, CAST(NULL AS VARCHAR) AS agency,
               {_COMMON_SQL} FROM ({REPORTS_SQL})
        UNION ALL
        SELECT 'partner', partner_report_id, agency, {_COMMON_SQL} FROM ({PARTNER_SQL})))
WHERE rn = 1
"""


# Reports per accident day and area, each report under its latest version.
DAILY_AREA_COUNTS_SQL = f"""
SELECT accident_date, "Area_accident_occured" AS area, CAST(count(*) AS BIGINT) AS n
FROM ({CURATE_REPORT_VERSIONS_SQL})
WHERE accident_date IS NOT NULL AND "Area_accident_occured" IS NOT NULL
GROUP BY 1, 2
"""


def late_report_share(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Share of reports arriving more than ``days`` days after the accident, per feed and month.

    ``feed`` is ``police`` for the police reports and the sending agency for the partner feed;
    ``month`` is the UTC month of arrival. Rows without an accident date are not counted. One
    aggregation over both feeds, combined map-side.
    """
    tz = spark.conf.get("spark.sql.session.timeZone")
    police = read_reports(spark, tables_dir).select(
        F.lit("police").alias("feed"), "received_at", "accident_date")
    partner = read_partner_reports(spark, tables_dir).select(
        F.col("agency").alias("feed"), "received_at", "accident_date")
    rows = police.unionByName(partner).where(F.col("accident_date").isNotNull())
    arrived = F.to_utc_timestamp(F.col("received_at"), tz)
    late = F.datediff(F.to_date(arrived), F.col("accident_date")) > days
    shares = rows.groupBy("feed", F.date_format(arrived, "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).cast("long").alias("n_late"))
    return shares.withColumn("late_pct", F.col("n_late") * F.lit(100.0) / F.col("n"))


# Late arrivals per feed and UTC month of arrival.
LATE_REPORT_SHARE_SQL = f"""
SELECT feed, strftime(received_at, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE date_diff('day', accident_date, CAST(received_at AS DATE)) > 7)
            AS BIGINT) AS n_late,
       100.0 * count(*) FILTER (WHERE date_diff('day', accident_date, CAST(received_at AS DATE)) > 7)
         / count(*) AS late_pct
FROM (SELECT 'police' AS feed, received_at, accident_date FROM ({REPORTS_SQL})
      UNION ALL SELECT agency, received_at, accident_date FROM ({PARTNER_SQL}))
WHERE accident_date IS NOT NULL
GROUP BY 1, 2
"""
