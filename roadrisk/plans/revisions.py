"""Jobs about amended and faulty reports: what changed, what it does to published figures, and
which reports the time analyses would count wrongly."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.functions import CLOCK_PATTERN, DAYS
from roadrisk.operators.versions import latest_versions
from roadrisk.plans.common import REPORTS_SQL
from roadrisk.plans.output import materialize, write_table
from roadrisk.session import run_folder
from roadrisk.sources.schemas import ACCIDENT_REPORTS, AREA, DAY, TIME
from roadrisk.sources.tables import read_reports

VERSION = ("report_id", "received_at")
RECORDED = tuple(c for c in ACCIDENT_REPORTS.fieldNames() if c not in VERSION)


def revisions(reports: DataFrame, columns=RECORDED) -> DataFrame:
    """``report_id, received_at, column_name, old_value, new_value``: what each version changed.

    A version is compared with the one received before it. Copies of a version change nothing: each
    follows a row received at the same instant, and such rows are skipped.
    """
    before = Window.partitionBy("report_id").orderBy("received_at")
    paired = reports.withColumn("__old", F.lag(F.struct("received_at", *columns)).over(before))
    amended = paired.where(F.col("__old.received_at") < F.col("received_at"))
    changes = F.array(*(F.struct(
        F.lit(c).alias("column_name"), F.col(f"__old.{c}").cast("string").alias("old_value"),
        F.col(c).cast("string").alias("new_value")) for c in columns))
    changed = F.filter(changes, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return amended.select(*VERSION, F.inline(changed))


def report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A log of what each amended police report changed, column by column."""
    return revisions(read_reports(spark, tables_dir))


# Changed columns between consecutive versions of a report.
REPORT_REVISIONS_SQL = f"""
WITH versions AS (SELECT DISTINCT * FROM ({REPORTS_SQL})),
paired AS (
  SELECT *, lag(received_at) OVER w AS before,
         {', '.join(f'lag("{c}") OVER w AS "old_{c}"' for c in RECORDED)}
  FROM versions WINDOW w AS (PARTITION BY report_id ORDER BY received_at))
""" + " UNION ALL ".join(f"""
SELECT report_id, received_at, '{c}' AS column_name, CAST("old_{c}" AS VARCHAR) AS old_value,
       CAST("{c}" AS VARCHAR) AS new_value
FROM paired WHERE before IS NOT NULL AND "old_{c}" IS DISTINCT FROM "{c}" """ for c in RECORDED)


def time_faults() -> dict:
    """Faults that make the time analyses count a report under a wrong hour or weekday.

    A missing value is no fault, as such reports are not analysed.
    """
    known = F.col(DAY).isin(*DAYS)
    faults = {"bad_time": ~F.col(TIME).rlike(CLOCK_PATTERN), "unknown_day": ~known,
              "wrong_day": known & (F.col(DAY) != F.date_format("accident_date", "EEEE"))}
    return {name: F.coalesce(fault, F.lit(False)) for name, fault in faults.items()}


def validate_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report versions with an unusable clock time or weekday: ``report_id, received_at`` and faults.

    Writes the sound versions to ``sound`` and the faulty ones, with all their columns and faults,
    to ``quarantine``. Copies of a version are written once.
    """
    out = out_dir or run_folder(spark, "validate_reports")
    faults = time_faults()
    checked = materialize(read_reports(spark, tables_dir).dropDuplicates(list(VERSION)).withColumns(
        faults), os.path.join(out, "checked"))
    faulty = F.greatest(*faults)
    write_table(checked.where(~faulty).drop(*faults), os.path.join(out, "sound"))
    quarantine = materialize(checked.where(faulty), os.path.join(out, "quarantine"))
    return quarantine.select(*VERSION, *faults)


# Report versions with an unusable clock time or weekday.
VALIDATE_REPORTS_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT report_id, received_at,
         coalesce(NOT regexp_full_match("Time", '([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]'), false)
           AS bad_time,
         coalesce("Day_of_week" NOT IN {DAYS}, false) AS unknown_day,
         coalesce("Day_of_week" IN {DAYS} AND "Day_of_week" <> dayname(accident_date), false)
           AS wrong_day
  FROM ({REPORTS_SQL}))
WHERE bad_time OR unknown_day OR wrong_day
"""


def monthly_figures(reports: DataFrame) -> DataFrame:
    """``month, area, n, casualties``: each report counts once, under its newest version."""
    latest = latest_versions(reports.select(*VERSION, "accident_date", AREA, "Number_of_casualties"))
    placed = latest.where(F.col("accident_date").isNotNull() & F.col(AREA).isNotNull())
    return placed.groupBy(F.trunc("accident_date", "month").alias("month"),
                          F.col(AREA).alias("area")).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("Number_of_casualties"), F.lit(0)).alias("casualties"))


def read_figures(spark: SparkSession, path: str) -> DataFrame:
    """The published figures at ``path``: ``month, area, n, casualties``."""
    schema = "area string, n bigint, casualties bigint, month date"
    return spark.read.schema(schema).parquet(path).where("n > 0").select(
        "month", "area", "n", "casualties")


def refresh_figures(reports: DataFrame, path: str, work_dir: str) -> DataFrame:
    """Bring the figures at ``path`` up to date with ``reports``; return the cells that changed.

    Only months with a change are written again. A cell that lost all its reports stays with a count
    of 0, which ``read_figures`` skips. ``work_dir`` is a new folder for the comparison.
    """
    old = read_figures(reports.sparkSession, path).withColumnsRenamed(
        {"n": "n_before", "casualties": "casualties_before"})
    new = monthly_figures(reports).withColumnsRenamed(
        {"n": "n_after", "casualties": "casualties_after"})
    figures = ("n_before", "n_after", "casualties_before", "casualties_after")
    cells = materialize(old.join(new, ["month", "area"], "full").select(
        "month", "area", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in figures)),
        work_dir)
    changes = cells.where("n_before <> n_after OR casualties_before <> casualties_after")
    stale = cells.join(changes.select("month").distinct(), "month", "left_semi")
    stale.select("area", F.col("n_after").alias("n"), F.col("casualties_after").alias("casualties"),
                 "month").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    return changes


def refresh_monthly_figures(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            published_at: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc)
                            ) -> DataFrame:
    """Publish monthly figures per area as of ``published_at``, then refresh them with all reports.

    Writes the figures to ``figures``, one folder per month, and returns the changed cells.
    """
    out = out_dir or run_folder(spark, "refresh_monthly_figures")
    reports, path = read_reports(spark, tables_dir), os.path.join(out, "figures")
    write_table(monthly_figures(reports.where(F.col("received_at") < F.lit(published_at))).select(
        "area", "n", "casualties", "month"), path, partition_by=["month"])
    return refresh_figures(reports, path, os.path.join(out, "cells"))


def _figures_sql(where: str) -> str:
    return f"""
SELECT CAST(date_trunc('month', accident_date) AS DATE) AS month, "Area_accident_occured" AS area,
       count(*) AS n, coalesce(sum("Number_of_casualties"), 0) AS casualties
FROM (SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY received_at DESC) AS age
      FROM ({REPORTS_SQL}) WHERE {where})
WHERE age = 1 AND accident_date IS NOT NULL AND "Area_accident_occured" IS NOT NULL GROUP BY 1, 2"""


# Monthly figures per area that differ between the end of 2024 and now.
REFRESH_MONTHLY_FIGURES_SQL = f"""
SELECT month, area, CAST(coalesce(old.n, 0) AS BIGINT) AS n_before,
       CAST(coalesce(new.n, 0) AS BIGINT) AS n_after,
       CAST(coalesce(old.casualties, 0) AS BIGINT) AS casualties_before,
       CAST(coalesce(new.casualties, 0) AS BIGINT) AS casualties_after
FROM ({_figures_sql("received_at < TIMESTAMP '2025-01-01'")}) old
FULL JOIN ({_figures_sql('true')}) new USING (month, area)
WHERE old.n IS DISTINCT FROM new.n OR old.casualties IS DISTINCT FROM new.casualties
"""
