"""Jobs that find unusual clusters of accidents: bad weeks of an area, and runs in succession."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrisk.functions import CLOCK_PATTERN
from roadrisk.operators.versions import latest_versions
from roadrisk.plans.common import REPORTS_SQL
from roadrisk.plans.output import materialize
from roadrisk.session import run_folder
from roadrisk.sources.schemas import AREA, TIME
from roadrisk.sources.tables import read_reports


def _placed(reports: DataFrame, *more: str) -> DataFrame:
    """The newest version of each report, if it has a date and an area."""
    latest = latest_versions(reports.select(
        "report_id", "received_at", "accident_date", F.col(AREA).alias("area"), *more))
    return latest.where("accident_date IS NOT NULL AND area IS NOT NULL")


def unusual_days(daily: DataFrame, week: int = 7, history: int = 56) -> DataFrame:
    """Mark days on which an area's last ``week`` days run far above its own level before them.

    ``daily`` holds ``area, accident_date, n`` for days with accidents; it has one row per area and
    day, so even the busiest area is a short series. ``expected`` is the mean week of the
    ``history`` days before, null while those reach back beyond the first day of all areas. A week is
    unusual if it exceeds that by more than three times its square root (of 1 at least).
    """
    first = daily.agg(F.min(F.unix_date("accident_date"))).first()[0]
    series = Window.partitionBy("area").orderBy(F.unix_date("accident_date"))
    before = F.sum("n").over(series.rangeBetween(1 - week - history, -week))
    known = F.unix_date("accident_date") + (1 - week - history) >= F.lit(first)
    expected = F.when(known, F.coalesce(before, F.lit(0)) * F.lit(float(week)) / history)
    rows = daily.select("area", "accident_date",
                        F.sum("n").over(series.rangeBetween(1 - week, 0)).alias("n_week"),
                        expected.alias("expected"))
    high = F.col("n_week") - F.col("expected") > 3 * F.sqrt(F.greatest("expected", F.lit(1.0)))
    return rows.withColumn("unusual", F.coalesce(high, F.lit(False)))


def unusual_area_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every area and day with accidents, and whether the last seven days were unusually bad."""
    daily = _placed(read_reports(spark, tables_dir)).groupBy("area", "accident_date").agg(
        F.count(F.lit(1)).alias("n"))
    return unusual_days(materialize(daily, os.path.join(run_folder(spark, "unusual_area_days"),
                                                        "daily")))


_LATEST_SQL = f"""
SELECT *, "Area_accident_occured" AS area FROM (
  SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY received_at DESC) AS age
  FROM ({REPORTS_SQL}))
WHERE age = 1 AND accident_date IS NOT NULL AND "Area_accident_occured" IS NOT NULL
"""

# Accidents of the last seven days per area, against the mean week of the eight weeks before.
UNUSUAL_AREA_DAYS_SQL = f"""
WITH placed AS ({_LATEST_SQL}),
daily AS (SELECT area, accident_date, count(*) AS n FROM placed GROUP BY 1, 2),
sums AS (
  SELECT area, accident_date,
         sum(n) OVER (PARTITION BY area ORDER BY accident_date
                      RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS n_week,
         CASE WHEN accident_date - 62 >= (SELECT min(accident_date) FROM placed)
              THEN coalesce(sum(n) OVER (PARTITION BY area ORDER BY accident_date
                RANGE BETWEEN INTERVAL 62 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING), 0) / 8
         END AS expected
  FROM daily)
SELECT area, accident_date, CAST(n_week AS BIGINT) AS n_week, expected,
       coalesce(n_week - expected > 3 * sqrt(greatest(expected, 1)), false) AS unusual
FROM sums
"""


def runs_of(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """``area, started_at, ended_at, n``: two or more events, each within the gap of the last.

    ``events`` holds ``area`` and ``at``. Runs are first found within each area and day, so a busy
    area is shared out by days. A day has few runs, as a gap lies between them; those that go on
    after midnight are then joined.
    """
    # Spark joins sessions that touch, so an event exactly one gap later still belongs.
    sessions = events.groupBy("area", F.to_date("at").alias("day"), F.session_window(
        "at", f"{gap_seconds} seconds")).agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"),
        F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("area").orderBy("started_at")
    pause = F.unix_seconds("started_at") - F.unix_seconds(F.lag("ended_at").over(order))
    opened = sessions.withColumn("opens", (F.coalesce(pause, F.lit(gap_seconds + 1)) > gap_seconds)
                                 .cast("int"))
    return opened.withColumn("run", F.sum("opens").over(order)).groupBy("area", "run").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("n").alias("n")).where("n > 1").drop("run")


def accident_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of accidents in one area, each at most 30 minutes after the last.

    Reports without a proper clock time take no part: at midnight they would make false runs.
    """
    clock = F.split(TIME, ":").cast("array<int>")
    seconds = F.unix_date("accident_date").cast("long") * 86400 + (
        clock[0] * 3600 + clock[1] * 60 + clock[2])
    timed = _placed(read_reports(spark, tables_dir), TIME).where(F.col(TIME).rlike(CLOCK_PATTERN))
    return runs_of(timed.select("area", F.timestamp_seconds(seconds).alias("at")))


# Runs of accidents in one area, each within 30 minutes of the last.
ACCIDENT_RUNS_SQL = f"""
WITH timed AS (
  SELECT area, accident_date + to_seconds(
           CAST(split_part("Time", ':', 1) AS INTEGER) * 3600
           + CAST(split_part("Time", ':', 2) AS INTEGER) * 60
           + CAST(split_part("Time", ':', 3) AS INTEGER)) AS moment
  FROM ({_LATEST_SQL})
  WHERE regexp_full_match("Time", '([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]')),
opened AS (
  SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY area ORDER BY moment)
                     > INTERVAL 30 MINUTES, true) AS opens FROM timed),
numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (
           PARTITION BY area ORDER BY moment ROWS UNBOUNDED PRECEDING) AS run FROM opened)
SELECT area, min(moment) AS started_at, max(moment) AS ended_at, CAST(count(*) AS BIGINT) AS n
FROM numbered GROUP BY area, run HAVING count(*) > 1
"""
