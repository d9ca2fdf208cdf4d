"""Hourly accident counts that are published once, when the hour is closed.

An hour waits for late reports for some days after its end. A report received within that time is on
time and counts once, however often it comes; a later one changes no count and is kept apart. That
depends on the report alone, not on how the stream is cut into batches.

The stream's clock is the newest accident seen so far. No report arrives before its accident, so by
the time the clock closes an hour, all reports that are on time for it have come in, provided that
reports arrive in the order in which they were received.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadrisk.functions import hour_of_day
from roadrisk.operators.cleaning import drop_incomplete
from roadrisk.sources.schemas import ACCIDENT_REPORTS

WAIT_DAYS = 7
COUNTS = T.StructType([T.StructField("hour_start", T.TimestampType()),
                       T.StructField("n", T.LongType())])


def _with_hours(reports: DataFrame) -> DataFrame:
    """Complete reports with the hour of the accident; bad times count as midnight."""
    start = F.unix_date("accident_date").cast("long") * 86400 + hour_of_day("Time") * 3600
    return drop_incomplete(reports).withColumn("hour_start", F.timestamp_seconds(start))


def _on_time(wait_days: int) -> Column:
    closes = F.unix_seconds("hour_start") + 3600 + wait_days * 86400
    return F.col("received_at") < F.timestamp_seconds(closes)


def _append(df: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    return (df.writeStream.format("parquet").outputMode("append").option("path", out_dir)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def closed_hourly_counts_stream(reports: DataFrame, out_dir: str, checkpoint: str,
                                wait_days: int = WAIT_DAYS) -> StreamingQuery:
    """Append ``hour_start, n`` for every hour that closes: the reports that were on time for it.

    Processes what has arrived and stops; the next run resumes from the checkpoint. State holds the
    open hours and their report ids only.
    """
    hours = _with_hours(reports).where(_on_time(wait_days)).select("report_id", "hour_start")
    counts = (hours.withWatermark("hour_start", f"{wait_days * 24 + 1} hours")
              .dropDuplicates(["report_id", "hour_start"])
              .groupBy("hour_start").agg(F.count(F.lit(1)).alias("n")))
    return _append(counts, os.path.join(out_dir, "hours"), os.path.join(checkpoint, "hours"))


def late_reports_stream(reports: DataFrame, out_dir: str, checkpoint: str,
                        wait_days: int = WAIT_DAYS) -> StreamingQuery:
    """Append the reports that came too late for their hour, with all their columns."""
    late = _with_hours(reports).where(~_on_time(wait_days))
    return _append(late, os.path.join(out_dir, "late"), os.path.join(checkpoint, "late"))


def last_report(spark: SparkSession) -> DataFrame:
    """A report that is no accident but ends a feed: once it arrives, all hours before it close."""
    end = dt.datetime(2999, 1, 1, tzinfo=dt.timezone.utc)
    values = {T.TimestampType(): end, T.DateType(): end.date(), T.StringType(): "",
              T.LongType(): -1, T.IntegerType(): 0}
    return spark.createDataFrame([[values[f.dataType] for f in ACCIDENT_REPORTS]], ACCIDENT_REPORTS)


def read_closed_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """The hours published so far: ``hour_start, n``."""
    return spark.read.schema(COUNTS).parquet(os.path.join(out_dir, "hours"))
