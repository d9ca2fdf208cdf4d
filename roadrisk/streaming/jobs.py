"""Structured Streaming jobs over arriving reports and uploads.

Every job takes a streaming ``DataFrame`` (from any source: files landing in a folder, a message
bus), an output folder and a checkpoint folder, and returns the started ``StreamingQuery``. With
``available_now=True`` the query processes what has arrived and stops, which is how a scheduled
job runs; started again with the same checkpoint it resumes where it stopped. Each job has a
matching ``read_*`` function that returns its current result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadrisk.functions import hour_of_day
from roadrisk.operators.cleaning import drop_incomplete
from roadrisk.operators.risk import high_risk_of
from roadrisk.operators.versions import latest_versions
from roadrisk.sources.schemas import ACCIDENT_REPORTS, AREA, RECORD_COLUMNS
from roadrisk.plans.uploads import write_uploads
from roadrisk.streaming.sinks import (
    batch_path,
    read_batches,
    read_latest_batch,
    write_batch,
)


def _start(writer, checkpoint: str, available_now: bool, query_name: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


# Hourly counts ------------------------------------------------------------------------------

HOURLY_SCHEMA = T.StructType([T.StructField("hour", T.LongType()),
                              T.StructField("n", T.LongType())])


def hourly_counts_stream(reports: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep clean-report counts per hour of day current as reports arrive.

    The running counts live in the checkpointed state store (24 keys at most); after each
    micro-batch the whole, small count table is written as that batch's result.
    """
    counts = (drop_incomplete(reports).groupBy(hour_of_day("Time").alias("hour"))
              .agg(F.count(F.lit(1)).alias("n")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("hour", "n"), out_dir, batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(sink)
    return _start(writer, checkpoint, available_now, None)


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest hourly counts written by ``hourly_counts_stream``."""
    return read_latest_batch(spark, out_dir, HOURLY_SCHEMA)


# High-risk areas ----------------------------------------------------------------------------

HIGH_RISK_SCHEMA = T.StructType([T.StructField("value", T.StringType()),
                                 T.StructField("n", T.LongType())])


def high_risk_areas_stream(reports: DataFrame, out_dir: str, checkpoint: str, q: float = 0.7,
                           top_k: int = 20, available_now: bool = True) -> StreamingQuery:
    """Keep the list of high-risk areas current as reports arrive.

    Clean-report counts per area are running state in the checkpoint; after each micro-batch the
    threshold and the high-risk list are recomputed from the full, small count table and written
    with it.
    """
    clean = drop_incomplete(reports)
    counts = (clean.where(F.col(AREA).isNotNull()).groupBy(F.col(AREA).alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch, os.path.join(out_dir, "area_counts"), batch_id)
        write_batch(high_risk_of(batch, q, top_k).select("value", "n"),
                    os.path.join(out_dir, "high_risk_areas"), batch_id)
        batch.unpersist()

    writer = counts.writeStream.outputMode("complete").foreachBatch(sink)
    return _start(writer, checkpoint, available_now, None)


def read_high_risk_areas(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest high-risk list written by ``high_risk_areas_stream``."""
    return read_latest_batch(spark, os.path.join(out_dir, "high_risk_areas"), HIGH_RISK_SCHEMA)


# Curated report versions --------------------------------------------------------------------

def _log_versions(reports: DataFrame, out_dir: str, checkpoint: str, available_now: bool
                  ) -> StreamingQuery:
    """Append the latest version per report of each micro-batch to ``<out_dir>/log``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_versions(batch, ("report_id",)), os.path.join(out_dir, "log"),
                    batch_id)

    return _start(reports.writeStream.foreachBatch(sink), checkpoint, available_now, None)


def _logged_versions(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """The latest version per report over all batches logged so far."""
    return latest_versions(read_batches(spark, os.path.join(out_dir, "log"), schema))


def curate_versions_stream(reports: DataFrame, out_dir: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Upsert arriving report versions into the curated one-row-per-report table.

    Each micro-batch is reduced to its latest version per report and appended to a version log
    under its batch id; the curated table is the latest version per report over the log (see
    ``read_curated_versions``), so a late, older version can never overwrite a newer one.
    """
    return _log_versions(reports, out_dir, checkpoint, available_now)


def read_curated_versions(spark: SparkSession, out_dir: str, schema=ACCIDENT_REPORTS) -> DataFrame:
    """The curated table: latest version per report."""
    return _logged_versions(spark, out_dir, schema)


# Daily area counts with amendments ---------------------------------------------------------

PLACED_SCHEMA = T.StructType([T.StructField("report_id", T.LongType()),
                              T.StructField("received_at", T.TimestampType()),
                              T.StructField("accident_date", T.DateType()),
                              T.StructField("area", T.StringType())])


def daily_area_counts_stream(reports: DataFrame, out_dir: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Keep per-day, per-area report counts current, each report under its newest version.

    The day and area of each report's newest version are logged per micro-batch. A version that a
    newer one supersedes no longer counts when the log is read, so a report moves
    between cells, and an older or repeated version changes nothing.
    """
    placed = reports.select("report_id", "received_at", "accident_date", F.col(AREA).alias("area"))
    return _log_versions(placed, out_dir, checkpoint, available_now)


def read_daily_area_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current ``accident_date, area, n``; reports without a day or an area are not counted."""
    latest = _logged_versions(spark, out_dir, PLACED_SCHEMA)
    return (latest.where(F.col("accident_date").isNotNull() & F.col("area").isNotNull())
            .groupBy("accident_date", "area").agg(F.count(F.lit(1)).alias("n")))


# Upload ingestion ---------------------------------------------------------------------------

RECORD_SCHEMA = T.StructType(
    [T.StructField("upload_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in RECORD_COLUMNS])


def ingest_uploads_stream(lines: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Parse arriving uploads and append their records, quarantining rejected uploads.

    The source must deliver each upload whole within one micro-batch (for files landing in a
    folder: all lines of an upload in one file). Records and quarantined lines of each batch are
    written under its batch id.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch replaces its own earlier, unfinished folders.
        write_uploads(batch, batch_path(os.path.join(out_dir, "records"), batch_id),
                      batch_path(os.path.join(out_dir, "quarantine"), batch_id),
                      mode="overwrite")

    writer = lines.writeStream.foreachBatch(sink)
    return _start(writer, checkpoint, available_now, None)


def read_ingested_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """All records appended by ``ingest_uploads_stream``."""
    return read_batches(spark, os.path.join(out_dir, "records"), RECORD_SCHEMA)


# Scoring -----------------------------------------------------------------------------------

def score_stream(reports: DataFrame, model, out_dir: str, checkpoint: str,
                 keep=("report_id", "received_at"), available_now: bool = True) -> StreamingQuery:
    """Score arriving reports with a fitted model and append the predictions.

    The model is loaded once by the caller and applied as ordinary expressions; the Parquet sink
    commits each batch in the checkpoint's log, so a restart writes no row twice.
    """
    from roadrisk.operators.models import score

    scored = score(model, reports, keep=list(keep))
    writer = scored.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _start(writer, checkpoint, available_now, None)


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """The predictions committed by ``score_stream``."""
    return spark.read.parquet(out_dir)
