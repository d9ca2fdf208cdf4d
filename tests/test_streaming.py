"""Streaming jobs run over files delivered in two shares, with a restart in between, must end
equal to the batch jobs on the whole table."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import rows_of
from pyspark.sql import functions as F

from roadrisk.operators.cleaning import drop_incomplete
from roadrisk.operators.risk import high_risk_groups
from roadrisk.operators.temporal import hourly_counts
from roadrisk.operators.versions import latest_versions
from roadrisk.sources.schemas import ACCIDENT_REPORTS
from roadrisk.sources.tables import read_reports
from roadrisk.streaming import jobs
from roadrisk.streaming.sinks import write_batch


def _stream(spark, landing, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 2)
            .option("recursiveFileLookup", "true").parquet(landing))


def _run_twice(spark, df, order_col, landing, start, group_col=None):
    cut = df.agg(F.percentile(F.col(order_col).cast("double"), 0.5)).first()[0]
    early = F.col(order_col).cast("double") <= cut
    for i, part in enumerate([df.where(early), df.where(~early)]):
        if group_col:
            part = part.repartition(3, group_col)
        part.write.parquet(os.path.join(landing, f"delivery={i}"))
        query = start()
        query.awaitTermination()
        assert query.exception() is None


@pytest.fixture()
def folders(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "cp")


@pytest.fixture(scope="module")
def reports(spark, sf_small):
    return read_reports(spark, sf_small)


def test_hourly_counts_stream(spark, reports, folders):
    landing, out, cp = folders
    _run_twice(spark, reports, "received_at", landing, lambda: jobs.hourly_counts_stream(
        _stream(spark, landing, ACCIDENT_REPORTS), out, cp))
    assert rows_of(jobs.read_hourly_counts(spark, out)) == rows_of(
        hourly_counts(drop_incomplete(reports)))


def test_high_risk_areas_stream(spark, reports, folders):
    landing, out, cp = folders
    _run_twice(spark, reports, "received_at", landing, lambda: jobs.high_risk_areas_stream(
        _stream(spark, landing, ACCIDENT_REPORTS), out, cp))
    expected = high_risk_groups(drop_incomplete(reports), "Area_accident_occured")
    assert rows_of(jobs.read_high_risk_areas(spark, out)) == rows_of(expected)


def test_curate_versions_stream(spark, reports, folders):
    landing, out, cp = folders
    _run_twice(spark, reports, "received_at", landing, lambda: jobs.curate_versions_stream(
        _stream(spark, landing, ACCIDENT_REPORTS), out, cp))
    assert rows_of(jobs.read_curated_versions(spark, out)) == rows_of(latest_versions(reports))


def test_daily_area_counts_stream(spark, reports, folders):
    landing, out, cp = folders
    # Deliver newest versions first: an older version arriving later must change nothing.
    newest_first = reports.withColumn("__order", -F.col("received_at").cast("double"))
    _run_twice(spark, newest_first, "__order", landing, lambda: jobs.daily_area_counts_stream(
        _stream(spark, landing, newest_first.schema), out, cp))
    latest = latest_versions(reports)
    expected = (latest.where(F.col("accident_date").isNotNull()
                             & F.col("Area_accident_occured").isNotNull())
                .groupBy("accident_date", F.col("Area_accident_occured").alias("area"))
                .agg(F.count(F.lit(1)).alias("n")))
    assert rows_of(jobs.read_daily_area_counts(spark, out)) == rows_of(expected)


def _placed(spark, *rows):
    # Made-up report versions: id, minute of arrival, area.
    return spark.createDataFrame(
        [(i, dt.datetime(2024, 3, 31, 0, minute), dt.date(2024, 3, 1), area)
         for i, minute, area in rows], jobs.PLACED_SCHEMA)


def _daily(spark, out):
    return {r.area: r.n for r in jobs.read_daily_area_counts(spark, out).collect()}


def test_moved_report_and_replayed_batch_count_once(spark, tmp_path):
    out = str(tmp_path)
    log = os.path.join(out, "log")
    write_batch(_placed(spark, (1, 30, "Market"), (2, 30, "Market")), log, 0)
    write_batch(_placed(spark, (1, 45, "School"), (2, 10, "School")), log, 1)
    assert _daily(spark, out) == {"School": 1, "Market": 1}
    # The batch was written but not committed, so the restarted stream writes it again.
    write_batch(_placed(spark, (1, 45, "School"), (2, 10, "School")), log, 1)
    assert _daily(spark, out) == {"School": 1, "Market": 1}
