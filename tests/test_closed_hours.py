"""Closed hourly counts over a stream in several runs, against the rule applied to all rows."""

from __future__ import annotations

import os

from conftest import duck, rows_of, sql_rows
from pyspark.sql import functions as F

from roadrisk.plans.common import CLEAN_REPORTS_SQL, HOUR_SQL
from roadrisk.sources.schemas import ACCIDENT_REPORTS
from roadrisk.sources.tables import read_reports
from roadrisk.streaming.closed_hours import (
    closed_hourly_counts_stream,
    last_report,
    late_reports_stream,
    read_closed_hours,
)

HOURS_SQL = f"""
SELECT *, accident_date + to_hours({HOUR_SQL}) AS hour_start FROM ({CLEAN_REPORTS_SQL})"""
ON_TIME = "received_at < hour_start + INTERVAL 1 HOUR + INTERVAL 7 DAYS"


def test_hours_close_once_whatever_the_batches(spark, sf_small, tmp_path):
    reports, landing, out = read_reports(spark, sf_small), str(tmp_path / "in"), str(tmp_path / "out")

    def run():
        stream = spark.readStream.schema(ACCIDENT_REPORTS).parquet(landing)
        for start in (closed_hourly_counts_stream, late_reports_stream):
            start(stream, out, str(tmp_path / "checkpoint")).awaitTermination()
        return {r[0]: r[1] for r in read_closed_hours(spark, out).collect()}

    published = {}
    for first, end in (("2000", "2023-05-10"), ("2023-05-10", "2024-02-02"), ("2024-02-02", "2100")):
        part = reports.where((F.col("received_at") >= first) & (F.col("received_at") < end))
        part.coalesce(1).write.mode("append").parquet(landing)
        now = run()
        assert published.items() <= now.items()  # a published hour never changes
        published = now
    assert published
    last_report(spark).write.mode("append").parquet(landing)
    run()
    con = duck(sf_small)
    assert rows_of(read_closed_hours(spark, out)) == sql_rows(con, f"""
        SELECT hour_start, count(DISTINCT report_id) FROM ({HOURS_SQL}) WHERE {ON_TIME} GROUP BY 1""")
    late = spark.read.parquet(os.path.join(out, "late"))
    assert late.count() == con.execute(
        f"SELECT count(*) FROM ({HOURS_SQL}) WHERE NOT {ON_TIME}").fetchone()[0]
