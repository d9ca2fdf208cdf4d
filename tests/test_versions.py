"""Curated report versions: any merge order and any batching give the same table."""

from __future__ import annotations

from conftest import rows_of
from pyspark.sql import functions as F

from roadrisk.operators.versions import latest_versions, merge_feeds
from roadrisk.plans.versions import merge_into_curated
from roadrisk.sources.tables import read_partner_reports, read_reports


def test_batches_in_reverse_order(spark, sf_small, tmp_path):
    reports = read_reports(spark, sf_small)
    cut = reports.agg(F.percentile(F.col("received_at").cast("double"), 0.5)).first()[0]
    late = reports.where(F.col("received_at").cast("double") > cut)
    early = reports.where(F.col("received_at").cast("double") <= cut)
    merge_into_curated(late, str(tmp_path / "curated"))
    merged = merge_into_curated(early, str(tmp_path / "curated"))
    assert rows_of(merged) == rows_of(latest_versions(reports))
    assert merged.count() == reports.select("report_id").distinct().count()


def test_merging_a_batch_again_changes_nothing(spark, sf_small, tmp_path):
    reports = read_reports(spark, sf_small)
    once = rows_of(merge_into_curated(reports, str(tmp_path / "curated")))
    assert rows_of(merge_into_curated(reports, str(tmp_path / "curated"))) == once


def test_merged_feeds_law(spark, sf_small):
    police, partner = read_reports(spark, sf_small), read_partner_reports(spark, sf_small)
    merged = merge_feeds(police, partner)
    expected = (police.select("report_id").distinct().count()
                + partner.select("partner_report_id").distinct().count())
    assert merged.count() == expected
    assert merged.where("source = 'police' AND agency IS NOT NULL").count() == 0


def test_versions_of_a_first_batch_are_compared_once(spark, sf_small, tmp_path, capsys):
    reports = read_reports(spark, sf_small)
    merged = merge_into_curated(reports, str(tmp_path / "curated"))
    assert rows_of(merged) == rows_of(latest_versions(reports))
    merged.explain()
    assert "Exchange" not in capsys.readouterr().out
