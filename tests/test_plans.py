"""Physical plans: filters reach the scan, no Python in descriptive jobs, no record-level window
without a partition, and results that do not depend on partitioning."""

from __future__ import annotations

import importlib

import pytest
from conftest import rows_of

from roadrisk.operators.frequency import top_values, top_values_per_group
from roadrisk.plans.common import clean_reports

DESCRIPTIVE = [
    ("causes", "top_causes"), ("causes", "top_causes_per_area"),
    ("causes", "cause_category_counts"), ("causes", "first_seen_causes"),
    ("environment", "environment_top_values"), ("environment", "weather_light_crosstab"),
    ("temporal", "hourly_counts"), ("temporal", "weekday_counts"),
    ("temporal", "hour_weekday_matrix"), ("areas", "high_risk_label"),
    ("areas", "risk_summary"), ("areas", "merged_high_risk_areas"),
    ("overview", "missing_profile"), ("overview", "data_overview_page"),
    ("severity", "severity_label"), ("versions", "merge_partner_feed"),
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,job", DESCRIPTIVE, ids=[j for _, j in DESCRIPTIVE])
def test_no_python_in_descriptive_jobs(spark, sf_small, module, job):
    df = getattr(importlib.import_module(f"roadrisk.plans.{module}"), job)(spark, sf_small)
    plan = plan_of(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_clean_filter_reaches_the_scan(spark, sf_small):
    plan = top_values(clean_reports(spark, sf_small), "Cause_of_accident", 10)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(report_id)" in text
    assert "TakeOrderedAndProject" in text


def test_per_group_top_k_limits_before_the_shuffle(spark, sf_small):
    df = top_values_per_group(clean_reports(spark, sf_small), "Area_accident_occured",
                              "Cause_of_accident", 3)
    df.collect()
    assert "WindowGroupLimit" in plan_of(df)


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _fed_by_aggregate_or_limit(node) -> bool:
    """Whether every path from ``node`` down to a table passes an aggregate or a limit."""
    kids = _children(node)
    if not kids:
        return False
    for child in kids:
        if child.nodeName() in ("Aggregate", "GlobalLimit", "LocalLimit", "Limit"):
            continue
        if not _fed_by_aggregate_or_limit(child):
            return False
    return True


def _unpartitioned_windows(node):
    found = []
    if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
        found.append(node)
    for child in _children(node):
        found += _unpartitioned_windows(child)
    return found


@pytest.mark.parametrize("module,job", DESCRIPTIVE, ids=[j for _, j in DESCRIPTIVE])
def test_global_windows_only_see_aggregated_rows(spark, sf_small, module, job):
    df = getattr(importlib.import_module(f"roadrisk.plans.{module}"), job)(spark, sf_small)
    plan = df._jdf.queryExecution().optimizedPlan()
    for window in _unpartitioned_windows(plan):
        assert _fed_by_aggregate_or_limit(window), window.toString()


@pytest.mark.parametrize("module,job", [("causes", "top_causes"),
                                        ("areas", "high_risk_label"),
                                        ("temporal", "hour_weekday_matrix"),
                                        ("severity", "severity_features")])
def test_results_do_not_depend_on_partitioning(spark, sf_small, module, job, monkeypatch):
    fn = getattr(importlib.import_module(f"roadrisk.plans.{module}"), job)
    before = rows_of(fn(spark, sf_small))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        after = rows_of(fn(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert before == after


def _unkeyed_joins(node):
    found = [node] if node.nodeName() == "Join" and node.condition().isEmpty() else []
    for child in _children(node):
        found += _unkeyed_joins(child)
    return found


@pytest.mark.parametrize("module,job", DESCRIPTIVE + [("severity", "severity_features"),
                                                     ("severity", "stratified_split_counts"),
                                                     ("areas", "approx_risk_threshold")],
                         ids=[j for _, j in DESCRIPTIVE] + ["severity_features",
                                                            "stratified_split_counts",
                                                            "approx_risk_threshold"])
def test_only_aggregates_are_joined_without_a_key(spark, sf_small, module, job):
    df = getattr(importlib.import_module(f"roadrisk.plans.{module}"), job)(spark, sf_small)
    df.collect()
    joins = _unkeyed_joins(df._jdf.queryExecution().optimizedPlan())
    for join in joins:
        assert all(_fed_by_aggregate_or_limit(side) or side.nodeName() == "Aggregate"
                   for side in _children(join)), join.toString()
    if not joins:
        plan = plan_of(df)
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan
