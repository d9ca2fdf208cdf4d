"""Operators on small tables built here, with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadrisk.operators.cleaning import clean_shape, drop_incomplete
from roadrisk.operators.features import category_codes, feature_table
from roadrisk.operators.frequency import (
    approx_top_values,
    crosstab,
    first_seen,
    frequencies,
    top_share,
    top_values,
    top_values_by_column,
    top_values_per_group,
)
from roadrisk.operators.labels import label_by_keywords, label_by_median, label_severity
from roadrisk.operators.metrics import accuracy, classification_report, confusion_matrix
from roadrisk.operators.profiling import missing_profile, numeric_or_category_summary, preview
from roadrisk.operators.risk import (
    group_size_buckets,
    high_risk_groups,
    label_high_risk,
    risk_summary,
    risk_threshold,
)
from roadrisk.operators.split import split_sizes, stratified_split
from roadrisk.operators.temporal import (
    hour_weekday_matrix,
    hourly_counts,
    peak_hour,
    peak_weekday,
    weekday_counts,
)
from roadrisk.operators.versions import latest_versions, merge_versions


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_drop_incomplete_drops_null_in_any_column(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, None, "y")],
                               "id int, used string, extra string")
    assert [r.id for r in drop_incomplete(df).collect()] == [2]
    assert clean_shape(df).first().asDict() == {"n_rows_raw": 3, "n_rows_clean": 1, "n_columns": 3}


def test_drop_incomplete_is_idempotent_and_keeps_repeats(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "")], "id int, v string")
    once = drop_incomplete(df)
    assert sorted(once.collect()) == sorted(drop_incomplete(once).collect())
    assert once.count() == 3


def test_top_values_tie_rule(spark):
    df = one_col(spark, ["b", "b", "a", "a", "c", None, None, None])
    assert [tuple(r) for r in top_values(df, "v", 1).collect()] == [("a", 2, 1)]
    assert [tuple(r) for r in top_values(df, "v", 10).collect()] == [
        ("a", 2, 1), ("b", 2, 2), ("c", 1, 3)]


def test_top_values_on_empty_table(spark):
    assert top_values(one_col(spark, []), "v", 1).count() == 0


def test_frequencies_rank_all_values(spark):
    df = one_col(spark, ["x", "y", "y", "X"])
    assert [tuple(r) for r in frequencies(df, "v").collect()] == [
        ("y", 2, 1), ("X", 1, 2), ("x", 1, 3)]


def test_top_share_counts_all_rows(spark):
    df = one_col(spark, ["a"] * 5 + ["b"] * 3 + ["c"] * 2 + [None] * 10)
    row = top_share(df, "v", 2).first()
    assert (row.n_top, row.n_total, row.pct) == (8, 20, 40.0)
    empty = top_share(one_col(spark, []), "v", 5).first()
    assert (empty.n_top, empty.n_total, empty.pct) == (0, 0, None)


def test_top_values_per_group_keeps_k_per_group(spark):
    rows = [("g1", "a")] * 3 + [("g1", "b")] * 2 + [("g1", "c")] + [("g2", "z")]
    df = spark.createDataFrame(rows, "g string, v string")
    got = sorted(tuple(r) for r in top_values_per_group(df, "g", "v", 2).collect())
    assert got == [("g1", "a", 3, 1), ("g1", "b", 2, 2), ("g2", "z", 1, 1)]


def test_top_values_by_column(spark):
    df = spark.createDataFrame([("Rain", "Dark"), ("Rain", "Day"), ("Sun", "Day")],
                               "w string, l string")
    got = sorted(tuple(r) for r in top_values_by_column(df, ["w", "l"], 1).collect())
    assert got == [("l", "Day", 2, 1), ("w", "Rain", 2, 1)]


def test_crosstab_zero_cells(spark):
    df = spark.createDataFrame([("Rain", "Dark"), ("Normal", "Day")], "w string, l string")
    got = sorted(tuple(r) for r in crosstab(df, "w", "l").collect())
    assert got == [("Normal", "Dark", 0), ("Normal", "Day", 1), ("Rain", "Dark", 1),
                   ("Rain", "Day", 0)]


def test_first_seen_in_order(spark):
    rows = [(3, "b"), (1, "a"), (2, "b"), (4, "c"), (0, None)]
    df = spark.createDataFrame(rows, "t int, v string")
    assert [tuple(r) for r in first_seen(df, "v", ["t"], 2).orderBy("position").collect()] == [
        (0, "a"), (1, "b")]


def test_approx_top_values_is_exact_for_small_vocabularies(spark):
    df = one_col(spark, ["a"] * 7 + ["b"] * 5 + ["c"] * 2 + ["d"])
    got = [tuple(r) for r in approx_top_values(df, "v", 2).collect()]
    assert got == [("a", 7.0), ("b", 5.0)]


def test_approx_top_values_error_bound(spark):
    # Many more distinct values than the sketch tracks: counts are off by at most 3.5 / capacity.
    values = [f"v{i % 10}" for i in range(5000)] + [f"u{i}" for i in range(6000)]
    df = one_col(spark, values).repartition(4)
    got = dict(tuple(r) for r in approx_top_values(df, "v", 10, capacity=1024).collect())
    assert set(got) == {f"v{i}" for i in range(10)}
    assert all(abs(n - 500) <= 3.5 / 1024 * len(values) for n in got.values())


def test_crosstab_has_no_limit_on_values(spark):
    df = spark.range(10_500).selectExpr("if(id < 3, 'a', 'b') AS w", "cast(id AS string) AS l")
    grid = crosstab(df, "w", "l")
    assert grid.count() == 21_000 and grid.where("n = 1").count() == 10_500


def test_missing_profile_rounds_once(spark):
    df = spark.createDataFrame([(None,)] * 3125 + [("x",)] * 96_875, "a string")
    assert missing_profile(df).first().pct_missing == 3.12
    more = spark.createDataFrame([(None,)] * 3126 + [("x",)] * 96_874, "a string")
    assert missing_profile(more).first().pct_missing == 3.13


def test_missing_profile_rounds_half_to_even(spark):
    df = spark.createDataFrame([(None,)] + [("x",)] * 31, "a string")
    assert [tuple(r) for r in missing_profile(df).collect()] == [("a", 1, 3.12)]


def test_missing_profile_empty_table(spark):
    assert [tuple(r) for r in missing_profile(one_col(spark, [], "a")).collect()] == [
        ("a", 0, None)]


def test_numeric_or_category_summary(spark):
    row = numeric_or_category_summary(one_col(spark, ["1", "3", "x"]), "v").first()
    assert (row.kind, row.mean, row.n_categories) == ("numeric", 2.0, 3)
    row = numeric_or_category_summary(one_col(spark, ["Fatal", "Slight", "Slight"]), "v").first()
    assert (row.kind, row.mean, row.n_categories) == ("categorical", None, 2)


def test_preview_orders_and_numbers(spark):
    df = spark.createDataFrame([(i, f"r{i}") for i in [5, 3, 9, 1]], "t int, v string")
    assert [tuple(r) for r in preview(df, ["t"], 2).orderBy("position").collect()] == [
        (1, 1, "r1"), (2, 3, "r3")]


def test_hourly_counts_bad_times_at_zero(spark):
    df = one_col(spark, ["7:00:00", "17:02", "x", "7:30:00"], "Time")
    assert sorted(tuple(r) for r in hourly_counts(df).collect()) == [(0, 2), (7, 2)]


def test_weekday_counts_has_seven_rows(spark):
    df = one_col(spark, ["Monday", "Monday", "Holiday"], "Day_of_week")
    got = [tuple(r) for r in weekday_counts(df).orderBy("day_number").collect()]
    assert got[0] == (1, "Monday", 2)
    assert [r[2] for r in got[1:]] == [None] * 6


def test_hour_weekday_matrix_zero_rows_for_unknown_labels(spark):
    df = spark.createDataFrame([("7:00:00", "Monday"), ("9:00:00", "Holiday")],
                               "Time string, Day_of_week string")
    got = sorted(tuple(r) for r in hour_weekday_matrix(df).collect())
    assert got == [(7, "Monday", 1), (9, "Monday", 0)]


def test_peaks(spark):
    days = one_col(spark, ["Friday", "Tuesday"], "Day_of_week")
    assert tuple(peak_weekday(days).first()) == ("Tuesday", 1)
    times = one_col(spark, ["18:00:00", "2:00:00"], "Time")
    assert tuple(peak_hour(times).first()) == (2, 1)
    assert peak_weekday(one_col(spark, ["Holiday"], "Day_of_week")).count() == 0


def _areas(spark, counts):
    rows = [(f"A{i:02d}",) for i, c in enumerate(counts) for _ in range(c)]
    return spark.createDataFrame(rows, "area string")


def test_risk_threshold_example(spark):
    df = _areas(spark, range(1, 26))
    assert risk_threshold(df, "area").first().threshold == pytest.approx(19.3)
    assert high_risk_groups(df, "area").count() == 6
    assert risk_threshold(df, "area", top_k=None).first().threshold == pytest.approx(17.8)
    assert high_risk_groups(df, "area", top_k=None).count() == 8


def test_risk_threshold_on_a_tie_uses_at_least(spark):
    df = _areas(spark, [5, 5, 5, 1])
    # Top counts 1, 5, 5, 5: p = 2.1, threshold 5; all three areas of 5 qualify.
    assert high_risk_groups(df, "area").count() == 3


def test_risk_summary_and_empty_input(spark):
    row = risk_summary(_areas(spark, [3, 2, 1]), "area").first()
    assert (row.n_areas, row.n_high_risk) == (3, 1)
    empty = risk_summary(one_col(spark, [], "area"), "area").first()
    assert (empty.n_areas, empty.n_high_risk, empty.threshold) == (0, 0, None)


def test_label_high_risk_law(spark):
    df = _areas(spark, range(1, 26))
    labelled = label_high_risk(df, "area")
    assert labelled.where("label = 1").count() == sum(range(20, 26))


def test_size_buckets(spark):
    row = group_size_buckets(_areas(spark, [1, 2, 5, 6]), "area").first()
    assert tuple(row) == (1, 2, 1)


def test_keyword_and_median_labels(spark):
    words = label_by_keywords(one_col(spark, ["Slight", "Serious", "Non-fatal", "Highway"]), "v")
    assert [r.label for r in words.collect()] == [0, 1, 1, 1]
    med = label_by_median(one_col(spark, ["1", "1", "1", "3"]), "v")
    assert [r.label for r in med.collect()] == [1, 1, 1, 1]
    even = label_by_median(one_col(spark, ["1", "2", "3", "4", "unrated"]), "v")
    assert [r.label for r in even.collect()] == [0, 0, 1, 1, 0]


def test_label_severity_switches_on_one_number(spark):
    auto = label_severity(one_col(spark, ["Fatal", "1", "3"]), "v")
    assert [r.label for r in auto.collect()] == [0, 0, 1]
    words = label_severity(one_col(spark, ["Fatal", "Slight"]), "v")
    assert [r.label for r in words.collect()] == [1, 0]


def test_category_codes_sorted_by_code_point(spark):
    df = one_col(spark, ["b", "B", "10", "2", "b"], "c")
    got = {r.value: r.code for r in category_codes(df, ["c"]).collect()}
    assert got == {"10": 0, "2": 1, "B": 2, "b": 3}


def test_feature_codes_agree_with_category_codes(spark):
    rows = [(i, f"{i % 24}:00:00", "Monday", ["Male", "Female", "male"][i % 3]) for i in range(12)]
    df = spark.createDataFrame(rows, "report_id int, Time string, Day_of_week string, "
                                     "Sex_of_driver string")
    feats = feature_table(df.withColumn("received_at", F.current_timestamp()),
                          ["Sex_of_driver"])
    codes = {r.value: r.code for r in category_codes(df, ["Sex_of_driver"]).collect()}
    by_id = {r.report_id: r.Sex_of_driver_encoded for r in feats.collect()}
    for rid, _, _, sex in rows:
        assert by_id[rid] == float(codes[sex])


def test_split_sizes_example():
    assert split_sizes({0: 8, 1: 3}) == {0: (6, 2), 1: (2, 1)}


@pytest.mark.parametrize("counts", [{0: 5, 1: 4}, {0: 10, 1: 1}])
def test_split_sizes_errors(counts):
    with pytest.raises(ValueError):
        split_sizes(counts)


def test_stratified_split_is_exact_disjoint_and_stable(spark):
    rows = [(i, i % 3 == 0 and 1 or 0) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, label int")
    expected = split_sizes({0: sum(1 for _, y in rows if y == 0),
                            1: sum(1 for _, y in rows if y == 1)})
    a = stratified_split(df, "label", ["id"], n_buckets=64)
    b = stratified_split(df.repartition(7), "label", ["id"], n_buckets=64)
    c = stratified_split(df, "label", ["id"])
    got = {r.label: (r.tr, r.te) for r in a.groupBy("label").agg(
        F.count_if(F.col("split") == "train").alias("tr"),
        F.count_if(F.col("split") == "test").alias("te")).collect()}
    assert got == expected
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == 200
    got_c = {r.label: (r.tr, r.te) for r in c.groupBy("label").agg(
        F.count_if(F.col("split") == "train").alias("tr"),
        F.count_if(F.col("split") == "test").alias("te")).collect()}
    assert got_c == expected


def test_split_moves_only_the_rows_at_the_cut(spark, sf_small):
    reports = spark.read.parquet(f"{sf_small}/accident_reports.parquet").selectExpr(
        "report_id", "received_at", "int(report_id % 3 = 0) AS label", "Cause_of_accident")
    split = stratified_split(reports, "label", ["report_id", "received_at"])
    plan = split._jdf.queryExecution().optimizedPlan().toString()
    settled, ranked = plan.split("Window")[0], plan.split("Window")[1:]
    assert plan.startswith("Union") and len(ranked) == 1 and "Join" not in plan
    assert "Aggregate" not in settled
    # Repeated rows share a hash; the sizes stay exact all the same.
    twice = reports.unionByName(reports)
    counts = {r.label: r["count"] for r in twice.groupBy("label").count().collect()}
    got = stratified_split(twice, "label", ["report_id", "received_at"]).groupBy("label").agg(
        F.count_if(F.col("split") == "train").alias("tr"),
        F.count_if(F.col("split") == "test").alias("te")).collect()
    assert {r.label: (r.tr, r.te) for r in got} == split_sizes(counts)


def test_metrics_example(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0), (1, 0)], "label int, prediction int")
    assert accuracy(df).first().accuracy == 0.5
    cells = sorted(tuple(r) for r in confusion_matrix(df).collect())
    assert cells == [(0, 0, 2), (0, 1, 0), (1, 0, 2), (1, 1, 0)]
    report = {r.class_name: r for r in classification_report(df).collect()}
    assert (report["1"].precision, report["1"].recall, report["1"].f1) == (0.0, 0.0, 0.0)
    assert report["0"].precision == 0.5 and report["0"].recall == 1.0
    assert report["macro avg"].support == 4 and report["weighted avg"].support == 4


def test_confusion_matrix_single_class(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    assert [tuple(r) for r in confusion_matrix(df).collect()] == [(0, 0, 2)]


def test_latest_versions_any_order_any_batches(spark):
    rows = [(1, 10, "a"), (1, 30, "c"), (1, 20, "b"), (2, 5, "x"), (2, 5, "x"), (3, 1, None)]
    df = spark.createDataFrame(rows, "report_id long, received_at long, v string")
    expected = sorted([(1, 30, "c"), (2, 5, "x"), (3, 1, None)], key=repr)
    assert sorted((tuple(r) for r in latest_versions(df).collect()), key=repr) == expected
    newer_first = latest_versions(df.where("received_at >= 20"))
    merged = merge_versions(newer_first, df.where("received_at < 20"))
    assert sorted((tuple(r) for r in merged.collect()), key=repr) == expected


def test_scale_conf_sizes_partitions():
    from roadrisk.session import scale_conf
    conf = scale_conf(100 * 2 ** 40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 2 ** 40 // (128 << 20)
    assert int(scale_conf(1 << 20, 8)["spark.sql.shuffle.partitions"]) == 16
