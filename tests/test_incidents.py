"""Runs of accidents and unusual weeks on small tables made up for the test."""

from __future__ import annotations

import datetime as dt

from roadrisk.plans.incidents import runs_of, unusual_days


def test_runs_join_across_midnight_and_at_exactly_the_gap(spark):
    start = dt.datetime(2024, 3, 1, 23, 0)
    minutes = {"a": [0, 30, 60, 90, 121, 200], "b": [0, 31], "c": [5, 5]}
    rows = [(area, start + dt.timedelta(minutes=m)) for area, at in minutes.items() for m in at]
    got = {tuple(r) for r in runs_of(spark.createDataFrame(rows, "area string, at timestamp")).collect()}
    assert got == {("a", start, start + dt.timedelta(minutes=90), 4),
                   ("c", start + dt.timedelta(minutes=5), start + dt.timedelta(minutes=5), 2)}


def test_a_week_is_unusual_above_three_deviations(spark):
    day = dt.date(2024, 1, 1)
    rows = [("a", day + dt.timedelta(days=7 * k), 4) for k in range(8)]
    rows += [("a", day + dt.timedelta(days=62), 11), ("b", day + dt.timedelta(days=62), 3)]
    got = {(r.area, r.accident_date): r for r in unusual_days(
        spark.createDataFrame(rows, "area string, accident_date date, n bigint")).collect()}
    last = got["a", day + dt.timedelta(days=62)]
    assert (last.n_week, last.expected, last.unusual) == (11, 4.0, True)
    assert not got["b", day + dt.timedelta(days=62)].unusual  # 3 is not more than 3 above 0
    assert got["a", day].expected is None and not got["a", day].unusual
