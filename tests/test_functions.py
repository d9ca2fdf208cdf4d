"""Edge cases of the Column expressions, on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadrisk.functions import (
    contains_any,
    day_number,
    hour_from_prefix,
    hour_of_day,
    is_number,
    keyword_category,
    null_tokens,
    parse_number,
)
from roadrisk.functions.text import SEVERE_KEYWORDS


def _apply(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_number(spark):
    values = ["3", "2.5", "0", "unrated", None, "NaN", "Infinity", "1d", "1_0", " 3", "-1e3",
              ".5", "5.", "+2", "1.5.2", ""]
    got = _apply(spark, values, parse_number)
    assert got == [3.0, 2.5, 0.0, None, None, None, None, None, None, None, -1000.0, 0.5, 5.0,
                   2.0, None, None]


def test_is_number_is_false_for_null(spark):
    assert _apply(spark, [None, "x", "7"], is_number) == [False, False, True]


def test_hour_of_day(spark):
    values = ["7:05:00", "07:05:00", "17:02:00", "17:02", "24:00:00", "25:10:00", "12:61:00",
              " 8:15:00", "7.45", "unknown", "noon", None, "23:59:59", "0:0:0"]
    assert _apply(spark, values, hour_of_day) == [7, 7, 17, 0, 0, 0, 0, 0, 0, 0, 0, 0, 23, 0]


def test_hour_of_day_can_keep_nulls(spark):
    assert _apply(spark, ["x", "5:00:00"], lambda c: hour_of_day(c, default=None)) == [None, 5]


def test_hour_from_prefix(spark):
    values = ["25:10:00", "24:00:00", "17:02", " 8:15:00", "07:05:00", "7.45", "unknown", None,
              "-3:00", "12"]
    assert _apply(spark, values, hour_from_prefix) == [25, 24, 17, 8, 7, 0, 0, 0, -3, 12]


def test_day_number(spark):
    values = ["Monday", "Sunday", "sunday", "Holiday", "Wed", "sunday ", "Unknown", None,
              "Thursday"]
    assert _apply(spark, values, day_number) == [1, 7, 1, 1, 1, 1, 1, 1, 4]


def test_cause_category(spark):
    values = ["Alcohol and speed", "ALCOHOL", "Overtaking", "Overspeeding", "Speed and alcohol",
              "Distracted by phone", "Bad WEATHER", "Drunk driving", None, "Excessive  speed"]
    assert _apply(spark, values, keyword_category) == [
        "Speeding", "Drunk Driving", "Other", "Speeding", "Speeding", "Distracted Driving",
        "Weather", "Drunk Driving", "Other", "Speeding"]


def test_severe_keywords(spark):
    values = ["Slight", "Serious", "Non-fatal injury", "Highway", "Minor", "SERIOUS INJURY", None]
    got = _apply(spark, values, lambda c: contains_any(c, SEVERE_KEYWORDS).cast("int"))
    assert got == [0, 1, 1, 1, 0, 1, 0]


@pytest.mark.parametrize("token", ["NA", "None", "", "N/A", "#N/A N/A", "-1.#QNAN", "<NA>"])
def test_tokens_become_null(spark, token):
    assert _apply(spark, [token], null_tokens) == [None]


@pytest.mark.parametrize("value", ["na", "Unknown", "none", "-", " NA"])
def test_look_alikes_stay(spark, value):
    assert _apply(spark, [value], null_tokens) == [value]
