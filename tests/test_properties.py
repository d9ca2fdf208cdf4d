"""Property tests: Spark expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import math
import re
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadrisk.functions import day_number, hour_of_day, keyword_category, parse_number
from roadrisk.operators.split import split_sizes

DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
CLOCK = re.compile(r"([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]")
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_hour(t):
    return int(t.split(":")[0]) if t is not None and CLOCK.fullmatch(t) else 0


def py_number(t):
    return float(t) if t is not None and NUMBER.fullmatch(t) else None


def py_category(t):
    s = (t or "").lower()
    if "speed" in s:
        return "Speeding"
    if "drunk" in s or "alcohol" in s:
        return "Drunk Driving"
    if "distract" in s:
        return "Distracted Driving"
    if "weather" in s:
        return "Weather"
    return "Other"


clock_like = st.one_of(
    st.builds(lambda h, m, s: f"{h}:{m}:{s}", st.integers(0, 30), st.integers(0, 70),
              st.integers(0, 70)),
    st.builds(lambda h, m: f"{h:02d}:{m:02d}", st.integers(0, 25), st.integers(0, 61)),
    st.text(alphabet=" 0123456789:.x", max_size=9),
    st.none(),
)
number_like = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
    st.integers(-10**6, 10**6).map(str),
    st.text(alphabet="+-.e0123456789 x_", max_size=8),
    st.none(),
)
cause_like = st.one_of(
    st.lists(st.sampled_from(["Speed", "DRUNK", "alcohol", "Distracted", "bad weather", "lane",
                              "Ünicode", " ", "-"]), max_size=4).map(" ".join),
    st.none(),
)


def _values(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@settings(max_examples=15, deadline=None)
@given(st.lists(clock_like, min_size=1, max_size=40))
def test_hour_of_day_matches_rule(spark, values):
    assert _values(spark, values, hour_of_day) == [py_hour(v) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(number_like, min_size=1, max_size=40))
def test_parse_number_matches_rule(spark, values):
    got = _values(spark, values, parse_number)
    expected = [py_number(v) for v in values]
    for g, e in zip(got, expected):
        assert (g is None and e is None) or math.isclose(g, e, rel_tol=1e-12)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(DAYS + ["monday", "Wed", "Holiday", "Sunday "]),
                          st.none()), min_size=1, max_size=30))
def test_day_number_matches_rule(spark, values):
    expected = [DAYS.index(v) + 1 if v in DAYS else 1 for v in values]
    assert _values(spark, values, day_number) == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(cause_like, min_size=1, max_size=30))
def test_cause_category_matches_rule(spark, values):
    assert _values(spark, values, keyword_category) == [py_category(v) for v in values]


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(0, 4), st.integers(2, 10**7), min_size=1, max_size=5))
def test_split_sizes_laws(counts):
    n = sum(counts.values())
    n_test = math.ceil(Fraction(1, 5) * n)
    if n < 10 or n_test < len(counts) or n - n_test < len(counts):
        with pytest.raises(ValueError):
            split_sizes(counts)
        return
    sizes = split_sizes(counts)
    assert sum(te for _, te in sizes.values()) == n_test
    assert sum(tr for tr, _ in sizes.values()) == n - n_test
    for c, (tr, te) in sizes.items():
        assert tr + te == counts[c]
        exact = Fraction((n - n_test) * counts[c], n)
        assert math.floor(exact) <= tr <= math.floor(exact) + 1
