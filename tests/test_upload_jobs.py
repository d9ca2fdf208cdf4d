"""Analyses and models per uploaded file, against a plain version over each file by itself."""

from __future__ import annotations

import csv
import os
import re
from collections import Counter
from statistics import mean, median

import numpy as np
import pytest

from roadrisk.functions import DAYS, NA_TOKENS
from roadrisk.operators import small_forests
from roadrisk.plans.upload_models import FEATURES, upload_severity_models
from roadrisk.sources.schemas import AREA, CAUSE, ENVIRONMENT_COLUMNS, RECORD_COLUMNS, SEVERITY

CLOCK = re.compile(r"([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]")
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def uploads(tables_dir):
    """Header and complete rows of every accepted upload, parsed with the csv module."""
    import pandas as pd

    lines = pd.read_parquet(os.path.join(tables_dir, "upload_lines.parquet"))
    for upload, group in lines.sort_values("line_no").groupby("upload_id"):
        texts = [t.removesuffix("\r") for t in group.line]
        texts[0] = texts[0].removeprefix("﻿")
        header, *rows = csv.reader([t for t in texts if t])
        if all(len(r) <= len(header) for r in rows):
            yield upload, header, [dict(zip(header, r)) for r in rows if len(r) == len(header)
                                   and not set(r) & set(NA_TOKENS)]


def ranked(values):
    return sorted(Counter(values).items(), key=lambda p: (-p[1], p[0]))


def summary(header, rows):
    def have(*columns):
        return all(c in header for c in columns)

    areas = ranked(r[AREA] for r in rows) if have(AREA) else []
    top = [n for _, n in areas[:20]]
    threshold = float(np.quantile(top, 0.7)) if top else None
    scores = [float(r[SEVERITY]) for r in rows if have(SEVERITY) and NUMBER.fullmatch(r[SEVERITY])]
    causes = ranked(r[CAUSE] for r in rows) if have(CAUSE) else []
    best = [ranked(r[c] for r in rows)[0][0] if rows and have(*ENVIRONMENT_COLUMNS) else None
            for c in ENVIRONMENT_COLUMNS]
    hour = day = None
    if rows and have("Time", "Day_of_week"):
        hour = ranked(int(r["Time"].split(":")[0]) if CLOCK.fullmatch(r["Time"]) else 0
                      for r in rows)[0][0]
        day = DAYS[ranked(DAYS.index(r["Day_of_week"]) if r["Day_of_week"] in DAYS else 0
                          for r in rows)[0][0]]
    return (len(rows), len(header), ", ".join(c for c in RECORD_COLUMNS if c not in header),
            len(areas) if have(AREA) else None,
            sum(n >= threshold for n in top) if have(AREA) else None, threshold,
            mean(scores) if scores else None,
            len({r[SEVERITY] for r in rows}) if have(SEVERITY) else None,
            causes[0][0] if causes else None,
            100 * sum(n for _, n in causes[:5]) / len(rows) if causes else None, *best, hour, day)


def test_a_model_for_every_upload_that_allows_one(spark, sf_mid, tmp_path):
    out = str(tmp_path / "out")
    got = {r.upload_id: r for r in upload_severity_models(spark, sf_mid, out).collect()}
    majority = right = tested = 0
    for upload, header, rows in uploads(sf_mid):
        row = got.pop(upload)
        features = [c for c in FEATURES if c in header]
        assert row.features == ", ".join(features)
        scores = [float(r[SEVERITY]) for r in rows if SEVERITY in header
                  and NUMBER.fullmatch(r[SEVERITY])]
        words = ("fatal", "serious", "severe", "major", "high")
        labels = Counter(
            (bool(NUMBER.fullmatch(r[SEVERITY])) and float(r[SEVERITY]) >= median(scores))
            if scores else any(w in r[SEVERITY].lower() for w in words)
            for r in rows) if SEVERITY in header else {}
        if not features or len(rows) < 10 or 1 in labels.values() or not labels:
            assert row.n_train is row.n_test is row.accuracy is None
            continue
        assert (row.n_train, row.n_test) == (len(rows) - -(-len(rows) // 5), -(-len(rows) // 5))
        tested, right = tested + row.n_test, right + row.accuracy * row.n_test
    assert not got and tested
    predictions = spark.read.parquet(os.path.join(out, "test_predictions")).toPandas()
    assert len(predictions) == tested and (
        predictions.label == predictions.prediction).sum() == round(right)
    for _, part in predictions.groupby("upload_id"):
        majority += part.label.value_counts().max()
    assert right >= majority - 0.1 * tested
    kept = spark.read.parquet(os.path.join(out, "models"))
    trees = spark.read.parquet(os.path.join(out, "trees")).groupBy("upload_id").count()
    assert kept.join(trees, "upload_id").where("count = 50").count() == kept.count() == trees.count()
    reasons = spark.read.parquet(os.path.join(out, "without_model"))
    assert reasons.where("reason IS NULL").count() == 0


def test_forest_learns_a_rule_of_two_features():
    draw = np.random.default_rng(3)
    x = draw.integers(0, 10, (2000, 4))
    y = ((x[:, 0] > 4) ^ (x[:, 2] > 6)).astype(int)
    trees = small_forests.fit(x[:1500], y[:1500], 30, seed=1)
    assert (small_forests.predict(trees, x[1500:]) == y[1500:]).mean() > 0.97
    assert all((t.feature[t.share == 0] == -1).all() for t in trees)  # pure nodes are leaves


def test_forest_on_equal_rows_gives_the_commoner_label():
    x, y = np.zeros((30, 2), np.int64), np.array([1] * 20 + [0] * 10)
    assert small_forests.predict(small_forests.fit(x, y, 50, seed=1), x[:2]).tolist() == [1, 1]


def test_a_kept_forest_is_no_larger_than_its_rows_need():
    draw = np.random.default_rng(5)
    x, y = draw.integers(0, 20, (40, 7)), draw.integers(0, 2, 40)
    trees = small_forests.fit(x, y, 50, seed=1)
    assert len(trees) == 50 and all(len(t.share) < 2 * len(x) for t in trees)
