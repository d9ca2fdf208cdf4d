"""Cross-validation of the severity forest: whole folds, the choice of the best, the kept model."""

import os

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from roadrisk.operators.models import load_model, score, training_rows
from roadrisk.plans import tuning
from roadrisk.plans.common import clean_reports


def test_best_setting_is_kept(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(tuning, "run_folder", lambda *_: str(tmp_path))
    rows = tuning.tune_severity_model(spark, sf_small, ((2, 2), (5, 6))).collect()
    clean = clean_reports(spark, sf_small)
    assert [(r.num_trees, r.max_depth, r.n) for r in rows] == [(2, 2, clean.count()), (5, 6, clean.count())]
    assert [r.best for r in rows] == [r.accuracy == max(x.accuracy for x in rows) for r in rows]
    model = load_model(os.path.join(tmp_path, "model"))
    best = next(r for r in rows if r.best)
    assert model.stages[-1].getNumTrees == best.num_trees
    assert score(model, clean).count() == clean.count()


def test_each_row_is_predicted_by_forests_that_did_not_see_its_fold(spark):
    # The label follows the input within a fold and is reversed in the others, so that only a forest
    # that had seen a row's own fold could be right about it.
    rows = [(Vectors.dense([x, fold]), float(x if fold == 0 else 1 - x), fold)
            for x in (0, 1) for fold in (0, 1) for _ in range(20)]
    table = spark.createDataFrame(rows, ["features", "label", "fold"]).withColumn(
        "fold", F.col("fold").cast("int"))
    assert tuning.cross_validate(table, [(3, 2)], folds=2) == {(3, 2): (80, 0)}


def test_settings_share_the_training_rows_of_a_fold(spark, monkeypatch):
    dealt = []
    monkeypatch.setattr(tuning, "training_rows", lambda *a: dealt.append(a) or training_rows(*a))
    table = spark.createDataFrame([(Vectors.dense([i % 5]), float(i % 2), i % 3) for i in range(60)],
                                  ["features", "label", "fold"])
    counts = tuning.cross_validate(table, [(2, 1), (2, 2), (3, 2)], folds=3)
    assert [n for n, _ in counts.values()] == [60, 60, 60] and len(dealt) == 3


def test_too_few_reports(spark, sf_small, monkeypatch):
    monkeypatch.setattr(tuning, "clean_reports", lambda *a: clean_reports(*a).limit(9))
    with pytest.raises(ValueError):
        tuning.tune_severity_model(spark, sf_small)
