"""The quality classifier: held-out accuracy, its discriminant and odd rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from roadrisk.llm.quality_classifier import (
    CHUNK_BYTES,
    USUAL,
    document_quality_scores,
    fit,
    score_quality,
    with_statistics,
)

DOCS, LABELS = "doc_id bigint, text string, score string", "doc_id bigint, quality int"


def invented(i: int) -> tuple[str, int]:
    """A text made up for the test, and whether it is plain prose."""
    draw = random.Random(i)
    words = ["".join(draw.choices("aeioutnrs", k=draw.randint(2, 9))) for _ in range(80)]
    kind = i % 4
    if kind == 0:
        words = [w + draw.choice(["###", "$$", "&&&"]) for w in words]
    elif kind == 1:
        words = words[:3] * 30
    return " ".join(words) + ".", int(kind > 1)


def scores(spark, docs, labels):
    found = score_quality(spark.createDataFrame(docs, DOCS).repartition(3),
                          spark.createDataFrame(labels, LABELS))
    return [tuple(r) for r in found.collect()]


def test_held_out_texts_are_told_apart(spark):
    texts = {i: invented(i) for i in range(400)}
    got = scores(spark, [(i, t, None) for i, (t, _) in texts.items()],
                 [(i, good) for i, (_, good) in texts.items()])
    unseen = [(s, texts[i][1]) for i, held, s, _ in got if held]
    assert {i for i, held, *_ in got if held} == {
        i for i in texts if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum((s >= 0.3) == good for s, good in unseen) >= 0.97 * len(unseen)


def test_held_out_labels_are_not_read(spark):
    docs = [(i, invented(i)[0], None) for i in range(60)]
    labels = [(i, invented(i)[1]) for i in range(60)]
    turned = [(i, 1 - q if zlib.crc32(str(i).encode()) % 5 == 0 else q) for i, q in labels]
    assert sorted(scores(spark, docs, labels)) == sorted(scores(spark, docs, turned))


def test_accuracy_on_tables(spark, sf_mid):
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet"))
    held = document_quality_scores(spark, sf_mid).where("held_out").join(labels, "doc_id")
    right, n = held.agg(F.count_if(F.col("predicted") == F.col("quality")), F.count("*")).first()
    assert right >= 0.95 * n


def test_discriminant_equals_normal_densities():
    draw = np.random.default_rng(1)
    rows = [draw.normal(m, s, (5000, 2)) for m, s in ((0, 1), (2, 3))]
    model = fit(np.array([5000, 5000]), np.array([r.sum(0) for r in rows]),
                np.array([r.T @ r for r in rows]), shrinkage=0, ridge=0)
    at = np.array([[0.0, 0.0], [5.0, 5.0], [1.0, -1.0]])

    def density(x, mean, deviation):
        return np.exp(-((x - mean) ** 2).sum(1) / 2 / deviation ** 2) / deviation ** 2

    bad, good = density(at, 0, 1), density(at, 2, 3)
    assert np.allclose(model.probability(at), good / (bad + good), atol=0.02)


def test_odd_rows(spark):
    docs = [(i, invented(i)[0], "own") for i in range(20)]
    odd = [(100, None, "own"), (101, "", "own"), (None, "no id", None), (1, invented(1)[0], None),
           (102, "\n" * 5000, ""), (103, "word " * 1000, "")]
    got = scores(spark, docs + odd, [(i, i % 2) for i in range(20)] + [(3, None), (4, 7)])
    assert len(got) == 26 and all(0 <= s <= 1 for _, _, s, _ in got)
    assert len({s for i, _, s, _ in got if i == 1}) == 1
    assert len({s for i, _, s, _ in got if i in (100, 101)}) == 1


def test_without_labels_or_rows(spark):
    assert [r[2] for r in scores(spark, [(1, "one text", None)], [])] == [0.5]
    assert scores(spark, [], [(1, 1)]) == []


def test_very_long_text_in_parts(spark):
    line = "some words of plain prose, and a stop.\n"
    long = line * (2 * CHUNK_BYTES // len(line) + 1)
    rows = with_statistics(spark.createDataFrame([(1, long, ""), (2, line, ""), (3, "é" * CHUNK_BYTES, "")],
                                                 DOCS), "doc_id", "text").orderBy("id").collect()
    capitals, beyond = list(USUAL).index("capitals"), list(USUAL).index("beyond_ascii")
    assert rows[0]["statistics"][capitals] < rows[1]["statistics"][capitals] < 0
    assert rows[2]["statistics"][beyond] > 10_000
