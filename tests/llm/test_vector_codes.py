"""Vector codes: against plain Lloyd rounds on whole numbers, and odd rows."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from roadrisk.llm.vector_codes import codebook_digest, compress, nearest

SCHEMA = "vec_id bigint, embedding array<double>, label int, code string"


def plain(rows: dict[int, list[float]], parts=4, entries=256, rounds=4):
    """The same codes one vector at a time, comparing every entry in every round."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows.items()}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def assign():
        return {i: [min((sum((a - b) ** 2 for a, b in zip(v[p], e)), k)
                        for k, e in enumerate(books[p])) for p in range(parts)]
                for i, v in cut.items()}

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [cut[i][p] for i in cut if found[i][p][1] == k]
                if own:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    return {i: ([k for _, k in f], sum(d for d, _ in f)) for i, f in assign().items()}, books


def coded(spark, rows, **settings):
    found, books = compress(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id",
                            "embedding", **settings)
    return [(r["row"], r["code"], r["error"]) for r in found.collect()], books


def test_codes_equal_plain_rounds(spark):
    draw = random.Random(5)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = {i: [c + draw.gauss(0, 0.2) for c in draw.choice(centres)] for i in range(300)}
    rows |= {i: [round(draw.random(), 1)] * 8 for i in range(300, 340)}  # many ties
    expected, books = plain(rows, entries=9)
    got, found = coded(spark, [(i, v, 0, "x") for i, v in rows.items()], entries=9)
    assert {r.vec_id: (code, error) for r, code, error in got} == expected
    assert found.tolist() == books


def test_odd_rows(spark):
    good = [(i, [float(i), 0.5, -0.25, 1e-9], None, "own") for i in range(5)]
    bad = [(10, None, 1, ""), (11, [1.0, None, 0.0, 0.0], 1, ""),
           (12, [float("nan"), 0.0, 0.0, 0.0], 1, ""), (13, [float("inf"), 0.0, 0.0, 0.0], 1, "")]
    got, books = coded(spark, good + good[:2] + bad + [(None, [9.0, 9.0, 9.0, 9.0], 1, "")])
    assert len(got) == 8 and books.shape[1] == 8  # repeated rows count; the null id comes last
    assert sorted(r.code for r, _, _ in got) == ["", *["own"] * 7]  # the caller's own column
    assert all(error == 0 for _, _, error in got)


def test_empty_table(spark):
    got, books = coded(spark, [])
    assert got == [] and books.size == 0


def test_vectors_of_different_lengths_are_refused(spark):
    with pytest.raises(ValueError, match="one length"):
        coded(spark, [(1, [1.0] * 4, 0, ""), (2, [1.0] * 8, 0, "")])


def test_large_components_stay_exact():
    points = np.array([[2 ** 28, -2 ** 28], [2 ** 28 - 1, 3]])
    book = np.array([[2 ** 28, 2 ** 28], [0, 0]])
    zero = np.zeros(2, np.int64)
    entry, distance = nearest(points, book, np.ones(2, bool), zero, zero)
    assert entry.tolist() == [1, 0]
    assert distance.tolist() == [2 * 2 ** 56, (2 ** 28 - 3) ** 2 + 1]


def test_digest_joins_components():
    assert codebook_digest(np.array([[[1, -2]], [[3, 4]]])) == hashlib.sha256(
        b"1,-2,3,4").hexdigest()
