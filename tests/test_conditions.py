"""Sets of conditions against plain counting of every set."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from roadrisk.plans.conditions import condition_sets, count_sets, larger_sets


def test_sets_equal_plain_counting(spark):
    draw = random.Random(4)
    rows = []
    for _ in range(600):
        a, b, c = draw.choice("xyz"), draw.choice(["1", "2"]), draw.choice(["p & q", "", "r"])
        rows.append((a, b, c, int(draw.random() < (0.7 if (a, b) == ("x", "1") else 0.2))))
    n, severe = Counter(), Counter()
    for *values, label in rows:
        items = [f"{name}={v}" for name, v in zip(("first", "second", "third"), values)]
        for size in (1, 2, 3):
            for chosen in combinations(items, size):
                n[chosen] += 1
                severe[chosen] += label
    total = sum(r[3] for r in rows)
    expected = {(" & ".join(s), n[s], k) for s, k in severe.items()
                if 100 * k >= 5 * total and k * len(rows) > n[s] * total}
    df = spark.createDataFrame(rows, "first string, second string, third string, label int")
    got = condition_sets(df, ["first", "second", "third"], least_percent=5).collect()
    assert {(r.conditions, r.n, r.n_severe) for r in got} == expected and len(got) == len(expected)
    assert all(abs(r.lift - r.n_severe / r.n / (total / len(rows))) < 1e-9 for r in got)
    assert condition_sets(df.where("label = 0"), ["first"]).collect() == []


def test_sets_are_counted_over_all_batches_and_grow_from_frequent_parts(spark):
    rows = spark.range(30_001).selectExpr(
        "id % 3 = 0 AS severe", "IF(id % 2 = 0, array(0, 2), array(1)) AS items").coalesce(1)
    assert count_sets(rows, [(0,), (1,)], 3) == {(0,): (15_001, 5001), (1,): (15_000, 5000)}
    assert count_sets(rows, [(0, 2), (0, 1)], 3) == {(0, 2): (15_001, 5001), (0, 1): (0, 0)}
    # Items 0 and 1 are values of one column; of three items, every two must be frequent together.
    assert larger_sets([(0,), (1,), (2,)], [0, 0, 1]) == [(0, 2), (1, 2)]
    assert larger_sets([(0, 1), (0, 2), (1, 2), (0, 3)], [0, 1, 2, 3]) == [(0, 1, 2)]
