"""The forest tells made-up secrets from harmless strings on findings it has not seen."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from roadrisk.llm.secret_scan import candidates, common_words, fit_forest, judged

WORDS = ["road", "bridge", "weather", "driver", "collision", "signal", "morning", "council"]


def made_up(rng, secret):
    """A made-up text with one made-up key, or with a harmless string of a similar length."""
    prose = " ".join(rng.choice(WORDS) for _ in range(8))
    digest = hashlib.sha256(str(rng.random()).encode()).hexdigest()[:rng.choice([32, 40])]
    if secret:
        return f'{prose} {rng.choice(["api_key", "token", "secret"])} = "{digest}" {prose}'
    harmless = rng.choice(["".join(rng.choice(WORDS) for _ in range(4)), str(rng.random())[2:] * 2,
                           "-" * 30])
    return f"{prose} {harmless} {prose}"


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, i % 3 == 0), f"src/{i}") for i in range(900)]
    docs = spark.createDataFrame([*rows, (None, None, None), (-1, "", "x")],
                                 "doc_id bigint, text string, path string")
    found = candidates(docs, common_words(docs), path_column="path").withColumn(
        "label", F.col("doc_id") % 3 == 0)
    assert found.count() == 900
    forest = fit_forest(found.where("doc_id < 600").withColumn("is_secret", F.col("label")))
    tested = judged(found.where("doc_id >= 600"), forest).collect()
    assert sum(r.label == r.is_secret for r in tested) >= 0.98 * len(tested)
    with pytest.raises(ValueError):
        fit_forest(found.limit(0).withColumn("is_secret", F.col("label")))


def test_value_is_split_from_its_name(spark):
    # Made-up secrets and settings, for this test only.
    digest = hashlib.sha256(b"made up").hexdigest()[:40]
    texts = [f"export API_TOKEN={digest}\n", "DB_PASSWORD=x7Kq9w", "see aGVsbG8gd29ybGQhIQ== there",
             f"A_VERY_LONG_SETTING_NAME={digest}", "key " + "AKIA" + "Z7" * 8]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {(r.doc_id, r.start): r for r in candidates(docs, frozenset()).collect()}
    values = {(0, 17): digest, (1, 12): "x7Kq9w", (2, 4): "aGVsbG8gd29ybGQhIQ==",
              (3, 0): "A_VERY_LONG_SETTING_NAME", (3, 25): digest, (4, 4): "AKIA" + "Z7" * 8}
    assert {k: r.value_sha256 for k, r in found.items()} == {
        k: hashlib.sha256(v.encode()).hexdigest() for k, v in values.items()}
    assert [k for k, r in sorted(found.items()) if r.assigned] == [(0, 17), (1, 12), (3, 25)]
    assert [k for k, r in sorted(found.items()) if r.cued] == [(0, 17), (1, 12)]
    assert [k for k, r in found.items() if r.known_form] == [(4, 4)]


def test_rare_secrets_stay_in_the_training_sample(spark):
    rng = random.Random(5)
    rows = [(i, made_up(rng, i % 500 == 0)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = candidates(docs, common_words(docs)).withColumn("is_secret", F.col("doc_id") % 500 == 0)
    tested = judged(found.drop("is_secret"), fit_forest(found, most=20)).where("doc_id % 500 = 0")
    assert [r.is_secret for r in tested.collect()] == [True] * 4
