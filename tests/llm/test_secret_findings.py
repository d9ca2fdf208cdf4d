"""Secrets of several kinds in a table of documents, as the query finds them."""

import hashlib
import random

import pytest

from roadrisk.llm.secret_findings import document_secrets


def test_unquoted_and_known_keys_are_secrets(spark, tmp_path):
    rng = random.Random(7)

    def key(size):
        return hashlib.sha256(str(rng.random()).encode()).hexdigest()[:size]

    # Made-up secrets and harmless strings, for this test only.
    forms = [lambda: f'token = "{key(40)}"', lambda: f"export API_TOKEN={key(40)}",
             lambda: f"DB_PASSWORD={key(20)}", lambda: "uses " + "AKIA" + key(16).upper(),
             lambda: f"commit {key(40)}", lambda: "roadbridgeweathersignal",
             lambda: f"number {rng.randrange(10**15, 10**16)}"]
    rows = [(i, f"the road was closed {forms[i % 7]()}", "src") for i in range(700)]
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = document_secrets(spark, str(tmp_path)).collect()
    assert len(found) == 700
    assert all(r.is_secret == (r.doc_id % 7 < 4) for r in found)


def test_forest_removes_a_placeholder_that_its_context_speaks_for(spark, tmp_path):
    rng = random.Random(8)
    words = ["road", "bridge", "weather", "driver", "collision", "signal", "morning", "council"]

    def assigned(value):
        return " ".join(rng.choice(words) for _ in range(12)) + f' token = "{value}" ' + str(rng.random())

    # Made-up keys and placeholders, for this test only. Forty placeholders occur in eight texts each,
    # the last four in one.
    keys = [hashlib.sha256(str(rng.random()).encode()).hexdigest()[:40] for _ in range(200)]
    fillers = sorted({"_".join(rng.sample(words, 4)) for _ in range(60)})
    rng.shuffle(fillers)
    texts = [*map(assigned, keys), *(assigned(f) for f in fillers[:40] for _ in range(8)),
             *map(assigned, fillers[40:44])]
    spark.createDataFrame([(i, t, "src") for i, t in enumerate(texts)],
                          "doc_id bigint, text string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = {r.value_sha256: r.is_secret for r in document_secrets(spark, str(tmp_path)).collect()}
    assert all(found[hashlib.sha256(k.encode()).hexdigest()] for k in keys)
    assert not any(found[hashlib.sha256(f.encode()).hexdigest()] for f in fillers[:44])


@pytest.mark.parametrize("texts,expected", [
    (["no long word here", None], []),
    (["a roadbridgeweathersignal"], [False]),
    (['token = "' + "0f" * 20 + '"'], [True]),  # made up for this test
])
def test_one_kind_or_no_candidate(spark, tmp_path, texts, expected):
    spark.createDataFrame([(i, t, "src") for i, t in enumerate(texts)],
                          "doc_id bigint, text string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = document_secrets(spark, str(tmp_path))
    assert found.columns == ["doc_id", "start", "value_sha256", "p_secret", "is_secret"]
    assert [r.is_secret for r in found.collect()] == expected
