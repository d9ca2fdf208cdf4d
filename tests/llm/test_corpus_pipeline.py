"""What each stage of the corpus pipeline keeps, on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioulnrst", k=draw.randint(2, 8)))
                    for _ in range(words)).capitalize() + "."


def test_stages_take_effect_and_leave_clean_documents_alone(spark, tmp_path):
    passage = prose(99, 14)
    texts = {i: prose(i) for i in range(30)}
    texts |= {40: texts[1], 41: texts[2] + " more", 42: prose(42) + " " + passage,
              43: prose(43) + " write to someone@example.org", 44: "### $$$ " * 40, 45: None, 46: ""}
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in texts.items()], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    clean = set(range(30)) | {43}
    assert set(kept["quality rules"]) == clean | {40, 41, 42}
    assert set(kept["near-duplicates"]) == clean | {42}
    assert set(kept["benchmark decontamination"]) == clean
    masked = kept["personal data"][43]
    assert masked.text.endswith("write to <email>") and masked.n_chars == len(masked.text)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == clean


def test_empty_table(spark, tmp_path):
    for name, schema in (("documents", SCHEMA), ("benchmark", "item_id string, text string")):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
