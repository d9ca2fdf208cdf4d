"""Shards are even in bytes, whole, and keep copies together."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from roadrisk.llm.sharding import document_shards, kd_shards


def check(rows, n_shards, slack):
    weights, slots = Counter(), defaultdict(list)
    for r in rows:
        weights[r.shard] += r.size or 0
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(weights.values()) <= slack * sum(weights.values()) / n_shards
    assert len(weights) == n_shards


def test_documents(spark, sf_mid):
    rows = document_shards(spark, sf_mid).collect()
    assert len(rows) == spark.read.parquet(f"{sf_mid}/documents.parquet").count()
    check(rows, 24, 1.2)  # the longest document has a third of a shard's bytes


def test_shards_follow_metadata_and_keep_copies_together(spark):
    docs = spark.range(0, 24_000, 1, 4).select(
        F.lit(10).alias("size"), (F.col("id") % 3).alias("language"),
        F.floor(F.col("id") / 6).alias("text"))
    rows = kd_shards(docs, ["language", "size"], 6, together=["text"]).collect()
    check(rows, 6, 1.02)
    languages, places = defaultdict(Counter), defaultdict(set)
    for r in rows:
        languages[r.shard][r.language] += 1
        places[r.language, r.text].add(r.shard)
    assert all(max(c.values()) >= 0.98 * sum(c.values()) for c in languages.values())
    assert sum(len(s) > 1 for s in places.values()) <= 6


def test_hot_group_is_split_and_small_groups_are_not(spark):
    docs = spark.range(0, 20_000, 1, 4).select(
        F.col("id").alias("doc_id"), F.lit(10).alias("size"),
        F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 5000).alias("digest"))
    rows = kd_shards(docs, ["size", "digest"], 7).collect()
    check(rows, 7, 1.01)
    places = defaultdict(set)
    for r in rows:
        places[r.digest].add(r.shard)
    assert sum(len(s) > 1 for s in places.values()) == 1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None, 9)] * 3, "doc_id bigint, size int, d int, slot int")
    assert sorted(r.slot for r in kd_shards(docs, ["d"], 1).collect()) == [0, 1, 2]
    assert kd_shards(docs, ["d"], 4).count() == 3
    assert kd_shards(docs.limit(0), ["d"], 4).count() == 0


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(i, i + 1, "own") for i in range(40)],
                                 "row bigint, size bigint, part string")
    found = kd_shards(docs, ["row"], 4)
    assert found.columns == ["row", "size", "part", "shard", "slot"]
    assert sorted((r.row, r.size, r.part) for r in found.collect()) == [
        (i, i + 1, "own") for i in range(40)]
