"""Phrases: against plain counting, the summary's guarantee, long texts and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from roadrisk.llm import phrases
from roadrisk.llm.phrases import Summary, collocations

SCHEMA = "lang string, text string, phrase string"


def plain(rows, longest=3, least=10, top=2000, contained=50):
    """The same result by counting every phrase one at a time."""
    counts, words = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            own.update(tuple(found[i:i + k]) for k in range(1, longest + 1)
                       for i in range(len(found) - k + 1))
    result = set()
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= contained * a
                   and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, k = min((10 ** 6 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.add((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return result


def found(spark, rows, **settings):
    docs = spark.createDataFrame([(lang, text, "own") for lang, text in rows], SCHEMA)
    return [tuple(r) for r in collocations(docs.repartition(3), **settings).collect()]


def invented(seed: int, texts: int) -> list[tuple[str | None, str | None]]:
    """Texts made up for the test, with a few sayings among random words."""
    draw = random.Random(seed)
    sayings = ["New York", "once upon a", "vis-à-vis", "ÉTAT civil", "on the other"]
    rows = []
    for _ in range(texts):
        parts = [draw.choice(sayings) if draw.random() < 0.2 else draw.choice("the of a In to Z é".split())
                 for _ in range(draw.randint(0, 60))]
        text = "".join(p + draw.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", " "]) for p in parts)
        rows.append((draw.choice(["en", "fr", None]), text))
    return rows


def test_equals_plain_counting(spark):
    rows = invented(3, 300) + [("en", None), (None, ""), ("de", "zu kurz"), ("fr", " .,. ")]
    expected = plain(rows)
    got = found(spark, rows)
    assert set(got) == expected and len(got) == len(expected) > 50
    assert set(found(spark, rows, top=5, least=3, longest=4)) == plain(rows, 4, 3, 5)


def test_small_summaries_lose_nothing(spark, monkeypatch):
    rows = invented(4, 200)
    monkeypatch.setattr(phrases, "SUMMARY_BYTES", 1000)
    assert set(found(spark, rows)) == plain(rows)


def test_long_text_is_cut_without_loss():
    text = (" ".join(random.Random(1).choices(["ab", "Cd.", "e", "ab,"], k=3000))).encode()
    whole = phrases.Phrases([text], "en", 3)

    def tally(parts):
        total = Counter()
        for part in parts:
            for length, words, counts in part.counted(lambda n: np.ones(len(n), bool)):
                total.update(dict(zip(words.to_pylist(), counts.tolist())))
            total["", "words"] += part.n_words
        return total

    before, phrases.CHUNK_BYTES = phrases.CHUNK_BYTES, 50
    try:
        batch = pa.RecordBatch.from_pydict({"group": ["en"], "text": [text.decode()]})
        parts = [p for _, p in phrases._phrases(iter([batch]), 3)]
    finally:
        phrases.CHUNK_BYTES = before
    assert len(parts) > 100 and tally(parts) == tally([whole])


def test_summary_keeps_every_frequent_item():
    draw = np.random.default_rng(2)
    items = np.concatenate([np.repeat(np.arange(50), 40), np.arange(100, 9000)]).astype(np.uint32)
    draw.shuffle(items)
    summary = Summary(len(items) // 40 + 1)
    for part in np.array_split(items, 30):
        summary.add(*np.unique(part, return_counts=True))
    kept = summary.frequent(40)
    assert set(range(50)) <= set(kept.tolist()) and len(kept) <= summary.capacity
    assert summary.missing < 40


def test_empty_table(spark):
    assert found(spark, []) == []


def test_each_task_holds_one_summary(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SUMMARY_BYTES", 64)
    texts = spark.range(200).selectExpr("'en' AS group", "concat('word', id, ' next') AS text")
    own, by_id = [], type(texts).repartitionById

    def dealt(df, parts, column):
        out = by_id(df, parts, column)
        own.extend(out.select(column, F.spark_partition_id()).distinct().collect())
        return out

    monkeypatch.setattr(type(texts), "repartitionById", dealt)
    phrases.frequent_filter(texts, 2, 10)
    assert len(own) > 8 and len({task for _, task in own}) == len(own)
