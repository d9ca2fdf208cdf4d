"""Quality measures against a plain version, and the learned rules against labelled documents."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from roadrisk.llm import quality_rules
from roadrisk.llm.quality_rules import document_quality, fit_votes, judged, keep_good_documents

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = SPACE.findall(text)
    lines = [x for x in text.split("\n") if SPACE.search(x)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1
               for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_version(spark):
    rng = random.Random(3)
    texts = ["", None, " \n ", "a b c d e " * 3, "x\n\nx\n \n x\nx", "é#ñ *|<>&%$ \x1c z\x85",
             "one two three four", "w " * 20_000, "same words here " * 2]
    texts += ["".join(rng.choice("ab c\nd# \tE") for _ in range(rng.randint(1, 400)))
              for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in judged(docs).collect():
        want = plain(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)


def test_learns_which_votes_mean_good():
    rng = np.random.default_rng(0)
    good = rng.random(5000) < 0.8
    right = rng.random((5000, 4)) < [0.95, 0.9, 0.8, 0.7]
    votes = np.where(right, good[:, None], ~good[:, None]).astype(int)
    share, accuracy = fit_votes(votes, np.ones(5000))
    assert abs(share - 0.8) < 0.03
    assert np.abs(accuracy - [0.95, 0.9, 0.8, 0.7]).max() < 0.04


def test_agrees_with_labels(spark, data_root):
    tables = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = document_quality(spark, tables).join(labels, "doc_id").collect()
    clean = [r.kept for r in rows if r.quality == 1]
    poor = [r.kept for r in rows if r.quality == 0]
    assert sum(clean) >= 0.97 * len(clean)
    assert sum(poor) <= 0.1 * len(poor)


def test_filter_keeps_columns_and_bears_clashing_names(spark):
    prose = "The road was wet and the driver did not see the bend until it was far too late."
    docs = spark.createDataFrame([(1, prose, 5, "x"), (1, prose, 5, "x"), (None, None, None, None),
                                  (3, "buy!! now!! ### $$$", 1, "y")],
                                 "doc_id bigint, text string, n_words int, kept string")
    got = keep_good_documents(docs)
    assert got.columns == docs.columns
    assert [tuple(r) for r in got.collect()] == [(1, prose, 5, "x")] * 2
    assert keep_good_documents(docs.limit(0)).count() == 0


def test_long_text_measured_in_parts(monkeypatch):
    draw = random.Random(8)
    lines = [" ".join(draw.choices(["Ab", "ç#", "e!", "12", "wort"], k=draw.randint(0, 9)))
             for _ in range(400)]
    texts = ["\n".join(lines), " \t".join(map(str, range(3000))), "x" * 5000, "a b c d e f a b c d e"]
    expected = zip(*quality_rules._measured_texts(pa.array(texts)))
    monkeypatch.setattr(quality_rules, "CHUNK_BYTES", 100)
    monkeypatch.setattr(quality_rules, "HASHES", 64)
    for text, measures in zip(texts, expected):
        assert quality_rules.measured_long_text(text.encode()) == list(measures)


def test_one_very_long_text_of_short_words(spark):
    text = "a b c d " * 4_000_000
    row = quality_rules.measured(spark.createDataFrame([(text,)], "text string")).drop(
        "text").first()
    assert row["n_words"] == row["n_repeat_words"] == 16_000_000 and row["n_distinct_words"] == 4
