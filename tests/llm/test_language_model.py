"""Scores against a plain word model, a plain context tree, and held-out documents."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from roadrisk.llm.language_model import DEPTH, document_scores, looked_up, score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def kt(n, k):
    return math.lgamma(n - k + .5) + math.lgamma(k + .5) - math.lgamma(n + 1) - math.log(math.pi)


def plain_scores(train, texts):
    """Context-tree weighting node by node, with dictionaries."""
    counts = defaultdict(lambda: [0, 0])

    def decisions(text):
        data = bytes(DEPTH) + text.encode()
        for i in range(DEPTH, len(data)):
            for b in range(8):
                path = (1 << b) | (data[i] >> (8 - b))
                yield data[i - DEPTH:i], path, (data[i] >> (7 - b)) & 1

    for text in train:
        for context, path, bit in decisions(text):
            for d in range(DEPTH + 1):
                counts[context[DEPTH - d:], path][bit] += 1
    weighted, below = {}, defaultdict(float)
    for key in sorted(counts, key=lambda k: -len(k[0])):
        own = kt(sum(counts[key]), counts[key][1])
        weighted[key] = own if len(key[0]) == DEPTH else math.log(
            (math.exp(own - own) + math.exp(below[key] - own)) / 2) + own
        if key[0]:
            below[key[0][1:], key[1]] += weighted[key]

    def chance(context, path, bit):
        found = None
        for d in range(DEPTH, -1, -1):
            key = (context[DEPTH - d:], path)
            n = counts.get(key, [0, 0])
            if d and not sum(n):
                continue
            own = (n[bit] + .5) / (sum(n) + 1)
            share = 1 if found is None else math.exp(kt(sum(n), n[1]) - weighted[key]) / 2
            found = share * own + (1 - share) * (found or 0)
        return found

    return [sum(math.log10(chance(*d)) for d in decisions(t)) for t in texts]


def test_matches_plain_models(spark, tmp_path):
    texts = ["the cat sat on the mat", "The dog sat on the log", "", None, "the cat", "éa éb\n x",
             "a rat ran to the cat and the dog", "the cat sat on the mat", "zzz new words", "on the"]
    path = str(tmp_path / "docs")
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(path)
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    assert any(held)
    words = [WORD.findall((t or "").lower()) + [None] for t in texts]
    train = Counter(w for ws, h in zip(words, held) if not h for w in ws)
    total = sum(train.values()) + len(train) + 1
    want = plain_scores([t or "" for t, h in zip(texts, held) if not h], [t or "" for t in texts])
    rows = score_texts(spark.read.parquet(path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ws = words[r.doc_id]
        assert (r.held_out, r.n_tokens) == (held[r.doc_id], len(ws))
        assert r.n_known == sum(train[w] > 0 for w in ws)
        assert r.train_tokens == sum(train.values())
        assert math.isclose(r.base_score, sum(math.log10((train[w] + 1) / total) for w in ws))
        assert math.isclose(r.score, want[r.doc_id], abs_tol=1e-6), r


def test_codes_held_out_documents(spark, sf_mid):
    size = {r.doc_id: len(r.text.encode())
            for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}
    rows = [r for r in document_scores(spark, sf_mid).collect() if r.held_out]
    bits = -sum(r.score for r in rows) * math.log2(10) / sum(size[r.doc_id] for r in rows)
    assert bits < 2.5  # per byte


def test_missing_model_entries_are_an_error():
    known, values = np.array([2, 5, 9]), np.array([0.2, 0.5, 0.9])
    assert looked_up(np.array([9, 2, 2]), known, values).tolist() == [0.9, 0.2, 0.2]
    assert looked_up(known[:0], known[:0], values[:0]).tolist() == []
    for keys in ([3], [10], [2, 6]):
        with pytest.raises(ValueError):
            looked_up(np.array(keys), known, values)
    with pytest.raises(ValueError):
        looked_up(np.array([2]), known[:0], values[:0])
