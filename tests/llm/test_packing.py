"""Packed sequences give back every document's tokens and need no padding."""

import os
import random
from collections import defaultdict

import numpy as np
import tokenizers

from roadrisk.llm.packing import (WINDOW, combinations, pack, plan, repeat_counts,
                                  token_ids)

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def unpacked(packed):
    """Token ids per document and length per sequence, checked for gaps."""
    docs, sequences = defaultdict(dict), defaultdict(dict)
    for r in packed.collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        assert r.start not in docs[r.doc_id] and r.offset not in sequences[r.sequence_id]
        docs[r.doc_id][r.start], sequences[r.sequence_id][r.offset] = ids, r.length
    for parts in (*docs.values(), *sequences.values()):
        at = 0
        for start in sorted(parts):
            assert start == at
            at += len(parts[start]) if isinstance(parts[start], list) else parts[start]
    return ({d: sum((p[k] for k in sorted(p)), []) for d, p in docs.items()},
            [sum(s.values()) for s in sequences.values()])


def test_round_trip(spark, sf_small):
    library = tokenizers.Tokenizer.from_file(PATH)
    odd = ["", None, " ", "a <|endoftext|> b", "tabs\t \n  two  spaces ", "é🙂\x00½", "x" * 9000,
           "word " * 5000, "don't we'll I'M"]
    rng = random.Random(2)
    odd += ["".join(rng.choice("ab.  \n\t '1\u00a0") for _ in range(rng.randint(1, 40)))
            for _ in range(2000)]
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").union(
        spark.createDataFrame([(-1 - i, t) for i, t in enumerate(odd)],
                              "doc_id bigint, text string")).repartition(3)
    got, lengths = unpacked(pack(docs, PATH))
    want = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids + [1]
            for r in docs.collect()}
    assert got == want
    assert all(n == WINDOW or n & (n - 1) == 0 for n in lengths)


def test_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([(None, "a", 1), (None, "a", 2)], "doc_id bigint, text string, ids int")
    assert sorted(r.length for r in pack(docs, PATH).collect()) == [2, 2]
    assert pack(docs.limit(0), PATH).count() == 0


def test_least_squares_uses_up_a_fitting_histogram():
    lengths = np.array([500, 1548] * 30 + [700, 700, 648] * 20 + [3])
    combos = combinations(np.unique(lengths), WINDOW)
    x = repeat_counts(combos, np.bincount(lengths, minlength=WINDOW + 1))
    assert sorted(np.round(x).astype(int).tolist()) == [20, 30]
    groups, left = plan(lengths, WINDOW)
    assert len(groups) == 50 and left == [len(lengths) - 1]


def test_long_blank_runs_are_encoded_like_the_library():
    plain = tokenizers.Tokenizer.from_file(PATH)
    for text in (" " * 1_000_000 + "a", "b" + "\n" * 2_000_000, "a" + " " * 99_999 + "b"):
        assert token_ids(text, PATH).tolist() == plain.encode(
            text, add_special_tokens=False).ids


def test_combinations_cover_all_lengths():
    found = combinations(np.arange(1, 2048), 2048)
    assert (found.sum(1) == 2048).all() and len(found) < 25_000
    assert len(np.unique(found)) == 2048  # every length, and 0 for pairs
    assert [680, 680, 688] in combinations(np.array([680, 688]), 2048).tolist()
