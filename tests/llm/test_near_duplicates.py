"""Near-duplicate groups against all pairs compared in plain Python."""

import random
import re

import pytest

from roadrisk.llm import near_duplicates as module
from roadrisk.llm.near_duplicates import drop_near_duplicates, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(texts, width):
    sets = []
    for text in texts:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + width]) for i in range(max(len(w) - width + 1, bool(w)))})
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and 100 * common >= 80 * (len(a) + len(sets[j]) - common):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return [len(s) for s in sets], root


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block", [7, 500])
def test_groups_match_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    rng = random.Random(block)
    texts = ["", None, " \n", "one", "One ", "two words", "Two\\twords", "a b c d", "É a b c", "é a b c"]
    passage = [f"p{i}" for i in range(40)]
    for size in (12, 60, 300):
        base = [f"{size}w{i}" for i in range(size)]
        texts += [edited(rng, base, rng.randint(0, max(size // 25, 1))) for _ in range(40)]
        texts += [" ".join(passage + [f"{size}x{k}y{i}" for i in range(30)]) for k in range(25)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sizes, roots = plain(texts, 4)
    for r in near_duplicates(docs, shingle_words=4).collect():
        assert (r.n_shingles, r.component_id) == (sizes[r.doc_id], roots[r.doc_id]), r
        assert r.kept == (r.doc_id == r.component_id)


def test_pages_of_one_template_link_only_where_the_rest_agrees(spark):
    template = [f"t{i}" for i in range(240)]
    texts = []
    for page in range(30):
        own = [f"p{page}w{i}" for i in range(85)]
        texts += [" ".join(template + own), " ".join(template + own[:80] + [f"end{page}"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, shingle_words=4).collect()}
    assert found == dict(enumerate(plain(texts, 4)[1])) == {i: i - i % 2 for i in range(60)}


def test_filter_keeps_one_row_of_each_group(spark):
    text = "a road was closed after two cars had met on the bridge"
    docs = spark.createDataFrame(
        [(3, text, "x"), (3, text, "x"), (4, text.upper(), "y"), (None, text, "z"), (5, None, "n"),
         (3, "another text under the same id, of some length", "w")],
        "doc_id bigint, text string, kept string")
    got = drop_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id, r.kept) for r in got.collect()) == [(3, "w"), (3, "x"), (5, "n")]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_copy_without_id_keeps_the_links_of_its_class(spark):
    words = [f"word{i}" for i in range(80)]
    docs = spark.createDataFrame(
        [(None, " ".join(words).upper()), (None, " ".join(words).title()), (7, " ".join(words)),
         (9, " ".join([*words[:-1], "other"]))], "doc_id bigint, text string")
    assert {r.component_id for r in near_duplicates(docs).collect()} == {7}


def test_filter_keeps_one_of_several_texts_under_one_id(spark):
    words = [f"word{i}" for i in range(80)]
    text, changed = " ".join(words), " ".join([*words[:-1], "other"])
    docs = spark.createDataFrame(
        [(3, text), (3, changed), (3, text.upper()), (4, text), (3, "a different document"),
         (3, ""), (None, "no id at all"), (None, "No id at all")], "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.text.lower()[:4]) for r in drop_near_duplicates(docs).collect())
    assert got == [(0, "no i"), (3, ""), (3, "a di"), (3, "word")]


def test_dropping_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "x"), (2, "a b c d e f", "y")],
                                 "doc_id bigint, text string, _hash string")
    found = drop_near_duplicates(docs)
    assert found.columns == docs.columns and [tuple(r) for r in found.collect()] == [
        (1, "a b c d e f", "x")]
