"""Contaminated words and items against a search in plain Python."""

import random
import re

from roadrisk.llm.decontamination import contamination_report, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - 9, bool(w))):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    for text in docs:
        w, hit, found = words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= owners
        yield len(w), len(hit), sorted(str(i) for i in found if i is not None)


def test_matches_plain_search(spark):
    rng = random.Random(9)
    items = [(i, " ".join(rng.choice("aB c1 d-é".split(" ")) for _ in range(rng.randint(1, 14))))
             for i in range(30)]
    items += [(100, None), (101, "--"), (102, "One two"), (103, "one, TWO"), (None, "É x y z"), (7, items[3][1])]
    texts = ["", None, "one two one-two", "é x y z É x y z", "One"]
    texts += [" ".join(rng.choice(["a", "b!", "C1", "d", "É", items[rng.randrange(30)][1]])
                       for _ in range(rng.randint(1, 40))) for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (5, texts[5])], "doc_id bigint, text string")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    want, rows = list(plain(texts, items)), contamination_report(docs, bench).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (r.n_words, r.n_hit, r.item_ids) == want[r.doc_id], texts[r.doc_id]
        assert r.contaminated == (r.n_hit > 0) and r.n_items == len(r.item_ids)


def test_filter_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "made of ten words or not", 1), (None, "x", 2), (3, None, 3)],
                                 "doc_id bigint, text string, n_hit int")
    bench = spark.createDataFrame([(1, "Ten words")], "item_id bigint, text string")
    got = drop_contaminated(docs, bench)
    assert got.columns == docs.columns and sorted(r.n_hit for r in got.collect()) == [2, 3]
    assert drop_contaminated(docs, bench.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), bench).count() == 0
