"""Spans of personal data against plain regular expressions."""

import random
import re

from roadrisk.llm.personal_data import (find_spans, luhn, mask, mask_personal_data, personal_data)

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def right(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits),
            "phone": 8 <= len(digits) <= 15}[kind]


def plain(text):
    return [(kind, *m.span()) for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text) if right(kind, m[0])]


# Addresses and numbers below are made up for the tests.
SAMPLES = ["", "a@b", "x@y.z@w.v", "me.x@mail.example.com.", "1.2.3.4.5.6.7.8.9", "300.1.1.1 9.9.9.9",
           "0001.2.3.4", "4111 1111-1111 1111", "4111111111111111 4111111111111112",
           "+1 (555) 555-0100 or +12", "++49 30 1234567-", "é@ü.de a@b.c", "٣.٣.٣.٣ ٣٣"]


def test_base_spans_match_plain_expressions():
    rng = random.Random(5)
    texts = SAMPLES + ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 60)))
                       for alphabet in ("a@.-1", "12.. 3", "41 -1", "+1 2()-3.4", "a@b.c1+2 ")
                       for _ in range(4000)]
    for text in texts:
        assert [s for s in find_spans(text) if s[0] in PLAIN] == plain(text), text


def test_added_kinds_and_masking():
    text = "See https://example.org/a?b=1, account no: DE12 3456 7890 12 and me@example.org."
    assert [(k, text[a:b]) for k, a, b in find_spans(text) if k in ("url", "account")] == [
        ("url", "https://example.org/a?b=1"), ("account", "DE12 3456 7890 12")]
    assert mask(text) == "See <url>, account no: <account> and <email>."


def test_tables(spark):
    docs = spark.createDataFrame([(1, "a@b.cd", "x"), (1, "a@b.cd", "x"), (None, None, None), (2, "", "y")],
                                 "doc_id bigint, text string, spans string")
    assert sorted((r.doc_id or 0, r.n_email, r.spans) for r in personal_data(docs).collect()) == [
        (0, 0, ""), (1, 1, "email:0:6"), (1, 1, "email:0:6"), (2, 0, "")]
    assert sorted(map(str, mask_personal_data(docs).collect())) == sorted(
        map(str, [*spark.createDataFrame([(1, "<email>", "x")] * 2 + [(None, None, None), (2, "", "y")],
                                         docs.schema).collect()]))
    assert personal_data(docs.limit(0)).count() == 0


def test_very_long_numbers():
    zeros = "0" * 5000
    assert find_spans(f"{zeros}.1.2.3 {zeros}9.1.2.255") == [
        ("ip", 0, 5006), ("ip", 5007, 5007 + 5009)]
    assert find_spans("9" * 5000 + ".1.2.3") == []
