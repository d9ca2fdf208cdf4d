"""Personal data in texts: e-mail, IP and web addresses, payment cards, phone and account numbers.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits beside digits,
``://`` and words that announce an account number. From each anchor a small parser for its kind
expands to the boundaries of the value and checks it.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadrisk.llm import ragged
from roadrisk.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account")

# Words that announce an account or identity number, in the corpus's languages.
CUES = ("account", "acct", "iban", "passport", "ssn", "konto", "kontonummer", "compte", "cuenta",
        "pasaporte", "passeport", "reisepass")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*\Z")
WEB = re.compile(r"[^\s<>\"'`|\\^{}]*[A-Za-z0-9/]")
ACCOUNT = re.compile(r"(?i:[ ]?(?:number|no|nr|num|id)\b\.?)?[ ]?[:=#]?[ ]?"
                     r"([A-Za-z]{0,4}[0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")


@functools.cache
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    digits = "0123456789"
    for a in digits:
        for b in digits:
            found.add_word(f"{a}.{b}", ("ip", 3))
            for between in ("", " ", "-"):
                found.add_word(a + between + b, ("card", 2 + len(between)))
    found.add_word("@", ("email", 1))
    found.add_word("+", ("phone", 1))
    found.add_word("://", ("url", 3))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(form, ("account", len(form)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _email(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    start = at
    while start > free and text[start - 1] in LOCAL:
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return domain and (start, domain.end(), True)


def _ip(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    while at > free and "0" <= text[at - 1] <= "9":
        at -= 1
    found = IP.match(text, at)
    parts = [p.lstrip("0") for p in found[0].split(".")] if found else []
    return found and (at, found.end(), all(len(p) < 4 and int(p or 0) <= 255 for p in parts))


def _card(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = CARD.match(text, at)
    digits = NOT_DIGIT.sub("", found[0])
    return at, found.end(), 16 <= len(digits) <= 19 and luhn(digits)


def _phone(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = PHONE.match(text, at)
    return found and (at, found.end(), 8 <= len(NOT_DIGIT.sub("", found[0])) <= 15)


def _url(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    scheme = SCHEME.search(text, max(free, at - 20), at)
    rest = WEB.match(text, at + 3)
    return scheme and rest and (scheme.start(), rest.end(), True)


def _account(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    if at and text[at - 1].isalnum():
        return None
    cue = at
    while cue < len(text) and text[cue].isalpha():
        cue += 1
    found = ACCOUNT.match(text, cue)
    return found and (*found.span(1), sum(c.isdigit() for c in found[1]) >= 6)


PARSERS = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "url": _url,
           "account": _account}


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in characters, by kind as in ``KINDS``, then by start.

    Spans of one kind don't overlap: the leftmost wins, and a value that fails its check is passed
    over as a whole. Spans of different kinds may overlap.
    """
    free, found = dict.fromkeys(KINDS, 0), {kind: [] for kind in KINDS}
    for last, (kind, size) in _anchors().iter(text):
        at = last - size + 1
        if at < free[kind]:
            continue
        span = PARSERS[kind](text, at, free[kind])
        if span:
            start, free[kind], right = span
            if right:
                found[kind].append((kind, start, span[1]))
    return [span for kind in KINDS for span in found[kind]]


def mask(text: str) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans by the
    kind of the one that starts first."""
    parts, done = [], 0
    for kind, start, end in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
                  ) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base_sha256`` (of these kinds' spans) and ``spans`` (of all kinds), spans as
    ``kind:start:end`` joined by commas.

    Null and empty texts have none. Repeated rows get equal results, rows with a null id too; an
    empty table gives an empty one; other columns are not read.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in ragged.text_chunks(batches):
            found = [find_spans(t) if t else [] for t in chunk.column("text").to_pylist()]
            base = [[s for s in spans if s[0] in BASE_KINDS] for spans in found]
            yield pa.RecordBatch.from_pydict({
                "id": chunk.column("id"),
                **{f"n_{k}": pa.array([sum(s[0] == k for s in spans) for spans in base],
                                      pa.int64()) for k in BASE_KINDS},
                "base_sha256": [hashlib.sha256(_listed(s).encode()).hexdigest() for s in base],
                "spans": [_listed(s) for s in found]})

    counts = ", ".join(f"n_{k} bigint" for k in BASE_KINDS)
    found = rows.mapInArrow(find, f"id {kind}, {counts}, base_sha256 string, spans string")
    return found.withColumnRenamed("id", id_column)


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the personal data in its texts masked; null texts and other columns stay."""
    place = docs.columns.index(text_column)
    names = docs.columns

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in ragged.text_chunks(batches, place):
            texts = [t and mask(t) for t in chunk.column(place).to_pylist()]
            columns = [*chunk.columns]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    fields = [StructField(f.name, StringType()) if i == place else f
              for i, f in enumerate(docs.schema.fields)]
    return docs.mapInArrow(masked, StructType(fields))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(read_table(spark, tables_dir, "documents"))
