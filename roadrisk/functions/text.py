"""Keyword rules over free text and shared vocabularies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cause categories: the first rule whose keyword occurs in the lower-cased cause text wins.
CAUSE_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("speed",), "Speeding"),
    (("drunk", "alcohol"), "Drunk Driving"),
    (("distract",), "Distracted Driving"),
    (("weather",), "Weather"),
)
CAUSE_DEFAULT = "Other"

# Words that mark a severity text as severe, searched as substrings of the lower-cased text.
SEVERE_KEYWORDS = ("fatal", "serious", "severe", "major", "high")

# Field values the pandas CSV reader treats as missing by default, in the order its
# documentation lists them (compared exactly, never trimmed).
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def as_column(col) -> Column:
    """A column name or a ``Column`` as a ``Column``."""
    return F.col(col) if isinstance(col, str) else col


def contains_any(col, keywords: Sequence[str]) -> Column:
    """True when the lower-cased text contains any keyword; false for null."""
    lowered = F.lower(as_column(col))
    hit = F.lit(False)
    for word in keywords:
        hit = hit | lowered.contains(word.lower())
    return F.coalesce(hit, F.lit(False))


def keyword_category(col, rules=CAUSE_RULES, default: str = CAUSE_DEFAULT) -> Column:
    """Label of the first rule with a keyword in the lower-cased text; ``default`` otherwise.

    Null text matches no rule and gets ``default``.
    """
    lowered = F.lower(as_column(col))
    out = None
    for keywords, label in rules:
        cond = F.lit(False)
        for word in keywords:
            cond = cond | lowered.contains(word.lower())
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def null_tokens(col, tokens: Sequence[str] = NA_TOKENS) -> Column:
    """The text, or null when it equals one of the missing-value tokens exactly."""
    c = as_column(col)
    return F.when(~c.isin(list(tokens)), c)
