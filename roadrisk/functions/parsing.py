"""Column expressions that parse report text: numbers, clock times and day names.

All are built-in Spark expressions, so they stay inside whole-stage code generation and behave the
same with ANSI mode on (nothing here raises on bad input).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrisk.functions.text import as_column

# A decimal number in full: optional sign, digits with an optional point and fraction (or a point
# and digits), optional exponent. No spaces, no 'NaN', 'Infinity', '1d' or '1_0'.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A whole number in full: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A clock time H:M:S in full, hours 0-23, minutes and seconds 0-59, each one or two digits.
CLOCK_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"

# The text before the first colon, surrounded by optional white space, holding a whole number.
HOUR_PREFIX_PATTERN = r"^\s*([+-]?[0-9]+)\s*\z"

# Day names in calendar order, Monday first; positions 1 to 7 are the day numbers.
DAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def is_number(col) -> Column:
    """True when the text is a decimal number in full (``NUMBER_PATTERN``); false for null."""
    c = as_column(col)
    return F.coalesce(c.rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(col) -> Column:
    """Text to double where it is a decimal number in full, else null."""
    c = as_column(col)
    return F.when(is_number(c), c.try_cast("double"))


def hour_of_day(col, default: int | None = 0) -> Column:
    """Hour of an ``H:M:S`` clock text, as a long; ``default`` when it does not parse.

    Bad times, including null, ``17:02`` (no seconds), ``24:00:00`` and `` 8:15:00``, count as
    ``default`` (0, midnight); pass ``default=None`` to keep them null instead.
    """
    c = as_column(col)
    hour = F.when(c.rlike(CLOCK_PATTERN),
                  F.regexp_extract(c, CLOCK_PATTERN, 1).cast("long"))
    return hour if default is None else F.coalesce(hour, F.lit(default).cast("long"))


def hour_from_prefix(col, default: int | None = 0) -> Column:
    """The whole number before the first colon, with no range check, as a long.

    ``25:10:00`` gives 25 and ``17:02`` gives 17; text that is not a whole number gives
    ``default``. Surrounding white space is ignored.
    """
    c = as_column(col)
    head = F.substring_index(c, ":", 1)
    value = F.when(head.rlike(HOUR_PREFIX_PATTERN),
                   F.regexp_extract(head, HOUR_PREFIX_PATTERN, 1).try_cast("long"))
    return value if default is None else F.coalesce(value, F.lit(default).cast("long"))


def day_number(col, default: int | None = 1) -> Column:
    """Monday 1 to Sunday 7 for the exact English day names, else ``default``.

    Matching is case-sensitive and untrimmed: ``monday``, ``Wed`` and ``sunday `` get the
    default, as does null.
    """
    c = as_column(col)
    pos = F.array_position(F.array(*[F.lit(d) for d in DAYS]), c)
    value = F.when(pos > 0, pos)
    return value if default is None else F.coalesce(value, F.lit(default).cast("long"))
