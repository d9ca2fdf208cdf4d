"""Column expressions: number, time and day parsing, keyword rules."""

from roadrisk.functions.parsing import (
    CLOCK_PATTERN,
    DAYS,
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    day_number,
    hour_from_prefix,
    hour_of_day,
    is_number,
    parse_number,
)
from roadrisk.functions.text import (
    CAUSE_DEFAULT,
    CAUSE_RULES,
    NA_TOKENS,
    SEVERE_KEYWORDS,
    as_column,
    contains_any,
    keyword_category,
    null_tokens,
)

__all__ = [
    "CAUSE_DEFAULT", "CAUSE_RULES", "CLOCK_PATTERN", "DAYS", "INTEGER_PATTERN", "NA_TOKENS",
    "NUMBER_PATTERN", "SEVERE_KEYWORDS", "as_column", "contains_any", "day_number",
    "hour_from_prefix", "hour_of_day", "is_number", "keyword_category", "null_tokens",
    "parse_number",
]
