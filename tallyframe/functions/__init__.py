"""Column expressions shared by the operators: text, numbers and medals.

Every function here returns a built-in Spark ``Column`` so that the work stays
inside whole-stage code generation. Only ``composed`` needs Python, for whole
Arrow batches.
"""

from tallyframe.functions.medals import AWARDS, MISSING_MEDAL, award_flags, medal_or_missing
from tallyframe.functions.numbers import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    mean_half_up,
    parse_decimal,
    parse_integer,
    parse_year,
    round_half_up,
    safe_ratio,
)
from tallyframe.functions.text import composed, plain_apostrophes, single_spaces, trim_spaces

__all__ = [
    "AWARDS",
    "DECIMAL_TEXT",
    "INTEGER_TEXT",
    "MISSING_MEDAL",
    "award_flags",
    "composed",
    "mean_half_up",
    "medal_or_missing",
    "parse_decimal",
    "parse_integer",
    "parse_year",
    "plain_apostrophes",
    "round_half_up",
    "safe_ratio",
    "single_spaces",
    "trim_spaces",
]
