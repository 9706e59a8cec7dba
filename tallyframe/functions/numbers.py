"""Number parsing and rounding expressions.

The feed delivers numbers as text. Two rules apply:

* measurements (age, height, weight) are accepted only in the plain decimal
  form ``-?digits(.digits)?``; anything else, including exponents, a plus sign,
  ``NaN`` or padding, is unknown;
* the year is read as any decimal number, padding ignored, and truncated
  toward zero, so ``1996.0`` is 1996.

Both stay valid with ANSI mode on or off because they use ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text is an optional minus, digits, and optionally a dot and digits.
# \z (not $) so that a trailing line break does not sneak through.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"

# A decimal number with optional sign, exponent and padding; no type suffix as
# in ``1996d`` and no hexadecimal form, both of which a cast would read.
NUMBER_TEXT = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*\z"

# Whole text is an optional minus and digits.
INTEGER_TEXT = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(col: Column | str) -> Column:
    """Plain decimal text to double; any other text, or null, to null."""
    c = _col(col)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def parse_integer(col: Column | str) -> Column:
    """Optional minus and digits to bigint; other text or overflow to null."""
    c = _col(col)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def parse_year(col: Column | str) -> Column:
    """Decimal text to int, surrounding white space ignored, truncated toward zero.

    Goes through double so that ``1996.0`` is read; a value outside the int
    range, ``NaN`` or unreadable text gives null.
    """
    c = _col(col)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double")).try_cast("int")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; null when den is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den))


def round_half_up(value: Column | str, scale: int) -> Column:
    """Round half away from zero to ``scale`` decimals (Spark's ``round``)."""
    return F.round(_col(value), scale)


# Exact type for averaging measurements. A double sum of values such as 68.1
# and 68.05 drifts by a few ulps, enough to flip a half-up rounding at the
# second decimal; in decimal the mean is exact before it is rounded.
MEAN_DECIMAL = "decimal(30,8)"


def mean_half_up(value: Column | str, scale: int) -> Column:
    """Aggregate: exact mean of the non-null values, rounded half up, as double.

    Null when there are no values. Doubles are converted to decimal through
    their shortest decimal form, so 68.1 is averaged as exactly 68.1. If a
    value is too large for that, the group's mean is taken in double.
    """
    value = _col(value)
    exact = value.try_cast(MEAN_DECIMAL)
    mean = F.round(F.try_avg(exact), scale).cast("double")
    return F.when(F.count(exact) == F.count(value), mean).otherwise(F.round(F.avg(value.cast("double")), scale))
