"""String-to-number conversions that never raise, regardless of the session's ANSI mode.

Spark's built-in casts are not sufficient. In ANSI mode they raise on malformed input, and
``try_cast`` rejects ``12.7`` as an integer but accepts ``1d``, ``NaN`` and ``Infinity`` as doubles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear on long runs of digits.
DECIMAL_WITH_EXPONENT = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_DECIMAL_WITH_INTEGER_PART = r"[+-]?\d++(?:\.\d*+)?"
_BARE_FRACTION = r"[+-]?\.\d++"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\s*+{pattern}\s*+\z")


def parse_int(text: Column) -> Column:
    """Parse a decimal string as a 32-bit integer, truncating toward zero.

    Surrounding whitespace is ignored. Return null for exponents, overflow and malformed input.
    """
    integer_part = F.substring_index(text, ".", 1).try_cast("int")
    return F.when(
        _matches_pattern(text, _DECIMAL_WITH_INTEGER_PART), integer_part
    ).when(_matches_pattern(text, _BARE_FRACTION), 0)


def parse_double(text: Column) -> Column:
    """Parse a decimal string with an optional exponent as a finite double.

    Surrounding whitespace is ignored. Return null for ``NaN``, overflow and malformed input.
    """
    value = text.try_cast("double")
    return F.when(
        _matches_pattern(text, DECIMAL_WITH_EXPONENT) & is_finite(value), value
    )


def is_finite(value: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_missing(value: Column) -> Column:
    """Return true if the value is null or NaN."""
    return value.isNull() | F.isnan(value)


def sum_non_missing(value: Column) -> Column:
    """Sum a group's values, ignoring null and NaN. Return 0 if no values remain."""
    return F.coalesce(F.sum(F.when(~F.isnan(value), value)), F.lit(0.0))
