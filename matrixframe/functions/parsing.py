"""Token rules for coordinate text, as JVM-side column expressions.

A coordinate line is ``row col value [extra...]``. Integers are an optional
sign and digits; decimals are an optional sign, digits with an optional point,
and an optional exponent. ``nan``, ``inf`` and ``1,5`` are not numbers, and a
decimal that overflows a double is not finite, so it is rejected too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Optional sign, digits with an optional point (or a point and digits), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_one_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_integer_token(token: Column) -> Column:
    """True when the token is an integer, however large."""
    return token.rlike(INTEGER_PATTERN)


def integer_value(token: Column) -> Column:
    return token.try_cast("bigint")


def decimal_value(token: Column) -> Column:
    """The token as a double, or null when it is not a finite decimal number."""
    as_double = token.try_cast("double")
    finite = as_double.isNotNull() & ~F.isnan(as_double) & (F.abs(as_double) != F.lit(float("inf")))
    return F.when(token.rlike(DECIMAL_PATTERN) & finite, as_double)
