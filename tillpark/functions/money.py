"""Reading amounts typed into the till as exact money values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillpark.functions.text import strip_outer_space

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  Thousands separators, currency signs,
# NaN and infinity are not numbers here.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A zero with any exponent (the decimal cast rejects e.g. 0E6494).
ZERO_PATTERN = r"^[+-]?(0+(\.0*)?|\.0+)([eE][+-]?[0-9]+)?$"


def parse_money(c: Column) -> Column:
    """Text (or any value) to ``decimal(18,2)``; unreadable or too large gives NULL.

    Outer white space is ignored, the value is rounded to cents, and anything with
    more than 16 integer digits does not fit and reads as missing.
    """
    text = strip_outer_space(c.cast("string"))
    return F.when(text.rlike(ZERO_PATTERN), F.lit(0).cast(MONEY)).when(
        text.rlike(NUMBER_PATTERN), text.try_cast(MONEY)
    )


def money_or_zero(c: Column) -> Column:
    """Like :func:`parse_money`, with 0 for a missing or unreadable amount."""
    return F.coalesce(parse_money(c), F.lit(0).cast(MONEY))
