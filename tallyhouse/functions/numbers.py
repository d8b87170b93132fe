"""Parsing and printing of numbers that arrive or leave as text.

Request fields that need checking come as text.  The store accepts a whole
number as optional surrounding white space, an optional sign and digits; a
decimal number may also carry one point and an exponent.  ``nan``, ``inf``,
underscores and the empty string are refused.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Wide enough for any money value the store handles, with room for rounding.
WIDE_DECIMAL = "decimal(38,10)"


def strip_ws(text: Column) -> Column:
    """Remove surrounding white space, tabs and line breaks included."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_whole(text: Column) -> Column:
    """Whole number from text, or null when the text is not one."""
    t = strip_ws(text)
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Decimal number from text as ``decimal(38,10)``, or null when invalid."""
    t = strip_ws(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(WIDE_DECIMAL))


def is_decimal(text: Column) -> Column:
    """Whether a text is a decimal number, however large."""
    return F.coalesce(strip_ws(text).rlike(DECIMAL_PATTERN), F.lit(False))


def is_negative(text: Column) -> Column:
    """Whether a decimal number in text is below zero, however large."""
    return strip_ws(text).try_cast("double") < 0


def parse_money(text: Column) -> Column:
    """Money from text, rounded half up to two places; null when ``decimal(18,2)`` cannot hold it."""
    return F.round(parse_decimal(text), 2).try_cast("decimal(18,2)")


def is_finite(number: Column) -> Column:
    """Whether a double is a number: not null, NaN or infinite."""
    return F.coalesce(F.abs(number) < F.lit(float("inf")), F.lit(False))


def plain_decimal_text(value: Column) -> Column:
    """Print a decimal the way the store prints floats.

    Trailing zeros go, but at least one decimal digit stays: ``421.00`` prints
    ``421.0`` and ``67.360000`` prints ``67.36``.
    """
    s = value.cast("string")
    trimmed = F.when(s.contains("."), F.rtrim(s, F.lit("0"))).otherwise(F.concat(s, F.lit(".")))
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def two_places_text(value: Column) -> Column:
    """Round half up to two places and print exactly two decimals."""
    return F.round(value, 2).cast("decimal(38,2)").cast("string")
