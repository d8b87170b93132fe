"""Text helpers: SQL LIKE patterns, null-safe printing and white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def like_contains_pattern(term: str) -> str:
    """A LIKE pattern matching values that contain ``term``.

    ``%`` and ``_`` inside the term keep their wildcard meaning, as in the
    store's search box; a backslash is an ordinary character, so it is
    doubled for Spark, whose LIKE escape character is the backslash.
    """
    return "%" + term.replace("\\", "\\\\") + "%"


def or_none(value: Column) -> Column:
    """Text of a value, printing ``None`` for null as the store's receipts do."""
    return F.coalesce(value.cast("string"), F.lit("None"))


def blank(value: Column) -> Column:
    """True for null text or text made only of white space."""
    return value.isNull() | (F.regexp_replace(value, r"\s", "") == "")
