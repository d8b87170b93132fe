"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` treating nulls as equal; the right-hand key copies are dropped."""
    renamed = right.select(*[right[c].alias(f"_r_{c}") if c in keys else right[c] for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, on=cond, how=how).drop(*[f"_r_{k}" for k in keys])


def look_up(left: DataFrame, right: DataFrame, key: str, can_match: Column, spread_by: str) -> DataFrame:
    """Left join on ``key`` where many rows share a key that stands for "none".

    Rows for which ``can_match`` is not true find nothing in ``right``; they
    are dealt to tasks by ``spread_by`` instead of all going to the one task
    of their key.
    """
    dealt = left.withColumn("_dealt", F.when(can_match, F.hash(key)).otherwise(F.hash(spread_by)))
    return dealt.join(right.withColumn("_dealt", F.hash(key)), [key, "_dealt"], "left").drop("_dealt")


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add every column of a single-row aggregate to each row of ``df``.

    The values are scalar subqueries: the aggregate runs once and its values
    travel with the plan, with no join at all.
    """
    for name in one_row.columns:
        df = df.withColumn(name, one_row.select(name).scalar())
    return df
