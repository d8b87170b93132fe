"""Expenses: the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.numbers import is_decimal, is_negative, parse_money
from tallyhouse.functions.ranking import assign_ids
from tallyhouse.functions.requests import TEXT, read_requests


def expense_ledger(expenses: DataFrame) -> DataFrame:
    """Every expense as stored, newest first."""
    return expenses.select("id", "expense_date", "category", "amount", "description", "user").orderBy(
        F.col("expense_date").desc_nulls_last(), F.col("id").desc()
    )


def expense_requests(events: DataFrame) -> DataFrame:
    """Expense requests checked and stamped with their UTC date and user.

    Refused: unreadable bodies, amounts that are absent or not decimal
    numbers, negative amounts, and amounts too large for the ledger
    (``out_of_range``).
    """
    r = read_requests(events, {"category": TEXT, "amount": TEXT, "description": TEXT}, "expense_requests")
    b = F.col("_b")
    amount = parse_money(b["amount"])
    reason = (
        F.when(~F.col("_obj"), F.lit("bad_json"))
        .when(~is_decimal(b["amount"]), F.lit("invalid_amount"))
        .when(is_negative(b["amount"]), F.lit("negative_amount"))
        .when(amount.isNull(), F.lit("out_of_range"))
    )
    ok = reason.isNull()
    return r.select(
        "seq",
        F.when(ok, F.coalesce(b["category"], F.lit(""))).alias("category"),
        F.when(ok, amount).alias("amount"),
        F.when(ok, F.coalesce(b["description"], F.lit(""))).alias("description"),
        F.when(ok, utc_date("ts")).alias("expense_date"),
        F.when(ok, F.col("username")).alias("user"),
        reason.alias("reject_reason"),
    )


def record_expenses(expenses: DataFrame, requests: DataFrame) -> DataFrame:
    """Accepted expense requests as new ledger rows with increasing ids."""
    accepted = requests.filter(F.col("reject_reason").isNull())
    return assign_ids(accepted, expenses).select("id", "category", "amount", "description", "expense_date", "user")
