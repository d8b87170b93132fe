"""Expense jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import expenses as ops
from tallyhouse.sources.tables import scan_events, scan_table


def expense_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every expense as stored, newest first."""
    return ops.expense_ledger(scan_table(spark, root, "expenses"))


EXPENSE_LEDGER_SQL = "SELECT id, expense_date, category, amount, description, user FROM expenses"


def _expense_requests(spark: SparkSession, root: str) -> DataFrame:
    return ops.expense_requests(scan_events(spark, root, "store_events", "expense"))


def record_expenses(spark: SparkSession, root: str) -> DataFrame:
    """Expense requests checked, stamped with their date and user, or refused."""
    return _expense_requests(spark, root)


def recorded_expenses(spark: SparkSession, root: str) -> DataFrame:
    """Accepted expense requests as new ledger rows with increasing ids."""
    return ops.record_expenses(scan_table(spark, root, "expenses"), _expense_requests(spark, root))


RECORD_EXPENSES_SQL = """
WITH ev AS (SELECT DISTINCT ON (seq) seq, ts, username, CASE WHEN json_valid(body) THEN body END AS body
            FROM store_events WHERE kind = 'expense'),
r AS (
  SELECT seq, ts, username, body, COALESCE(json_type(body) = 'OBJECT', false) AS obj,
         regexp_replace(json_extract_string(body, '$.amount'), '^\\s+|\\s+$', '', 'g') AS amt
  FROM ev
),
v AS (
  SELECT *, CASE WHEN regexp_full_match(amt, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(amt AS DECIMAL(38,10)) END AS amount
  FROM r
),
x AS (
  SELECT *, CASE WHEN NOT obj THEN 'bad_json' WHEN amount IS NULL THEN 'invalid_amount'
                 WHEN amount < 0 THEN 'negative_amount' END AS reject_reason
  FROM v
)
SELECT seq,
       CASE WHEN reject_reason IS NULL THEN COALESCE(json_extract_string(body, '$.category'), '') END AS category,
       CASE WHEN reject_reason IS NULL THEN CAST(round(amount, 2) AS DECIMAL(18,2)) END AS amount,
       CASE WHEN reject_reason IS NULL THEN COALESCE(json_extract_string(body, '$.description'), '') END AS description,
       CASE WHEN reject_reason IS NULL THEN CAST(timezone('UTC', ts) AS DATE) END AS expense_date,
       CASE WHEN reject_reason IS NULL THEN username END AS user,
       reject_reason
FROM x
"""
