"""Shift jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import shifts as ops
from tallyhouse.sources.tables import scan_events, scan_table


def shift_report(spark: SparkSession, root: str) -> DataFrame:
    """All shifts of known staff with their username, latest start first."""
    return ops.shift_report(scan_table(spark, root, "shifts"), scan_table(spark, root, "staff"))


SHIFT_REPORT_SQL = """
SELECT s.id, u.username, s.cashier_name, s.start_time, s.end_time, s.total_sales, s.status
FROM shifts s JOIN staff u ON u.id = s.user_id
"""


def active_shifts(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    """Open shifts, optionally of one user."""
    return ops.active_shifts(scan_table(spark, root, "shifts"), user_id)


ACTIVE_SHIFTS_SQL = "SELECT id, user_id, cashier_name, start_time FROM shifts WHERE status = 'active'"


def shift_cashier_names(spark: SparkSession, root: str, fallback: str = "Cashier") -> DataFrame:
    """Display name of each sale's shift, or a fallback."""
    return ops.shift_cashier_names(scan_table(spark, root, "invoices"), scan_table(spark, root, "shifts"), fallback)


SHIFT_CASHIER_NAMES_SQL = """
SELECT i.id, i.shift_id, COALESCE(s.cashier_name, 'Cashier') AS cashier_name
FROM invoices i LEFT JOIN shifts s ON s.id = i.shift_id
"""


def shift_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each shift's stored total plus the net amounts of its invoices."""
    return ops.shift_totals(scan_table(spark, root, "shifts"), scan_table(spark, root, "invoices"))


SHIFT_TOTALS_SQL = """
WITH a AS (SELECT shift_id, SUM(net_amount) AS added FROM invoices WHERE shift_id IS NOT NULL GROUP BY shift_id)
SELECT s.id, CAST(COALESCE(a.added, 0) AS DECIMAL(38,6)) AS added,
       CAST(s.total_sales + COALESCE(a.added, 0) AS DECIMAL(38,6)) AS total_sales
FROM shifts s LEFT JOIN a ON a.shift_id = s.id
"""


def build_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Shifts rebuilt from start and end requests, per user in arrival order."""
    events = ops.shift_events(scan_events(spark, root, "store_events", ["shift_start", "shift_end"]))
    return ops.build_shifts(events, scan_table(spark, root, "staff"))


BUILD_SHIFTS_SQL = """
WITH ev AS (SELECT DISTINCT ON (seq) seq, ts, user_id, kind, CASE WHEN json_valid(body) THEN body END AS body
            FROM store_events WHERE kind IN ('shift_start', 'shift_end')),
o AS (SELECT *, LEAD(ts) OVER (PARTITION BY user_id ORDER BY seq) AS end_time FROM ev)
SELECT o.seq, o.user_id,
       CASE WHEN regexp_replace(COALESCE(json_extract_string(body, '$.display_name'), ''), '\\s', '', 'g') = ''
            THEN u.full_name
            ELSE regexp_replace(json_extract_string(body, '$.display_name'), '^\\s+|\\s+$', '', 'g') END AS cashier_name,
       o.ts AS start_time, o.end_time, CASE WHEN o.end_time IS NULL THEN 'active' ELSE 'ended' END AS status
FROM o LEFT JOIN staff u ON u.id = o.user_id
WHERE o.kind = 'shift_start'
"""
