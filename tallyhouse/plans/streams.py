"""Streaming jobs run to completion over the tables under ``root``.

Each run reads the table's files as a stream with a fresh checkpoint and
output folder under the shared folder, processes everything available, and
returns the current result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_folder
from tallyhouse.sources.tables import scan_table, stream_path
from tallyhouse.streaming import checkouts, daily_sales, stock_alerts


def stream_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily net sales and transactions from the invoices read as a stream."""
    base = run_folder(spark, "stream-daily-sales")
    source = daily_sales.invoice_stream(spark, stream_path(root, "invoices"))
    out = os.path.join(base, "out")
    daily_sales.run_daily_sales(spark, source, out, os.path.join(base, "checkpoint"))
    return daily_sales.latest_totals(spark, out)


STREAM_DAILY_SALES_SQL = """
WITH d AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY invoice_no ORDER BY id) AS n FROM invoices
)
SELECT CAST(timezone('UTC', sale_date) AS DATE) AS day,
       COUNT(*) AS transactions, CAST(SUM(net_amount) AS DECIMAL(38,6)) AS net_total
FROM d WHERE invoice_no IS NULL OR n = 1
GROUP BY 1
"""


def stream_stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stock balance and low-stock flag per product from the stock events read as a stream."""
    base = run_folder(spark, "stream-stock-alerts")
    source = stock_alerts.stock_event_stream(spark, stream_path(root, "stock_events"))
    out = os.path.join(base, "out")
    stock_alerts.run_stock_alerts(spark, source, scan_table(spark, root, "products"), out, os.path.join(base, "checkpoint"))
    return stock_alerts.latest_balances(spark, out)


STREAM_STOCK_ALERTS_SQL = """
WITH ev AS (SELECT DISTINCT ON (seq) seq, product_id, kind, quantity FROM stock_events),
a AS (SELECT * FROM ev WHERE quantity IS NOT NULL AND kind IN ('count', 'sale', 'return')
        AND NOT (kind = 'count' AND quantity < 0)),
e AS (SELECT *, SUM(CASE WHEN kind = 'count' THEN 1 ELSE 0 END)
                OVER (PARTITION BY product_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS epoch FROM a),
b AS (SELECT seq, product_id,
             SUM(CASE WHEN kind = 'sale' THEN -quantity ELSE quantity END)
               OVER (PARTITION BY product_id, epoch ORDER BY seq ROWS UNBOUNDED PRECEDING) AS balance FROM e),
l AS (SELECT product_id, arg_max_null(balance, seq) AS balance, MAX(seq) AS last_seq FROM b GROUP BY product_id)
SELECT l.product_id, CAST(l.balance AS BIGINT) AS balance, p.min_stock,
       COALESCE(l.balance <= p.min_stock, false) AS low, l.last_seq
FROM l JOIN products p ON p.id = l.product_id
"""


def stream_checkouts(spark: SparkSession, root: str) -> DataFrame:
    """Post the checkout requests under ``root`` as a stream; return the invoices it posted."""
    base = run_folder(spark, "stream-checkouts")
    out = os.path.join(base, "out")
    source = checkouts.request_stream(spark, stream_path(root, "store_events"))
    checkouts.run_checkout_stream(spark, source, root, out, os.path.join(base, "checkpoint"))
    return checkouts.posted_invoices(spark, out)


def _stream_checkouts_sql() -> str:
    from tallyhouse.plans.checkout import ACCEPTED_CHECKOUTS_CTE, STORED_NUMBERS_CTE

    return f"""
WITH {ACCEPTED_CHECKOUTS_CTE},
s AS (SELECT a.*, u.id IS NOT NULL AS known, COALESCE(u.role = 'admin', false) AS admin, u.full_name
      FROM accepted a LEFT JOIN staff u ON u.id = a.user_id),
best AS (
  SELECT s.seq, arg_max_null(sh.id, (sh.start_time, sh.id)) AS shift_id,
         arg_max_null(sh.cashier_name, (sh.start_time, sh.id)) AS cashier_name
  FROM s JOIN shifts sh ON sh.user_id = s.user_id AND sh.start_time <= s.ts
                         AND (sh.end_time IS NULL OR s.ts < sh.end_time)
  WHERE s.known AND NOT s.admin
  GROUP BY s.seq
),
sold AS (
  SELECT s.*, CASE WHEN s.admin THEN NULL ELSE best.shift_id END AS shift_id,
         CASE WHEN s.admin THEN s.full_name ELSE best.cashier_name END AS cashier
  FROM s LEFT JOIN best ON best.seq = s.seq
  WHERE s.known AND (s.admin OR best.seq IS NOT NULL)
),
{STORED_NUMBERS_CTE},
n AS (
  SELECT sold.*, CAST(timezone('UTC', ts) AS DATE) AS day,
         ROW_NUMBER() OVER (PARTITION BY CAST(timezone('UTC', ts) AS DATE) ORDER BY seq) AS r,
         (SELECT COALESCE(MAX(id), 0) FROM invoices) + ROW_NUMBER() OVER (ORDER BY seq) AS new_id
  FROM sold
)
SELECT new_id AS id,
       'INV-' || strftime(n.day, '%Y%m%d') || '-' || lpad(CAST(r + COALESCE(o, 0) AS VARCHAR), 4, '0') AS invoice_no,
       customer_name, customer_phone, subtotal AS total_amount, discount,
       CAST(round(0.16 * subtotal, 6) AS DECIMAL(18,6)) AS tax,
       CAST(round(subtotal - discount + round(0.16 * subtotal, 6), 6) AS DECIMAL(18,6)) AS net_amount,
       payment_method, CAST(NULL AS DECIMAL(18,2)) AS cash_tendered, CAST(NULL AS DECIMAL(18,2)) AS change_given,
       cashier, ts AS sale_date, CAST(1 AS BIGINT) AS branch_id, shift_id
FROM n LEFT JOIN off ON off.day = strftime(n.day, '%Y%m%d')
"""


STREAM_CHECKOUTS_SQL = _stream_checkouts_sql()
