"""Jobs on the store's books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import books as ops
from tallyhouse.plans import returns
from tallyhouse.sources.tables import scan_table


def monthly_profit(spark: SparkSession, root: str) -> DataFrame:
    """Monthly profit and loss of the store."""
    tables = [scan_table(spark, root, name) for name in ("invoices", "invoice_lines", "products", "expenses")]
    return ops.monthly_profit(*tables, returns.process_returns(spark, root).where("reject_reason is null"))


MONTHLY_PROFIT_SQL = f"""
WITH refunded AS ({returns.PROCESS_RETURNS_SQL}),
home AS (SELECT invoice_no, arg_min_null(CAST(date_trunc('month', timezone('UTC', sale_date)) AS DATE), id) AS month
         FROM invoices WHERE invoice_no IS NOT NULL GROUP BY invoice_no),
u AS (
  SELECT CAST(date_trunc('month', timezone('UTC', sale_date)) AS DATE) AS month, net_amount AS sales, tax,
         0 AS cost, 0 AS uncosted, 0 AS refunds, 0 AS spent
  FROM invoices
  UNION ALL
  SELECT home.month, 0, 0, l.quantity * p.buying_price,
         CASE WHEN l.quantity * p.buying_price IS NULL THEN 1 ELSE 0 END, 0, 0
  FROM invoice_lines l JOIN home ON home.invoice_no = l.invoice_no LEFT JOIN products p ON p.id = l.product_id
  UNION ALL
  SELECT CAST(date_trunc('month', timezone('UTC', return_date)) AS DATE), 0, 0, 0, 0, refund_amount, 0
  FROM refunded WHERE reject_reason IS NULL
  UNION ALL
  SELECT CAST(date_trunc('month', expense_date) AS DATE), 0, 0, 0, 0, 0, amount FROM expenses
),
t AS (
  SELECT month, CAST(COALESCE(SUM(sales), 0) AS DECIMAL(38,6)) AS sales, CAST(COALESCE(SUM(tax), 0) AS DECIMAL(38,6)) AS tax,
         CAST(COALESCE(SUM(cost), 0) AS DECIMAL(38,6)) AS cost, CAST(SUM(uncosted) AS BIGINT) AS uncosted,
         CAST(COALESCE(SUM(refunds), 0) AS DECIMAL(38,6)) AS refunds, CAST(COALESCE(SUM(spent), 0) AS DECIMAL(38,6)) AS expenses
  FROM u GROUP BY month
)
SELECT *, CAST(sales - tax - cost - refunds - expenses AS DECIMAL(38,6)) AS profit FROM t
"""


def reconcile_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every stored invoice, line and shift whose amounts disagree."""
    return ops.reconcile_sales(*[scan_table(spark, root, name) for name in ("invoices", "invoice_lines", "shifts")])


RECONCILE_SALES_SQL = """
WITH s AS (SELECT invoice_no, CAST(COALESCE(SUM(total), 0) AS DECIMAL(38,6)) AS listed
           FROM invoice_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no),
h AS (SELECT i.*, s.listed FROM invoices i LEFT JOIN s ON s.invoice_no = i.invoice_no),
c AS (
  SELECT 'subtotal' AS rule, id, total_amount AS stored, listed AS expected FROM h WHERE listed IS NOT NULL
  UNION ALL SELECT 'tax', id, tax, 0.16 * total_amount FROM h
  UNION ALL SELECT 'net', id, net_amount, total_amount - discount + tax FROM h
  UNION ALL SELECT 'line_total', id, total, CAST(quantity * unit_price AS DECIMAL(38,6)) FROM invoice_lines
  UNION ALL SELECT 'shift_total', id, total_sales,
                   (SELECT CAST(COALESCE(SUM(net_amount), 0) AS DECIMAL(38,6)) FROM invoices WHERE invoices.shift_id = shifts.id) FROM shifts
)
SELECT rule, id AS record_id, CAST(stored AS DECIMAL(38,6)) AS stored, CAST(expected AS DECIMAL(38,6)) AS expected
FROM c WHERE stored IS DISTINCT FROM expected
UNION ALL SELECT 'no_lines', id, NULL, NULL FROM h WHERE listed IS NULL
UNION ALL SELECT 'orphan_line', id, NULL, NULL FROM invoice_lines l
WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_no = l.invoice_no)
"""


def double_sales(spark: SparkSession, root: str, minutes: int = 10) -> DataFrame:
    """Sales charged twice within minutes, as when a checkout is sent again."""
    return ops.double_sales(*[scan_table(spark, root, name) for name in ("invoices", "invoice_lines")], minutes)


DOUBLE_SALES_SQL = """
WITH s AS (SELECT invoice_no, list((product_id, quantity, total) ORDER BY product_id, quantity, total) AS goods
           FROM invoice_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no),
h AS (SELECT i.id, i.net_amount, epoch_us(sale_date) AS moment, lag(i.id) OVER w AS original_id, lag(epoch_us(sale_date)) OVER w AS before
      FROM invoices i JOIN s USING (invoice_no) WHERE sale_date IS NOT NULL
      WINDOW w AS (PARTITION BY shift_id, cashier, customer_phone, net_amount, goods ORDER BY sale_date, i.id))
SELECT id, original_id, (moment - before) // 1000000 AS seconds, net_amount FROM h WHERE moment - before <= 600000000
"""
