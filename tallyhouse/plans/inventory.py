"""Stock jobs: counts, the running ledger, deductions and returns to stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import inventory as ops
from tallyhouse.operators.returns import return_requests
from tallyhouse.sources.tables import scan_events, scan_table


def _counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.stock_count_requests(scan_events(spark, root, "store_events", "stock_count"))


def apply_stock_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each product's stock after its last valid count."""
    return ops.apply_stock_counts(_counts(spark, root), scan_table(spark, root, "products"))


def invalid_stock_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stock-count requests that were refused, with their seq and reason."""
    return _counts(spark, root).filter(F.col("reject_reason").isNotNull()).select("seq", "reject_reason")


VALID_COUNTS_CTE = """
count_ev AS (SELECT DISTINCT ON (seq) seq, ts, username, CASE WHEN json_valid(body) THEN body END AS body
       FROM store_events WHERE kind = 'stock_count'),
count_fields AS (
  SELECT seq, ts, username,
         trim(json_extract_string(body, '$.product_id'), ' \t\n\r') AS pid_text,
         trim(json_extract_string(body, '$.quantity'), ' \t\n\r') AS qty_text
  FROM count_ev WHERE json_type(body) = 'OBJECT'
),
valid AS (
  SELECT seq, ts, username, CAST(pid_text AS BIGINT) AS product_id, CAST(qty_text AS BIGINT) AS count
  FROM count_fields
  WHERE regexp_full_match(pid_text, '[+-]?[0-9]+') AND regexp_full_match(qty_text, '[+-]?[0-9]+')
    AND TRY_CAST(pid_text AS BIGINT) IS NOT NULL AND TRY_CAST(qty_text AS BIGINT) >= 0
)
"""

APPLY_STOCK_COUNTS_SQL = f"""
WITH {VALID_COUNTS_CTE},
last AS (SELECT product_id, arg_max_null(count, seq) AS c FROM valid GROUP BY product_id)
SELECT p.id, CAST(COALESCE(last.c, p.quantity) AS BIGINT) AS quantity, p.quantity AS previous,
       last.c IS NOT NULL AS counted
FROM products p LEFT JOIN last ON last.product_id = p.id
"""


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Running stock balance per product after every applied stock event."""
    return ops.stock_ledger(scan_events(spark, root, "stock_events"))


STOCK_LEDGER_SQL = """
WITH ev AS (
  SELECT DISTINCT ON (seq) seq, product_id, kind, quantity FROM stock_events
),
a AS (
  SELECT * FROM ev
  WHERE quantity IS NOT NULL AND kind IN ('count', 'sale', 'return') AND NOT (kind = 'count' AND quantity < 0)
),
e AS (
  SELECT *, SUM(CASE WHEN kind = 'count' THEN 1 ELSE 0 END)
              OVER (PARTITION BY product_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS epoch
  FROM a
)
SELECT seq, product_id, kind, quantity,
       CAST(SUM(CASE WHEN kind = 'sale' THEN -quantity ELSE quantity END)
            OVER (PARTITION BY product_id, epoch ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS balance
FROM e
"""


def _return_rows(spark: SparkSession, root: str) -> DataFrame:
    reqs = return_requests(scan_events(spark, root, "store_events", "return"))
    return reqs.filter(F.col("_obj")).select("seq", "ts", "invoice")


def restock_returns(spark: SparkSession, root: str) -> DataFrame:
    """Product stock after putting back the lines of returned invoices, once per return."""
    return ops.restock_returns(
        _return_rows(spark, root),
        scan_table(spark, root, "invoices"),
        scan_table(spark, root, "invoice_lines"),
        scan_table(spark, root, "products"),
    )


RESTOCK_RETURNS_SQL = """
WITH ev AS (SELECT DISTINCT ON (seq) seq, CASE WHEN json_valid(body) THEN body END AS body
            FROM store_events WHERE kind = 'return'),
r AS (SELECT json_extract_string(body, '$.invoice') AS invoice FROM ev WHERE json_type(body) = 'OBJECT'),
c AS (SELECT invoice, COUNT(*) AS n FROM r WHERE invoice IN (SELECT invoice_no FROM invoices) GROUP BY invoice),
b AS (SELECT l.product_id, SUM(l.quantity * c.n) AS returned
      FROM invoice_lines l JOIN c ON c.invoice = l.invoice_no WHERE l.product_id IS NOT NULL GROUP BY l.product_id)
SELECT p.id, CAST(COALESCE(b.returned, 0) AS BIGINT) AS returned,
       CAST(p.quantity + COALESCE(b.returned, 0) AS BIGINT) AS quantity
FROM products p LEFT JOIN b ON b.product_id = p.id
"""


def stock_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Final stock balance and low-stock flag per catalogue product, from all stock events."""
    return ops.stock_levels(ops.stock_summaries(scan_table(spark, root, "stock_events")), scan_table(spark, root, "products"))


STOCK_ALERTS_SQL = """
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


def stock_shrinkage(spark: SparkSession, root: str) -> DataFrame:
    """Units lost and found at each product's physical counts, and the value of the loss."""
    return ops.stock_shrinkage(scan_events(spark, root, "stock_events"), scan_table(spark, root, "products"))


STOCK_SHRINKAGE_SQL = """
WITH ev AS (SELECT DISTINCT ON (seq) seq, product_id, kind, quantity FROM stock_events),
e AS (SELECT *, SUM(CASE WHEN kind = 'count' THEN 1 ELSE 0 END) OVER (PARTITION BY product_id ORDER BY seq) AS book
      FROM ev WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND kind IN ('count', 'sale', 'return')
        AND NOT (kind = 'count' AND quantity < 0)),
b AS (SELECT product_id, book, SUM(CASE WHEN kind = 'count' THEN quantity END) AS counted,
             SUM(CASE kind WHEN 'sale' THEN -quantity WHEN 'return' THEN quantity ELSE 0 END) AS moved
      FROM e WHERE book > 0 GROUP BY product_id, book),
d AS (SELECT product_id, LEAD(counted) OVER (PARTITION BY product_id ORDER BY book) - counted - moved AS diff FROM b),
t AS (SELECT product_id, COUNT(*) AS counts, CAST(SUM(greatest(-diff, 0)) AS BIGINT) AS missing,
             CAST(SUM(greatest(diff, 0)) AS BIGINT) AS surplus
      FROM d WHERE diff IS NOT NULL GROUP BY product_id)
SELECT t.product_id, counts, missing, surplus, CAST(missing * p.buying_price AS DECIMAL(38,2)) AS missing_value
FROM t LEFT JOIN products p ON p.id = t.product_id
"""
