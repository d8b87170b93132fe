"""Report jobs: sales per day and payment method, rankings, dashboard, charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.requests import TEXT, read_requests
from tallyhouse.operators import reports as ops
from tallyhouse.plans import AS_OF, FROM_DATE, TO_DATE
from tallyhouse.sources.tables import scan_events, scan_table


def _return_requests(spark: SparkSession, root: str) -> DataFrame:
    """Return requests, one per seq, with the invoice named in the body."""
    ev = scan_events(spark, root, "store_events", "return")
    r = read_requests(ev, {"invoice": TEXT}, "return_requests")
    return r.select("seq", "ts", F.col("_b.invoice").alias("invoice"))


def daily_sales(spark: SparkSession, root: str, from_date=FROM_DATE, to_date=TO_DATE) -> DataFrame:
    """Transactions and net sales per UTC day over an inclusive range."""
    return ops.daily_sales(scan_table(spark, root, "invoices"), from_date, to_date)


DAILY_SALES_SQL = """
SELECT CAST(timezone('UTC', sale_date) AS DATE) AS day,
       COUNT(*) AS transactions,
       CAST(SUM(net_amount) AS DECIMAL(38,6)) AS net_total
FROM invoices
WHERE CAST(timezone('UTC', sale_date) AS DATE) BETWEEN DATE '2026-05-31' AND DATE '2026-06-30'
GROUP BY 1
"""


def payment_mix(spark: SparkSession, root: str, from_date=FROM_DATE, to_date=TO_DATE) -> DataFrame:
    """Transactions and net sales per payment method over an inclusive range."""
    return ops.payment_mix(scan_table(spark, root, "invoices"), from_date, to_date)


PAYMENT_MIX_SQL = """
SELECT payment_method, COUNT(*) AS transactions, CAST(SUM(net_amount) AS DECIMAL(38,6)) AS net_total
FROM invoices
WHERE CAST(timezone('UTC', sale_date) AS DATE) BETWEEN DATE '2026-05-31' AND DATE '2026-06-30'
GROUP BY payment_method
"""


def sales_on_day(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Net sales and transactions on one UTC day."""
    return ops.sales_on_day(scan_table(spark, root, "invoices"), as_of)


SALES_ON_DAY_SQL = """
SELECT CAST(COALESCE(SUM(net_amount), 0) AS DECIMAL(38,6)) AS net_sales, COUNT(*) AS transactions
FROM invoices WHERE CAST(timezone('UTC', sale_date) AS DATE) = DATE '2026-06-30'
"""


def lifetime_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Net revenue over all invoices."""
    return ops.lifetime_revenue(scan_table(spark, root, "invoices"))


LIFETIME_REVENUE_SQL = """
SELECT CAST(COALESCE(SUM(net_amount), 0) AS DECIMAL(38,6)) AS revenue FROM invoices
"""


def sales_trend(spark: SparkSession, root: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Net sales per UTC day from ``days`` before ``as_of`` onward."""
    return ops.sales_trend(scan_table(spark, root, "invoices"), as_of, days)


SALES_TREND_SQL = """
SELECT CAST(timezone('UTC', sale_date) AS DATE) AS day, CAST(SUM(net_amount) AS DECIMAL(38,6)) AS net_total
FROM invoices
WHERE timezone('UTC', sale_date) >= TIMESTAMP '2026-05-31 00:00:00'
GROUP BY 1
"""


def top_products(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Best sellers of all time by units, with revenue before discount and tax."""
    return ops.top_products(scan_table(spark, root, "invoice_lines"), scan_table(spark, root, "products"), k)


_RANKED_PRODUCTS = """
WITH per AS (
  SELECT l.product_id, SUM(l.quantity) AS qty, SUM(l.total) AS revenue
  FROM invoice_lines l {where}
  GROUP BY l.product_id
), joined AS (
  SELECT per.*, p.name FROM per JOIN products p ON p.id = per.product_id
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY qty DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id AS id, name, CAST(qty AS BIGINT) AS qty, CAST(revenue AS DECIMAL(38,2)) AS revenue
FROM joined
ORDER BY qty DESC NULLS LAST, product_id
LIMIT {k}
"""

TOP_PRODUCTS_SQL = _RANKED_PRODUCTS.format(where="WHERE l.product_id IS NOT NULL", k=5)


def top_products_in_range(
    spark: SparkSession, root: str, from_date=FROM_DATE, to_date=TO_DATE, k: int = 10
) -> DataFrame:
    """Best sellers by units among invoices dated in an inclusive range."""
    return ops.top_products_in_range(
        scan_table(spark, root, "invoice_lines"),
        scan_table(spark, root, "invoices"),
        scan_table(spark, root, "products"),
        from_date,
        to_date,
        k,
    )


TOP_PRODUCTS_IN_RANGE_SQL = _RANKED_PRODUCTS.format(
    where="""WHERE l.product_id IS NOT NULL AND l.invoice_no IN (
      SELECT invoice_no FROM invoices
      WHERE CAST(timezone('UTC', sale_date) AS DATE) BETWEEN DATE '2026-05-31' AND DATE '2026-06-30')""",
    k=10,
)


def top_categories(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Categories with the highest line revenue over all time."""
    return ops.top_categories(scan_table(spark, root, "invoice_lines"), scan_table(spark, root, "products"), k)


TOP_CATEGORIES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY SUM(l.total) DESC NULLS LAST, p.category ASC NULLS LAST) AS INTEGER) AS rank,
       p.category, CAST(SUM(l.total) AS DECIMAL(38,2)) AS revenue
FROM invoice_lines l JOIN products p ON p.id = l.product_id
GROUP BY p.category
ORDER BY SUM(l.total) DESC NULLS LAST, p.category ASC NULLS LAST
LIMIT 5
"""


def top_product_on_day(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The day's best seller by units, or a placeholder."""
    return ops.top_product_on_day(
        scan_table(spark, root, "invoice_lines"),
        scan_table(spark, root, "invoices"),
        scan_table(spark, root, "products"),
        as_of,
    )


TOP_PRODUCT_ON_DAY_SQL = """
WITH best AS (
  SELECT p.name, SUM(l.quantity) AS qty, p.id
  FROM invoice_lines l JOIN products p ON p.id = l.product_id
  WHERE l.invoice_no IN (SELECT invoice_no FROM invoices
                         WHERE CAST(timezone('UTC', sale_date) AS DATE) = DATE '2026-06-30')
  GROUP BY p.id, p.name
  ORDER BY qty DESC NULLS LAST, p.id
  LIMIT 1
)
SELECT COALESCE((SELECT name FROM best), 'None') AS name,
       CAST(COALESCE((SELECT qty FROM best), 0) AS BIGINT) AS qty
"""


def returns_on_day(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Return requests on ``as_of`` that name an existing invoice."""
    return ops.returns_on_day(_return_requests(spark, root), scan_table(spark, root, "invoices"), as_of)


RETURNS_ON_DAY_SQL = """
WITH r AS (SELECT DISTINCT ON (seq) seq, ts, CASE WHEN json_valid(body) THEN body END AS body
           FROM store_events WHERE kind = 'return')
SELECT COUNT(*) AS returns_today FROM r
WHERE CAST(timezone('UTC', ts) AS DATE) = DATE '2026-06-30'
  AND json_extract_string(body, '$.invoice') IN (SELECT invoice_no FROM invoices)
"""


def expense_total(spark: SparkSession, root: str) -> DataFrame:
    """Sum of all expenses."""
    return ops.expense_total(scan_table(spark, root, "expenses"))


EXPENSE_TOTAL_SQL = "SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total FROM expenses"


def expenses_month_to_date(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Expenses from the first of the month to ``as_of``."""
    return ops.expenses_month_to_date(scan_table(spark, root, "expenses"), as_of)


EXPENSES_MONTH_TO_DATE_SQL = """
SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total FROM expenses
WHERE expense_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30'
"""


def product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue size and products at or below their minimum stock."""
    return ops.product_counts(scan_table(spark, root, "products"))


PRODUCT_COUNTS_SQL = """
SELECT COUNT(*) AS products, COUNT(*) FILTER (WHERE quantity <= min_stock) AS low_stock FROM products
"""


def dashboard(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The one-row store dashboard for ``as_of``."""
    return ops.dashboard(
        scan_table(spark, root, "products"),
        scan_table(spark, root, "invoices"),
        scan_table(spark, root, "invoice_lines"),
        scan_table(spark, root, "expenses"),
        _return_requests(spark, root),
        as_of,
    )


DASHBOARD_SQL = f"""
SELECT (SELECT COUNT(*) FROM products) AS total_products,
       (SELECT COUNT(*) FROM products WHERE quantity <= min_stock) AS low_stock,
       (SELECT CAST(COALESCE(SUM(net_amount), 0) AS DECIMAL(38,6)) FROM invoices
         WHERE CAST(timezone('UTC', sale_date) AS DATE) = DATE '2026-06-30') AS today_sales,
       (SELECT COUNT(*) FROM invoices
         WHERE CAST(timezone('UTC', sale_date) AS DATE) = DATE '2026-06-30') AS today_transactions,
       (SELECT CAST(COALESCE(SUM(net_amount), 0) AS DECIMAL(38,6)) FROM invoices) AS total_revenue,
       (SELECT CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) FROM expenses
         WHERE expense_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30') AS month_expenses,
       ({RETURNS_ON_DAY_SQL}) AS returns_today,
       (SELECT name FROM ({TOP_PRODUCT_ON_DAY_SQL})) AS top_product,
       (SELECT qty FROM ({TOP_PRODUCT_ON_DAY_SQL})) AS top_qty,
       CAST(100000 AS DECIMAL(18,2)) AS daily_target
"""


def sales_report(spark: SparkSession, root: str, from_date=FROM_DATE, to_date=TO_DATE, k: int = 10) -> DataFrame:
    """The sales report for a range: days, payment methods and the ten best sellers."""
    return ops.sales_report(
        scan_table(spark, root, "invoice_lines"),
        scan_table(spark, root, "invoices"),
        scan_table(spark, root, "products"),
        from_date,
        to_date,
        k,
    )


SALES_REPORT_SQL = f"""
WITH d AS ({DAILY_SALES_SQL}), p AS ({PAYMENT_MIX_SQL}), t AS ({TOP_PRODUCTS_IN_RANGE_SQL})
SELECT 'day' AS section, CAST(ROW_NUMBER() OVER (ORDER BY day) AS INTEGER) AS rank,
       strftime(day, '%Y-%m-%d') AS label, CAST(NULL AS VARCHAR) AS name, transactions AS count,
       CAST(net_total AS DECIMAL(38,6)) AS amount FROM d
UNION ALL
SELECT 'payment', CAST(ROW_NUMBER() OVER (ORDER BY net_total DESC NULLS LAST, payment_method ASC NULLS LAST) AS INTEGER),
       payment_method, NULL, transactions, CAST(net_total AS DECIMAL(38,6)) FROM p
UNION ALL
SELECT 'product', rank, CAST(id AS VARCHAR), name, qty, CAST(revenue AS DECIMAL(38,6)) FROM t
"""


def chart_series(spark: SparkSession, root: str, as_of=AS_OF, days: int = 30, k: int = 5) -> DataFrame:
    """Chart feeds for the sales trend and the top categories."""
    return ops.chart_series(
        scan_table(spark, root, "invoices"),
        scan_table(spark, root, "invoice_lines"),
        scan_table(spark, root, "products"),
        as_of,
        days,
        k,
    )


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Visits and net spend per (name, phone) pair, highest spend first."""
    return ops.customer_spend(scan_table(spark, root, "invoices"))


CUSTOMER_SPEND_SQL = """
SELECT customer_name, customer_phone, COUNT(*) AS visits, CAST(SUM(net_amount) AS DECIMAL(38,6)) AS total_spent
FROM invoices WHERE customer_name IS NOT NULL AND customer_name <> ''
GROUP BY customer_name, customer_phone
"""


def recent_invoices(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` newest invoices."""
    return ops.recent_invoices(scan_table(spark, root, "invoices"), k)


RECENT_INVOICES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sale_date DESC NULLS LAST, id DESC) AS INTEGER) AS rank,
       invoice_no, customer_name, net_amount, payment_method, sale_date
FROM invoices ORDER BY sale_date DESC NULLS LAST, id DESC LIMIT 100
"""


CHART_SERIES_SQL = f"""
WITH t AS ({SALES_TREND_SQL}), c AS ({TOP_CATEGORIES_SQL})
SELECT 'trend' AS series,
       COALESCE((SELECT list(strftime(day, '%Y-%m-%d') ORDER BY day) FROM t), []) AS labels,
       COALESCE((SELECT list(CAST(net_total AS DECIMAL(38,6)) ORDER BY day) FROM t), []) AS "values"
UNION ALL
SELECT 'categories',
       COALESCE((SELECT list(category ORDER BY rank) FROM c), []),
       COALESCE((SELECT list(CAST(revenue AS DECIMAL(38,6)) ORDER BY rank) FROM c), [])
"""
