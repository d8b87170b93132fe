"""Jobs on what customers buy and what to order for them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import demand as ops
from tallyhouse.plans import AS_OF
from tallyhouse.session import run_folder
from tallyhouse.sources.tables import scan_table

# Four weeks before the end of the data, so that a forecast can be compared with what was sold.
FORECAST_AS_OF = _dt.date(2026, 6, 2)


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [scan_table(spark, root, name) for name in names]


def bought_together(spark: SparkSession, root: str, min_support: str = "0.001") -> DataFrame:
    """Products that customers buy together, and how much more often than by chance."""
    return ops.bought_together(*_tables(spark, root, "invoice_lines", "products"), min_support)


BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT invoice_no, product_id FROM invoice_lines
               WHERE invoice_no IS NOT NULL AND product_id IN (SELECT id FROM products)),
total AS (SELECT COUNT(DISTINCT invoice_no) AS n FROM items),
one AS (SELECT product_id, COUNT(*) AS holding FROM items GROUP BY product_id),
two AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS baskets
        FROM items x JOIN items y ON x.invoice_no = y.invoice_no AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, baskets, baskets / n AS support, baskets / a.holding AS confidence_ab,
       baskets / b.holding AS confidence_ba, (baskets / a.holding) / (b.holding / n) AS lift
FROM two, total, one a, one b
WHERE a.product_id = product_a AND b.product_id = product_b AND 1000 * baskets >= n
"""


def forecast_demand(spark: SparkSession, root: str, as_of=FORECAST_AS_OF, days: int = 28) -> DataFrame:
    """Units of each product expected in the coming weeks, learned from past sales."""
    return ops.forecast_demand(*_tables(spark, root, "invoices", "invoice_lines", "products"), as_of, days)


def forecast_error(spark: SparkSession, root: str, as_of=FORECAST_AS_OF, days: int = 28) -> DataFrame:
    """How far the forecast was off in all, beside repeating the previous period."""
    return ops.forecast_error(forecast_demand(spark, root, as_of, days))


def purchase_orders(spark: SparkSession, root: str, as_of=AS_OF, days: int = 28) -> DataFrame:
    """What to buy from which supplier; writes the order lines, one total per supplier and the products without one."""
    out = run_folder(spark, "purchase-orders")
    orders = ops.purchase_orders(*_tables(spark, root, "products", "suppliers", "invoices", "invoice_lines"), as_of, days)
    orders.write.parquet(f"{out}/lines")
    orders = spark.read.schema(orders.schema).parquet(f"{out}/lines")
    ops.order_totals(orders).write.parquet(f"{out}/orders")
    orders.where("supplier_id is null").write.parquet(f"{out}/without_supplier")
    return orders


PURCHASE_ORDERS_SQL = """
WITH home AS (SELECT invoice_no, arg_min_null(CAST(timezone('UTC', sale_date) AS DATE), id) AS day
              FROM invoices WHERE invoice_no IS NOT NULL GROUP BY invoice_no),
s AS (SELECT product_id, SUM(COALESCE(quantity, 0)) AS sold FROM invoice_lines JOIN home USING (invoice_no)
      WHERE day BETWEEN DATE '2026-06-03' AND DATE '2026-06-30' GROUP BY product_id),
named AS (SELECT translate(trim(name, E' \\t\\r\\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name, MIN(id) AS supplier_id
          FROM suppliers GROUP BY 1),
p AS (SELECT p.*, COALESCE(sold, 0) AS sold, COALESCE(min_stock, 0) + COALESCE(sold, 0) - COALESCE(quantity, 0) AS units,
             NULLIF(translate(trim(supplier, E' \\t\\r\\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS supplier_name
      FROM products p LEFT JOIN s ON s.product_id = p.id)
SELECT p.id AS product_id, supplier_id, CAST(sold AS BIGINT) AS sold, CAST(units AS BIGINT) AS units,
       CAST(units * buying_price AS DECIMAL(38,2)) AS cost
FROM p LEFT JOIN named ON named.name = supplier_name WHERE units > 0
"""
