"""Record-keeping jobs: audit log, deletions and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import changes as ops
from tallyhouse.operators.intake import added_products, validate_products
from tallyhouse.operators.inventory import stock_count_requests
from tallyhouse.sources.schemas import STORE_TABLES
from tallyhouse.sources.tables import scan_events, scan_table


def audit_entries(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows for every sale, accepted stock count and added product."""
    products = scan_table(spark, root, "products")
    # one scan of the request table serves both kinds
    requests = scan_events(spark, root, "store_events", ["stock_count", "product_add"])
    counts = stock_count_requests(requests.filter(F.col("kind") == "stock_count")).filter(
        F.col("reject_reason").isNull()
    )
    validated = validate_products(requests.filter(F.col("kind") == "product_add"))
    added = added_products(products, validated).select("seq", "name").join(
        validated.select("seq", "ts", "username"), "seq", "inner"
    )
    return ops.audit_entries(scan_table(spark, root, "invoices"), counts, added)


def _delete_requests(spark: SparkSession, root: str) -> DataFrame:
    return ops.delete_requests(scan_events(spark, root, "store_events", "delete"))


def delete_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Each requested (table, id) deletion and whether that row existed."""
    tables = {name: scan_table(spark, root, name) for name in ops.DELETABLE}
    return ops.delete_by_key(_delete_requests(spark, root), tables)


DELETE_BY_KEY_SQL = """
WITH ev AS (SELECT DISTINCT ON (seq) seq, CASE WHEN json_valid(body) THEN body END AS body
            FROM store_events WHERE kind = 'delete'),
r AS (
  SELECT DISTINCT json_extract_string(body, '$.table') AS table_name,
         CAST(trim(json_extract_string(body, '$.id')) AS BIGINT) AS id
  FROM ev
  WHERE json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.table') IN ('products', 'suppliers', 'quotations', 'deliveries')
    AND regexp_full_match(trim(json_extract_string(body, '$.id')), '[+-]?[0-9]+')
),
present AS (
  SELECT 'products' AS table_name, id FROM products UNION ALL
  SELECT 'suppliers', id FROM suppliers UNION ALL
  SELECT 'quotations', id FROM quotations UNION ALL
  SELECT 'deliveries', id FROM deliveries
)
SELECT r.table_name, r.id, EXISTS (SELECT 1 FROM present p WHERE p.table_name = r.table_name AND p.id = r.id) AS existed
FROM r
"""


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows per table and rule that break a key, unique or not-null rule."""
    names = [t for t in STORE_TABLES if t not in ("stock_events", "store_events")]
    return ops.constraint_violations({t: scan_table(spark, root, t) for t in names})


def _violation_sql() -> str:
    from tallyhouse.sources.schemas import NOT_NULL_COLUMNS, UNIQUE_COLUMNS, key_column

    parts = []
    for t in STORE_TABLES:
        if t in ("stock_events", "store_events"):
            continue
        k = key_column(t)
        for c in (k, *NOT_NULL_COLUMNS.get(t, ())):
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'null' AS rule, "
                         f"COUNT(*) FILTER (WHERE {c} IS NULL) AS rows FROM {t}")
        for c in (k, *UNIQUE_COLUMNS.get(t, ())):
            parts.append(f"SELECT '{t}', '{c}', 'duplicate', CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) "
                         f"FROM (SELECT COUNT(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c})")
    return "SELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") WHERE rows > 0"


CONSTRAINT_VIOLATIONS_SQL = _violation_sql()


def _plain_decimal_sql(value: str) -> str:
    text = f"CAST({value} AS VARCHAR)"
    trimmed = f"(CASE WHEN contains({text}, '.') THEN rtrim({text}, '0') ELSE {text} || '.' END)"
    return f"(CASE WHEN {value} IS NULL THEN NULL WHEN ends_with({trimmed}, '.') THEN {trimmed} || '0' ELSE {trimmed} END)"


def _audit_sql() -> str:
    from tallyhouse.plans.intake import ADDED_PRODUCTS_CTE
    from tallyhouse.plans.inventory import VALID_COUNTS_CTE

    return f"""
WITH {VALID_COUNTS_CTE},
{ADDED_PRODUCTS_CTE}
SELECT 'SALE' AS action, id AS ref, cashier AS user, 'sales' AS table_name, invoice_no AS record_id,
       '' AS old_value, 'Total: ' || {_plain_decimal_sql('net_amount')} AS new_value, sale_date AS at
FROM invoices
UNION ALL
SELECT 'UPDATE_STOCK', seq, username, 'products', CAST(product_id AS VARCHAR), '',
       'New quantity: ' || CAST(count AS VARCHAR), ts
FROM valid
UNION ALL
SELECT 'INSERT', seq, username, 'products', name, '', 'Added product ' || name, ts FROM added
"""


AUDIT_ENTRIES_SQL = _audit_sql()
