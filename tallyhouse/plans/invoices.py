"""Invoice jobs: search, details and receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import invoices as ops
from tallyhouse.sources.tables import scan_table


def search_invoices(spark: SparkSession, root: str, term: str = "a_n") -> DataFrame:
    """Invoices whose number or customer name matches a LIKE term, newest first."""
    return ops.search_invoices(scan_table(spark, root, "invoices"), term)


SEARCH_INVOICES_SQL = """
SELECT id, invoice_no, customer_name, net_amount, payment_method, sale_date FROM invoices
WHERE invoice_no ILIKE '%a_n%' OR customer_name ILIKE '%a_n%'
"""


def invoice_details(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice with each of its lines; invoices without lines keep one row."""
    return ops.invoice_details(scan_table(spark, root, "invoices"), scan_table(spark, root, "invoice_lines"))


INVOICE_DETAILS_SQL = """
SELECT i.id AS invoice_id, i.invoice_no, i.customer_name, i.customer_phone, i.sale_date, i.total_amount,
       i.discount, i.tax, i.net_amount, i.payment_method, i.cashier,
       l.id AS line_id, l.product_name, l.quantity, l.unit_price, l.total
FROM invoices i LEFT JOIN invoice_lines l ON l.invoice_no = i.invoice_no
"""


def reprint_receipts(spark: SparkSession, root: str, currency: str = ops.CURRENCY) -> DataFrame:
    """One plain-text receipt per invoice, as reprinted from the stored sale."""
    return ops.reprint_receipts(scan_table(spark, root, "invoices"), scan_table(spark, root, "invoice_lines"), currency)


def till_receipts(spark: SparkSession, root: str, currency: str = ops.CURRENCY) -> DataFrame:
    """One receipt per invoice as printed at checkout, tax on the discounted subtotal."""
    return ops.till_receipts(scan_table(spark, root, "invoices"), scan_table(spark, root, "invoice_lines"), currency)


def _plain(value: str) -> str:
    """DuckDB text of a decimal without trailing zeros, keeping one decimal digit."""
    text = f"CAST({value} AS VARCHAR)"
    trimmed = f"(CASE WHEN contains({text}, '.') THEN rtrim({text}, '0') ELSE {text} || '.' END)"
    return f"(CASE WHEN {value} IS NULL THEN 'None' WHEN ends_with({trimmed}, '.') THEN {trimmed} || '0' ELSE {trimmed} END)"


def _two(value: str) -> str:
    """DuckDB text of an amount rounded half up to exactly two decimals."""
    return f"COALESCE(CAST(CAST(round({value}, 2) AS DECIMAL(38,2)) AS VARCHAR), 'None')"


def _none(value: str) -> str:
    return f"COALESCE(CAST({value} AS VARCHAR), 'None')"


_HEADER = ops.RECEIPT_HEADER.replace("'", "''")
_FOOTER = ops.RECEIPT_FOOTER.replace("'", "''").replace("\n", "' || chr(10) || '")
_RULE = "-" * 32

REPRINT_RECEIPTS_SQL = f"""
WITH l AS (
  SELECT invoice_no,
         string_agg({_none('product_name')} || ' x' || {_none('quantity')} || ' @ Ksh ' || {_plain('unit_price')}
                    || ' = Ksh ' || {_plain('total')}, chr(10) ORDER BY id) AS items
  FROM invoice_lines GROUP BY invoice_no
)
SELECT i.id, concat_ws(chr(10),
  '{_HEADER}',
  'Invoice: ' || {_none('i.invoice_no')},
  'Customer: ' || {_none('i.customer_name')} || ' (' || {_none('i.customer_phone')} || ')',
  'Date: ' || COALESCE(strftime(timezone('UTC', i.sale_date), '%Y-%m-%d %H:%M:%S'), 'None'),
  'Cashier: ' || {_none('i.cashier')},
  '{_RULE}', l.items, '{_RULE}',
  'Subtotal: Ksh ' || {_plain('i.total_amount')},
  'Discount: Ksh ' || {_plain('i.discount')},
  'Tax: Ksh ' || {_plain('i.tax')},
  'Total: Ksh ' || {_plain('i.net_amount')},
  'Payment: ' || {_none('i.payment_method')},
  '{_FOOTER}') AS receipt
FROM invoices i LEFT JOIN l ON l.invoice_no = i.invoice_no
"""

TILL_RECEIPTS_SQL = f"""
WITH l AS (
  SELECT invoice_no,
         string_agg({_none('product_name')} || ' x' || {_none('quantity')} || ' @ Ksh ' || {_two('unit_price')}
                    || ' = Ksh ' || {_two('unit_price * quantity')}, chr(10) ORDER BY id) AS items
  FROM invoice_lines GROUP BY invoice_no
)
SELECT i.id, concat_ws(chr(10),
  '{_HEADER}',
  'Invoice: ' || {_none('i.invoice_no')},
  'Cashier: ' || {_none('i.cashier')},
  'Customer: ' || CASE WHEN COALESCE(i.customer_name, '') = '' THEN 'Walk-in' ELSE i.customer_name END
    || ' (' || CASE WHEN COALESCE(i.customer_phone, '') = '' THEN '—' ELSE i.customer_phone END || ')',
  'Payment: ' || {_none('i.payment_method')},
  l.items,
  'Subtotal: Ksh ' || {_two('i.total_amount')},
  'Discount: -Ksh ' || {_two('i.discount')},
  'Tax (16%): Ksh ' || {_two('0.16 * (i.total_amount - i.discount)')},
  'TOTAL: Ksh ' || {_two('i.net_amount')},
  '{_FOOTER}') AS receipt
FROM invoices i LEFT JOIN l ON l.invoice_no = i.invoice_no
"""
