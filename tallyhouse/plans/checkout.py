"""Checkout jobs: parse, price, number and attribute till sales; stock and loyalty effects."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import checkout as ops
from tallyhouse.sources.tables import scan_events, scan_table


def _checkout_events(spark: SparkSession, root: str) -> DataFrame:
    return scan_events(spark, root, "store_events", "checkout")


def _accepted(spark: SparkSession, root: str) -> DataFrame:
    return ops.accepted_checkouts(_checkout_events(spark, root))


def parse_checkouts(spark: SparkSession, root: str) -> DataFrame:
    """Checkout requests read into sale headers, or refused with a reason."""
    return ops.parse_checkouts(_checkout_events(spark, root))


def checkout_lines(spark: SparkSession, root: str) -> DataFrame:
    """Cart items of accepted checkouts, one row each."""
    return ops.checkout_lines(_accepted(spark, root))


# DuckDB reading of the checkout rules, shared by the statements below.
ACCEPTED_CHECKOUTS_CTE = """
ev AS (SELECT DISTINCT ON (seq) seq, ts, user_id, username,
             CASE WHEN json_valid(body) THEN body END AS body
         FROM store_events WHERE kind = 'checkout'),
j AS (
  SELECT seq, ts, user_id, username, body, COALESCE(json_type(body) = 'OBJECT', false) AS obj
  FROM ev
),
k AS (
  SELECT *,
         CASE WHEN obj THEN json_type(body, '$.cart') END AS cart_type,
         CASE WHEN obj AND json_type(body, '$.cart') = 'ARRAY' THEN json_extract(body, '$.cart[*]') END AS items
  FROM j
),
c AS (
  SELECT seq, ts, user_id, username, body, items,
         CASE
           WHEN NOT obj OR cart_type IS DISTINCT FROM 'ARRAY'
                OR len(list_filter(items, lambda x: json_type(x) <> 'OBJECT'
                     OR COALESCE(json_type(x, '$.quantity'), 'NULL') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     OR COALESCE(json_type(x, '$.total'), 'NULL') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE'))) > 0
             THEN 'bad_json'
           WHEN len(items) = 0 THEN 'empty_cart'
           WHEN COALESCE(json_extract_string(body, '$.payment_method'), 'Cash') = 'MPESA'
                AND regexp_replace(COALESCE(json_extract_string(body, '$.customer_phone'), ''), '\\s', '', 'g') = ''
             THEN 'mpesa_without_phone'
         END AS reject_reason
  FROM k
),
parsed AS (
  SELECT seq, ts, user_id, username,
         CASE WHEN reject_reason IS NULL THEN COALESCE(json_extract_string(body, '$.customer_name'), '') END AS customer_name,
         CASE WHEN reject_reason IS NULL THEN COALESCE(json_extract_string(body, '$.customer_phone'), '') END AS customer_phone,
         CASE WHEN reject_reason IS NULL THEN COALESCE(json_extract_string(body, '$.payment_method'), 'Cash') END AS payment_method,
         CASE WHEN reject_reason IS NULL THEN
           CAST(round(COALESCE(TRY_CAST(json_extract_string(body, '$.discount') AS DECIMAL(38,10)), 0), 6) AS DECIMAL(18,6))
         END AS discount,
         CASE WHEN reject_reason IS NULL THEN CAST(len(items) AS BIGINT) END AS lines,
         CASE WHEN reject_reason IS NULL THEN CAST(round(
           list_sum(list_transform(items, lambda x: CAST(json_extract_string(x, '$.total') AS DECIMAL(38,10)))), 2)
           AS DECIMAL(18,2)) END AS subtotal,
         reject_reason
  FROM c
),
accepted AS (SELECT * FROM parsed WHERE reject_reason IS NULL)
"""

PARSE_CHECKOUTS_SQL = f"""
WITH {ACCEPTED_CHECKOUTS_CTE}
SELECT seq, ts, username, customer_name, customer_phone, payment_method, discount, lines, subtotal, reject_reason
FROM parsed
"""


def price_sales(spark: SparkSession, root: str, tax_rate: Decimal = ops.TAX_RATE, tax_base: str = "gross") -> DataFrame:
    """Subtotal, discount, tax, net amount and loyalty points of each accepted checkout."""
    return ops.price_sales(_accepted(spark, root), tax_rate, tax_base)


PRICE_SALES_SQL = f"""
WITH {ACCEPTED_CHECKOUTS_CTE}
SELECT seq, subtotal, discount,
       CAST(round(0.16 * subtotal, 6) AS DECIMAL(18,6)) AS tax,
       CAST(round(subtotal - discount + round(0.16 * subtotal, 6), 6) AS DECIMAL(18,6)) AS net_amount,
       CAST(CASE WHEN customer_phone = '' THEN 0 ELSE trunc(subtotal * 0.01) END AS BIGINT) AS points
FROM accepted
"""


# The greatest number stored for each day, from the text of the invoice numbers.
STORED_NUMBERS_CTE = """off AS (
  SELECT regexp_extract(invoice_no, '^INV-([0-9]{8})-([0-9]+)$', 1) AS day,
         MAX(TRY_CAST(regexp_extract(invoice_no, '^INV-([0-9]{8})-([0-9]+)$', 2) AS BIGINT)) AS o
  FROM invoices GROUP BY 1
)"""


def number_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoice numbers for accepted checkouts, per day in arrival order."""
    return ops.number_invoices(_accepted(spark, root), scan_table(spark, root, "invoices"))


NUMBER_INVOICES_SQL = f"""
WITH {ACCEPTED_CHECKOUTS_CTE},
{STORED_NUMBERS_CTE},
n AS (
  SELECT seq, CAST(timezone('UTC', ts) AS DATE) AS day,
         ROW_NUMBER() OVER (PARTITION BY CAST(timezone('UTC', ts) AS DATE) ORDER BY seq) AS r
  FROM accepted
)
SELECT seq, 'INV-' || strftime(n.day, '%Y%m%d') || '-' || CASE WHEN r + COALESCE(o, 0) < 10000
         THEN lpad(CAST(r + COALESCE(o, 0) AS VARCHAR), 4, '0') ELSE CAST(r + COALESCE(o, 0) AS VARCHAR) END AS invoice_no
FROM n LEFT JOIN off ON off.day = strftime(n.day, '%Y%m%d')
"""


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    """Invoice ids and column defaults for accepted checkouts, above the stored maximum."""
    return ops.append_rows(_accepted(spark, root), scan_table(spark, root, "invoices"))


APPEND_ROWS_SQL = f"""
WITH {ACCEPTED_CHECKOUTS_CTE}
SELECT seq, (SELECT COALESCE(MAX(id), 0) FROM invoices) + ROW_NUMBER() OVER (ORDER BY seq) AS id,
       CAST(1 AS BIGINT) AS branch_id, CAST(NULL AS DECIMAL(18,2)) AS cash_tendered,
       CAST(NULL AS DECIMAL(18,2)) AS change_given, ts AS sale_date
FROM accepted
"""


def attribute_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted checkout's seller role, shift and display name, or why it is refused."""
    return ops.attribute_shifts(
        _accepted(spark, root), scan_table(spark, root, "staff"), scan_table(spark, root, "shifts")
    )


ATTRIBUTE_SHIFTS_SQL = f"""
WITH {ACCEPTED_CHECKOUTS_CTE},
s AS (SELECT a.seq, a.ts, a.user_id, u.role, u.full_name, u.id IS NOT NULL AS known,
             COALESCE(u.role = 'admin', false) AS admin
      FROM accepted a LEFT JOIN staff u ON u.id = a.user_id),
best AS (
  SELECT s.seq, arg_max_null(sh.id, (sh.start_time, sh.id)) AS shift_id,
         arg_max_null(sh.cashier_name, (sh.start_time, sh.id)) AS cashier_name
  FROM s JOIN shifts sh ON sh.user_id = s.user_id AND sh.start_time <= s.ts
                         AND (sh.end_time IS NULL OR s.ts < sh.end_time)
  WHERE s.known AND NOT s.admin
  GROUP BY s.seq
)
SELECT s.seq, s.role,
       CASE WHEN s.known AND NOT s.admin THEN best.shift_id END AS shift_id,
       CASE WHEN s.admin THEN s.full_name WHEN s.known THEN best.cashier_name END AS cashier,
       CASE WHEN NOT s.known THEN 'unknown_user'
            WHEN NOT s.admin AND best.seq IS NULL THEN 'no_shift' END AS reject_reason
FROM s LEFT JOIN best ON best.seq = s.seq
"""


def deduct_stock(spark: SparkSession, root: str) -> DataFrame:
    """Product stock after subtracting what counted checkouts sold."""
    return ops.deduct_stock(_checkout_events(spark, root), scan_table(spark, root, "products"))


def resolve_customer_names(spark: SparkSession, root: str) -> DataFrame:
    """The customer name the till shows: a member's name replaces the entered one."""
    return ops.resolve_customer_names(_checkout_events(spark, root), scan_table(spark, root, "members"))


RESOLVE_CUSTOMER_NAMES_SQL = """
WITH ev AS (SELECT DISTINCT ON (seq) seq, CASE WHEN json_valid(body) THEN body END AS body
            FROM store_events WHERE kind = 'checkout'),
r AS (
  SELECT seq, COALESCE(json_extract_string(body, '$.customer_phone'), '') AS customer_phone,
         COALESCE(json_extract_string(body, '$.customer_name'), '') AS entered
  FROM ev WHERE json_type(body) = 'OBJECT'
)
SELECT r.seq, r.customer_phone,
       CASE WHEN m.customer_phone IS NOT NULL THEN m.customer_name ELSE r.entered END AS customer_name,
       m.customer_phone IS NOT NULL AS member
FROM r LEFT JOIN members m ON m.customer_phone = r.customer_phone AND m.customer_phone <> ''
"""


def accrue_loyalty(spark: SparkSession, root: str) -> DataFrame:
    """The next members table after crediting points and spend from accepted checkouts."""
    return ops.accrue_loyalty(scan_table(spark, root, "members"), ops.with_prices(_accepted(spark, root)))


ACCRUE_LOYALTY_SQL = f"""
WITH {ACCEPTED_CHECKOUTS_CTE},
priced AS (
  SELECT seq, ts, customer_phone, customer_name,
         CAST(trunc(subtotal * 0.01) AS BIGINT) AS points,
         CAST(round(subtotal - discount + round(0.16 * subtotal, 6), 6) AS DECIMAL(18,6)) AS net
  FROM accepted WHERE customer_phone <> ''
),
per AS (
  SELECT customer_phone, SUM(points) AS pts, SUM(net) AS net, arg_min_null(customer_name, seq) AS first_name,
         arg_min_null(net, seq) AS first_net, arg_min_null(ts, seq) AS first_ts
  FROM priced GROUP BY customer_phone
)
SELECT COALESCE(m.customer_phone, per.customer_phone) AS customer_phone,
       CASE WHEN m.customer_phone IS NOT NULL THEN m.customer_name
            WHEN per.first_name IS NULL OR per.first_name = '' THEN 'Guest' ELSE per.first_name END AS customer_name,
       CAST(CASE WHEN m.customer_phone IS NOT NULL THEN m.points + COALESCE(per.pts, 0) ELSE per.pts END AS BIGINT) AS points,
       CASE WHEN m.customer_phone IS NOT NULL THEN m.tier ELSE 'Bronze' END AS tier,
       CAST(CASE WHEN m.customer_phone IS NOT NULL THEN m.total_spent + COALESCE(per.net, 0)
                 ELSE per.net - per.first_net END AS DECIMAL(38,6)) AS total_spent,
       CASE WHEN m.customer_phone IS NOT NULL THEN m.joined_date ELSE per.first_ts END AS joined_date,
       m.customer_phone IS NULL AS is_new
FROM members m FULL OUTER JOIN per ON per.customer_phone = m.customer_phone
"""


def build_carts(spark: SparkSession, root: str, check_stock: bool = True) -> DataFrame:
    """Cart lines from add and remove requests, each add checked against stock."""
    carts = ops.cart_events(scan_events(spark, root, "store_events", "cart"))
    return ops.build_carts(carts, scan_table(spark, root, "products"), check_stock)


def resolve_barcodes(spark: SparkSession, root: str) -> DataFrame:
    """Scanned barcodes looked up among products in stock."""
    return ops.resolve_barcodes(scan_events(spark, root, "store_events", "scan"), scan_table(spark, root, "products"))


RESOLVE_BARCODES_SQL = """
WITH ev AS (SELECT DISTINCT ON (seq) seq, CASE WHEN json_valid(body) THEN body END AS body
            FROM store_events WHERE kind = 'scan'),
r AS (SELECT seq, json_extract_string(body, '$.barcode') AS barcode FROM ev WHERE json_type(body) = 'OBJECT'),
p AS (SELECT barcode, arg_min_null(id, id) AS id, arg_min_null(name, id) AS name, arg_min_null(selling_price, id) AS price,
             arg_min_null(quantity, id) AS stock
      FROM products WHERE quantity > 0 AND barcode IS NOT NULL GROUP BY barcode)
SELECT r.seq, r.barcode, p.id IS NOT NULL AS found, p.id, p.name, p.price, p.stock
FROM r LEFT JOIN p ON p.barcode = r.barcode
"""


DEDUCT_STOCK_SQL = r"""
WITH ev AS (SELECT DISTINCT ON (seq) seq, CASE WHEN json_valid(body) THEN body END AS body
            FROM store_events WHERE kind = 'checkout'),
c AS (
  SELECT seq, body FROM ev
  WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.cart') = 'ARRAY' AND json_array_length(body, '$.cart') > 0
    AND NOT (COALESCE(json_extract_string(body, '$.payment_method'), 'Cash') = 'MPESA'
             AND regexp_replace(COALESCE(json_extract_string(body, '$.customer_phone'), ''), '\s', '', 'g') = '')
),
items AS (SELECT unnest(json_extract(body, '$.cart[*]')) AS item FROM c),
parsed AS (
  SELECT CASE WHEN regexp_full_match(trim(json_extract_string(item, '$.id'), ' \t\n\r'), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(json_extract_string(item, '$.id'), ' \t\n\r') AS BIGINT) END AS product_id,
         CASE WHEN json_type(item, '$.quantity') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract(item, '$.quantity') AS DOUBLE) END AS quantity
  FROM items
),
sold AS (SELECT product_id, SUM(quantity) AS sold FROM parsed WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.id, CAST(COALESCE(s.sold, 0) AS BIGINT) AS sold, CAST(p.quantity - CAST(COALESCE(s.sold, 0) AS BIGINT) AS BIGINT) AS quantity
FROM products p LEFT JOIN sold s ON s.product_id = p.id
"""

BUILD_CARTS_SQL = r"""
WITH ev AS (SELECT DISTINCT ON (seq) seq, CASE WHEN json_valid(body) THEN body END AS body
            FROM store_events WHERE kind = 'cart'),
c AS (
  SELECT seq,
         CASE WHEN regexp_full_match(trim(json_extract_string(body, '$.cart_id'), ' \t\n\r'), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(json_extract_string(body, '$.cart_id'), ' \t\n\r') AS BIGINT) END AS cart_id,
         json_extract_string(body, '$.action') AS action,
         CASE WHEN regexp_full_match(trim(json_extract_string(body, '$.product_id'), ' \t\n\r'), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(json_extract_string(body, '$.product_id'), ' \t\n\r') AS BIGINT) END AS product_id,
         TRY_CAST(json_extract_string(body, '$.price') AS DECIMAL(38,10)) AS price,
         CASE WHEN regexp_full_match(trim(json_extract_string(body, '$.qty'), ' \t\n\r'), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(json_extract_string(body, '$.qty'), ' \t\n\r') AS BIGINT) END AS qty
  FROM ev WHERE json_type(body) = 'OBJECT'
),
rm AS (SELECT cart_id, product_id, MAX(seq) AS last_rm FROM c WHERE action = 'remove' GROUP BY 1, 2),
adds AS (
  SELECT c.* FROM c JOIN products p ON p.id = c.product_id
  LEFT JOIN rm ON rm.cart_id IS NOT DISTINCT FROM c.cart_id AND rm.product_id IS NOT DISTINCT FROM c.product_id
  WHERE c.action = 'add' AND c.qty > 0 AND c.qty <= p.quantity AND (rm.last_rm IS NULL OR c.seq > rm.last_rm)
),
l AS (SELECT cart_id, product_id, SUM(qty) AS quantity, arg_min_null(price, seq) AS price, MIN(seq) AS first_seq
      FROM adds GROUP BY 1, 2)
SELECT cart_id, product_id, CAST(quantity AS BIGINT) AS quantity, CAST(round(price, 2) AS DECIMAL(18,2)) AS price,
       CAST(round(CAST(round(price, 2) AS DECIMAL(18,2)) * quantity, 2) AS DECIMAL(18,2)) AS total,
       CAST(first_seq AS BIGINT) AS first_seq
FROM l
"""
