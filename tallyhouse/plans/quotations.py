"""Quotation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import quotations as ops
from tallyhouse.operators.checkout import cart_events
from tallyhouse.sources.tables import scan_events, scan_table


def quotation_list(spark: SparkSession, root: str) -> DataFrame:
    """The quotation register, highest id first."""
    return ops.quotation_list(scan_table(spark, root, "quotations"))


QUOTATION_LIST_SQL = """
SELECT id, quote_no, customer_name, quote_date, expiry_date, total, status FROM quotations ORDER BY id DESC
"""


def quotation_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored quotation item, beside its quotation's id and number."""
    return ops.quotation_lines(scan_table(spark, root, "quotations"))


def _created(spark: SparkSession, root: str) -> DataFrame:
    # one scan of the request table serves both kinds
    requests = scan_events(spark, root, "store_events", ["cart", "quote"])
    carts = cart_events(requests.filter(F.col("kind") == "cart"))
    quotes = ops.quote_requests(requests.filter(F.col("kind") == "quote"))
    return ops.create_quotations(carts, quotes, scan_table(spark, root, "products"), scan_table(spark, root, "quotations"))


def create_quotations(spark: SparkSession, root: str) -> DataFrame:
    """Draft quotations built from quote requests and their cart events."""
    return _created(spark, root)


def number_quotations(spark: SparkSession, root: str) -> DataFrame:
    """Quotation numbers for quote requests, per day in arrival order."""
    return _created(spark, root).select("seq", "quote_no")


def convert_quotations(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines of conversion requests: quoted items matched to products by name."""
    reqs = ops.conversion_requests(scan_events(spark, root, "store_events", "convert"))
    return ops.convert_quotations(reqs, scan_table(spark, root, "quotations"), scan_table(spark, root, "products"))


CONVERT_QUOTATIONS_SQL = """
WITH ev AS (SELECT DISTINCT ON (seq) seq, CASE WHEN json_valid(body) THEN body END AS body
            FROM store_events WHERE kind = 'convert'),
r AS (
  SELECT seq, CAST(trim(json_extract_string(body, '$.quotation_id')) AS BIGINT) AS quotation_id FROM ev
  WHERE json_type(body) = 'OBJECT' AND regexp_full_match(trim(json_extract_string(body, '$.quotation_id')), '[+-]?[0-9]+')
),
q AS (SELECT id, items_json FROM quotations WHERE json_valid(items_json) AND json_type(items_json) = 'ARRAY'),
i AS (
  SELECT r.seq, r.quotation_id, u.pos - 1 AS pos, u.item
  FROM r JOIN q ON q.id = r.quotation_id,
       LATERAL (SELECT unnest(json_extract(q.items_json, '$[*]')) AS item,
                       generate_subscripts(json_extract(q.items_json, '$[*]'), 1) AS pos) u
),
n AS (SELECT name, MIN(id) AS pid FROM products WHERE name IS NOT NULL GROUP BY name)
SELECT i.seq, CAST(i.pos AS INTEGER) AS pos, i.quotation_id, n.pid AS product_id,
       json_extract_string(i.item, '$.name') AS product_name,
       TRY_CAST(json_extract(i.item, '$.qty') AS BIGINT) AS quantity,
       CAST(round(CAST(json_extract_string(i.item, '$.price') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS unit_price,
       CAST(round(CAST(round(CAST(json_extract_string(i.item, '$.price') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))
                  * TRY_CAST(json_extract(i.item, '$.qty') AS BIGINT), 2) AS DECIMAL(18,2)) AS total,
       n.pid IS NULL AS skipped
FROM i LEFT JOIN n ON n.name = json_extract_string(i.item, '$.name')
"""


CREATE_QUOTATIONS_SQL = r"""
WITH cev AS (SELECT DISTINCT ON (seq) seq, CASE WHEN json_valid(body) THEN body END AS body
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
  FROM cev WHERE json_type(body) = 'OBJECT'
),
qev AS (SELECT DISTINCT ON (seq) seq, ts, username, CASE WHEN json_valid(body) THEN body END AS body
        FROM store_events WHERE kind = 'quote'),
q AS (
  SELECT seq, ts, username,
         CASE WHEN regexp_full_match(trim(json_extract_string(body, '$.cart_id'), ' \t\n\r'), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(json_extract_string(body, '$.cart_id'), ' \t\n\r') AS BIGINT) END AS cart_id,
         COALESCE(json_extract_string(body, '$.customer_name'), '') AS customer_name,
         COALESCE(json_extract_string(body, '$.customer_phone'), '') AS customer_phone
  FROM qev WHERE json_type(body) = 'OBJECT'
),
pairs AS (SELECT q.seq AS qseq, c.* FROM q JOIN c ON c.cart_id = q.cart_id AND c.seq < q.seq),
rm AS (SELECT qseq, product_id, MAX(seq) FILTER (WHERE action = 'remove') AS last_rm FROM pairs GROUP BY 1, 2),
adds AS (
  SELECT p.* FROM pairs p LEFT JOIN rm ON rm.qseq = p.qseq AND rm.product_id IS NOT DISTINCT FROM p.product_id
  WHERE p.action = 'add' AND p.qty > 0 AND (rm.last_rm IS NULL OR p.seq > rm.last_rm)
),
lines AS (
  SELECT qseq, product_id, SUM(qty) AS qty, arg_min_null(price, seq) AS price, MIN(seq) AS first_seq
  FROM adds GROUP BY 1, 2
),
items AS (
  SELECT l.qseq, list({'id': l.product_id, 'name': p.name,
                       'price': CAST(round(l.price, 2) AS DECIMAL(18,2)), 'qty': CAST(l.qty AS BIGINT)}
                      ORDER BY l.first_seq) AS items,
         CAST(round(SUM(CAST(round(l.price, 2) AS DECIMAL(18,2)) * l.qty), 2) AS DECIMAL(18,2)) AS subtotal
  FROM lines l LEFT JOIN products p ON p.id = l.product_id
  GROUP BY l.qseq
),
last AS (SELECT quote_date AS day, arg_max_null(quote_no, id) AS no FROM quotations WHERE quote_date IS NOT NULL GROUP BY 1),
off AS (
  SELECT day, COALESCE(CASE WHEN regexp_full_match(split_part(no, '-', -1), '[+-]?[0-9]+')
                            THEN TRY_CAST(split_part(no, '-', -1) AS BIGINT) END, 0) AS o
  FROM last
),
qq AS (
  SELECT q.*, items.items, items.subtotal, CAST(timezone('UTC', q.ts) AS DATE) AS day,
         ROW_NUMBER() OVER (PARTITION BY CAST(timezone('UTC', q.ts) AS DATE) ORDER BY q.seq) AS r
  FROM q JOIN items ON items.qseq = q.seq
)
SELECT seq, 'QT-' || strftime(qq.day, '%Y%m%d') || '-' || lpad(CAST(r + COALESCE(o, 0) AS VARCHAR), 4, '0') AS quote_no,
       customer_name, customer_phone, qq.day AS quote_date, CAST(qq.day + INTERVAL 7 DAY AS DATE) AS expiry_date, items, subtotal,
       CAST(round(0.16 * subtotal, 6) AS DECIMAL(18,6)) AS tax,
       CAST(subtotal + round(0.16 * subtotal, 6) AS DECIMAL(18,6)) AS total, 'draft' AS status, username AS created_by
FROM qq LEFT JOIN off ON off.day = qq.day
"""

NUMBER_QUOTATIONS_SQL = f"SELECT seq, quote_no FROM ({CREATE_QUOTATIONS_SQL})"


QUOTATION_LINES_SQL = r"""
WITH q AS (SELECT id, quote_no, items_json FROM quotations
           WHERE json_valid(items_json) AND json_type(items_json) = 'ARRAY'),
i AS (
  SELECT q.id, q.quote_no, u.pos - 1 AS pos, u.item
  FROM q, LATERAL (SELECT unnest(json_extract(q.items_json, '$[*]')) AS item,
                          generate_subscripts(json_extract(q.items_json, '$[*]'), 1) AS pos) u
)
SELECT id AS quotation_id, quote_no, CAST(pos AS INTEGER) AS pos,
       CASE WHEN regexp_full_match(trim(json_extract_string(item, '$.id'), ' \t\n\r'), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(json_extract_string(item, '$.id'), ' \t\n\r') AS BIGINT) END AS product_id,
       json_extract_string(item, '$.name') AS name,
       CAST(round(CAST(json_extract_string(item, '$.price') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS price,
       TRY_CAST(json_extract(item, '$.qty') AS BIGINT) AS qty,
       CAST(round(CAST(round(CAST(json_extract_string(item, '$.price') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))
                  * TRY_CAST(json_extract(item, '$.qty') AS BIGINT), 2) AS DECIMAL(18,2)) AS line_total
FROM i
"""


def unreadable_quotations(spark: SparkSession, root: str) -> DataFrame:
    """Quotations whose stored item list does not parse."""
    return ops.unreadable_quotations(scan_table(spark, root, "quotations"))
