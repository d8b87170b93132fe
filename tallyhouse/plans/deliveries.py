"""Delivery jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import deliveries as ops
from tallyhouse.sources.tables import scan_events, scan_table


def delivery_board(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery with its invoice's customer name, latest delivery date first."""
    return ops.delivery_board(scan_table(spark, root, "deliveries"), scan_table(spark, root, "invoices"))


DELIVERY_BOARD_SQL = """
WITH n AS (SELECT invoice_no, arg_min_null(customer_name, id) AS customer_name FROM invoices GROUP BY invoice_no)
SELECT d.id, d.invoice_no, d.delivery_address, d.delivery_date, d.status, d.driver_name, d.tracking_info,
       n.customer_name
FROM deliveries d LEFT JOIN n ON n.invoice_no = d.invoice_no
"""


def assign_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The next deliveries table after assignment requests, upserted by invoice number."""
    reqs = ops.assignment_requests(scan_events(spark, root, "store_events", "delivery_assign"))
    return ops.assign_deliveries(scan_table(spark, root, "deliveries"), reqs)


def update_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The next deliveries table after edit requests, by delivery id."""
    reqs = ops.update_requests(scan_events(spark, root, "store_events", "delivery_update"))
    return ops.update_deliveries(scan_table(spark, root, "deliveries"), reqs)


UPDATE_DELIVERIES_SQL = """
WITH ev AS (SELECT DISTINCT ON (seq) seq, CASE WHEN json_valid(body) THEN body END AS body
            FROM store_events WHERE kind = 'delivery_update'),
u AS (
  SELECT seq, CAST(trim(json_extract_string(body, '$.id')) AS BIGINT) AS id,
         COALESCE(json_extract_string(body, '$.address'), '') AS address,
         json_extract_string(body, '$.delivery_date') AS dtext,
         COALESCE(json_extract_string(body, '$.status'), 'pending') AS status,
         COALESCE(json_extract_string(body, '$.driver'), '') AS driver,
         COALESCE(json_extract_string(body, '$.tracking'), '') AS tracking
  FROM ev WHERE json_type(body) = 'OBJECT' AND regexp_full_match(trim(json_extract_string(body, '$.id')), '[+-]?[0-9]+')
),
l AS (SELECT * FROM u QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT d.id, d.invoice_no,
       CASE WHEN l.seq IS NULL THEN d.delivery_address ELSE l.address END AS delivery_address,
       CASE WHEN l.seq IS NULL THEN d.delivery_date
            WHEN regexp_full_match(l.dtext, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(l.dtext AS DATE) END AS delivery_date,
       CASE WHEN l.seq IS NULL THEN d.status ELSE l.status END AS status,
       CASE WHEN l.seq IS NULL THEN d.driver_name ELSE l.driver END AS driver_name,
       CASE WHEN l.seq IS NULL THEN d.tracking_info ELSE l.tracking END AS tracking_info
FROM deliveries d LEFT JOIN l ON l.id = d.id
"""


ASSIGN_DELIVERIES_SQL = r"""
WITH ev AS (SELECT DISTINCT ON (seq) seq, ts, CASE WHEN json_valid(body) THEN body END AS body
            FROM store_events WHERE kind = 'delivery_assign'),
r AS (
  SELECT seq, ts, json_extract_string(body, '$.invoice_no') AS invoice_no,
         json_extract_string(body, '$.address') AS address,
         COALESCE(json_extract_string(body, '$.driver'), '') AS driver,
         COALESCE(json_extract_string(body, '$.tracking'), '') AS tracking,
         json_extract_string(body, '$.delivery_date') AS dtext
  FROM ev WHERE json_type(body) = 'OBJECT'
),
w AS (
  SELECT *, CASE WHEN dtext IS NULL THEN CAST(timezone('UTC', ts) AS DATE)
                 WHEN regexp_full_match(dtext, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dtext AS DATE) END AS ddate
  FROM r WHERE invoice_no IS NOT NULL AND address IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY invoice_no ORDER BY seq DESC) = 1
)
SELECT d.id, d.invoice_no,
       CASE WHEN w.seq IS NULL THEN d.delivery_address ELSE w.address END AS delivery_address,
       CASE WHEN w.seq IS NULL THEN d.delivery_date ELSE w.ddate END AS delivery_date,
       CASE WHEN w.seq IS NULL THEN d.status ELSE 'pending' END AS status,
       CASE WHEN w.seq IS NULL THEN d.driver_name ELSE w.driver END AS driver_name,
       CASE WHEN w.seq IS NULL THEN d.tracking_info ELSE w.tracking END AS tracking_info
FROM deliveries d LEFT JOIN w ON w.invoice_no = d.invoice_no
UNION ALL
SELECT (SELECT COALESCE(MAX(id), 0) FROM deliveries) + ROW_NUMBER() OVER (ORDER BY seq), invoice_no, address, ddate,
       'pending', driver, tracking
FROM w WHERE invoice_no NOT IN (SELECT invoice_no FROM deliveries WHERE invoice_no IS NOT NULL)
"""
