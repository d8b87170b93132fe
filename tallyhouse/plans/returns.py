"""Return jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import returns as ops
from tallyhouse.sources.tables import scan_events, scan_table


def process_returns(spark: SparkSession, root: str) -> DataFrame:
    """Refund records for return requests, or the reason each is refused."""
    reqs = ops.return_requests(scan_events(spark, root, "store_events", "return"))
    return ops.process_returns(reqs, scan_table(spark, root, "invoices"))


PROCESS_RETURNS_SQL = """
WITH ev AS (SELECT DISTINCT ON (seq) seq, ts, username, CASE WHEN json_valid(body) THEN body END AS body
            FROM store_events WHERE kind = 'return'),
r AS (
  SELECT seq, ts, username, json_type(body) = 'OBJECT' AS obj,
         json_extract_string(body, '$.invoice') AS invoice, json_extract_string(body, '$.reason') AS reason
  FROM ev
),
n AS (SELECT invoice_no, arg_min_null(net_amount, id) AS net FROM invoices GROUP BY invoice_no),
v AS (
  SELECT r.*, n.net, n.invoice_no IS NOT NULL AS known,
         CASE WHEN NOT COALESCE(obj, false) OR invoice IS NULL THEN 'bad_json'
              WHEN n.invoice_no IS NULL THEN 'unknown_invoice' END AS reject_reason
  FROM r LEFT JOIN n ON n.invoice_no = r.invoice
),
ok AS (
  SELECT *, 'RET-' || strftime(timezone('UTC', ts), '%Y%m%d%H%M%S') AS base FROM v WHERE reject_reason IS NULL
),
okn AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY base ORDER BY seq) AS nth,
         MIN(seq) OVER (PARTITION BY invoice) AS first_seq
  FROM ok
)
SELECT seq, invoice AS original_invoice,
       CASE WHEN nth = 1 THEN base ELSE base || '-' || CAST(nth AS VARCHAR) END AS return_no,
       CAST(round(0.95 * net, 6) AS DECIMAL(18,6)) AS refund_amount, reason, username AS cashier,
       ts AS return_date, seq > first_seq AS is_repeat, CAST(NULL AS VARCHAR) AS reject_reason
FROM okn
UNION ALL
SELECT seq, invoice, NULL, NULL, reason, NULL, NULL, NULL, reject_reason FROM v WHERE reject_reason IS NOT NULL
"""
