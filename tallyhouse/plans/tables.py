"""Table jobs: load with key checks, snapshot."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_folder
from tallyhouse.sources import maintenance as ops
from tallyhouse.sources import sales_by_month
from tallyhouse.sources.tables import scan_table

SNAPSHOT_AT = _dt.datetime(2026, 6, 30, 23, 59, 59)


def load_store_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read every table with its schema, quarantine rows that break keys, write clean copies."""
    return ops.load_store_tables(spark, root, run_folder(spark, "store-tables"))


def snapshot_tables(spark: SparkSession, root: str, at: _dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """Copy every table to a timestamped backup folder and count the copies."""
    return ops.snapshot_tables(spark, root, run_folder(spark, "snapshots"), at)


def partition_sales(spark: SparkSession, root: str) -> DataFrame:
    """Store invoices and their lines by month of sale, and count the rows and amounts of each month."""
    invoices, lines = (scan_table(spark, root, name) for name in sales_by_month.SALES_TABLES)
    return sales_by_month.partition_sales(invoices, lines, run_folder(spark, "sales-by-month"))


PARTITION_SALES_SQL = """
WITH i AS (SELECT *, CAST(date_trunc('month', timezone('UTC', sale_date)) AS DATE) AS month FROM invoices),
f AS (SELECT invoice_no, arg_min_null(month, id) AS month FROM i WHERE invoice_no IS NOT NULL GROUP BY 1)
SELECT 'invoices' AS table_name, month, COUNT(*) AS rows, CAST(COALESCE(SUM(net_amount), 0) AS DECIMAL(38,6)) AS amount
FROM i GROUP BY month
UNION ALL
SELECT 'invoice_lines', f.month, COUNT(*), CAST(COALESCE(SUM(l.total), 0) AS DECIMAL(38,6))
FROM invoice_lines l LEFT JOIN f USING (invoice_no) GROUP BY f.month
"""


def _status_sql() -> str:
    from tallyhouse.sources.schemas import EVENT_TABLES, STORE_TABLES, UNIQUE_COLUMNS, key_column

    parts = []
    for t in STORE_TABLES:
        k = key_column(t)
        keys = (k, *UNIQUE_COLUMNS.get(t, ()))
        lows = []
        for i, c in enumerate(keys):
            lows.append(f"""
  LEFT JOIN (
    SELECT v.{c} AS _v{i}, MIN(v.{k}) AS _low{i},
           COUNT(DISTINCT v) FILTER (WHERE v.{k} = m.mk) AS _var{i}
    FROM {t} v JOIN (SELECT {c}, MIN({k}) AS mk FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}) m USING ({c})
    GROUP BY v.{c}
  ) s{i} ON s{i}._v{i} = r.{c}""")
        lose = " OR ".join(
            f"(r.{c} IS NOT NULL AND NOT (r.{k} = s{i}._low{i} AND s{i}._var{i} = 1 AND r._copy = 1))"
            for i, c in enumerate(keys)
        )
        only_copy = " AND ".join(f"(r.{k} = s{i}._low{i} AND s{i}._var{i} = 1)" for i, c in enumerate(keys))
        repeat = f"({only_copy})" if t in EVENT_TABLES else "false"
        parts.append(f"""
SELECT '{t}' AS table_name,
       CASE WHEN r.{k} IS NULL THEN 'null_key'
            WHEN ({lose}) AND {repeat} THEN 'repeat'
            WHEN ({lose}) THEN 'duplicate_key' ELSE 'clean' END AS status
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY COLUMNS(*)) AS _copy FROM {t}) r {''.join(lows)}""")
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT table_name, status, COUNT(*) AS rows FROM ({body}) GROUP BY table_name, status"


LOAD_STORE_TABLES_SQL = _status_sql()


def _snapshot_sql() -> str:
    from tallyhouse.sources.maintenance import backup_name
    from tallyhouse.sources.schemas import STORE_TABLES

    name = backup_name(SNAPSHOT_AT)
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{name}' AS backup, COUNT(*) AS rows FROM {t}" for t in STORE_TABLES
    )


SNAPSHOT_TABLES_SQL = _snapshot_sql()
