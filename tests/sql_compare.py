"""Compare a Spark job with its SQL statement run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

STORE_TABLES = (
    "products", "staff", "suppliers", "members", "shifts", "invoices", "invoice_lines",
    "quotations", "deliveries", "expenses", "stock_events", "store_events",
)


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in STORE_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.000001"), rounding=decimal.ROUND_HALF_UP))
    if isinstance(v, float):
        return str(decimal.Decimal(repr(v)).quantize(decimal.Decimal("0.000001"), rounding=decimal.ROUND_HALF_UP))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalized_rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df):
    return normalized_rows([tuple(r) for r in df.collect()])


def sql_rows(con, sql: str):
    return normalized_rows(con.execute(sql).fetchall())


def sql_columns(con, sql: str):
    return [d[0] for d in con.execute(sql).description]
