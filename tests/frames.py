"""Small hand-made tables with the store's schemas."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from tallyhouse.sources.schemas import SCHEMAS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def events(spark, kind: str, bodies: list, start_seq: int = 1, user_id: int = 1, username: str = "till1",
           times: list[str] | None = None):
    rows = []
    for i, body in enumerate(bodies):
        text = body if isinstance(body, str) else json.dumps(body)
        when = ts(times[i]) if times else ts("2024-01-05T10:00:00") + dt.timedelta(minutes=i)
        rows.append({"seq": start_seq + i, "ts": when, "user_id": user_id, "username": username, "kind": kind,
                     "body": text})
    return table(spark, "store_events", rows)


def money(text: str) -> Decimal:
    return Decimal(text)
