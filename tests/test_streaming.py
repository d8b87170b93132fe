"""Streams over several files and a restart give the batch result."""

import os
import tempfile
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.plans.streams import STREAM_DAILY_SALES_SQL, STREAM_STOCK_ALERTS_SQL
from tallyhouse.sources.tables import scan_table
from tallyhouse.streaming import daily_sales, stock_alerts
from tests.conftest import data_root
from tests.sql_compare import duck, spark_rows, sql_rows


def _split(spark, df, order, parts, folder):
    """Write ``df`` as ``parts`` files in ``order``, one folder per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part{p}")
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, incoming, upto):
    """Move the first ``upto`` parts' files into the watched folder."""
    for path in paths[:upto]:
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                target = os.path.join(incoming, f"{os.path.basename(path)}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


def test_daily_sales_stream_survives_restart(spark):
    root = data_root("sf0.001")
    work = tempfile.mkdtemp(prefix="tallyhouse-stream-")
    paths = _split(spark, scan_table(spark, root, "invoices"), "id", 3, os.path.join(work, "parts"))
    incoming = os.path.join(work, "in")
    os.makedirs(incoming)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    _stage(paths, incoming, 2)
    daily_sales.run_daily_sales(spark, daily_sales.invoice_stream(spark, incoming, files_per_batch=1), out, ckpt)
    _stage(paths, incoming, 3)
    daily_sales.run_daily_sales(spark, daily_sales.invoice_stream(spark, incoming, files_per_batch=1), out, ckpt)
    got = spark_rows(daily_sales.latest_totals(spark, out))
    assert got == sql_rows(duck(root), STREAM_DAILY_SALES_SQL)


def test_stock_alert_stream_equals_batch(spark):
    root = data_root("sf0.001")
    work = tempfile.mkdtemp(prefix="tallyhouse-stream-")
    events = spark.read.parquet(os.path.join(root, "stock_events.parquet"))
    paths = _split(spark, events, "seq", 4, os.path.join(work, "parts"))
    incoming = os.path.join(work, "in")
    os.makedirs(incoming)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    products = scan_table(spark, root, "products")
    _stage(paths, incoming, 1)
    stock_alerts.run_stock_alerts(spark, stock_alerts.stock_event_stream(spark, incoming, files_per_batch=1), products, out, ckpt)
    _stage(paths, incoming, 4)
    stock_alerts.run_stock_alerts(spark, stock_alerts.stock_event_stream(spark, incoming, files_per_batch=1), products, out, ckpt)
    got = spark_rows(stock_alerts.latest_balances(spark, out))
    assert got == sql_rows(duck(root), STREAM_STOCK_ALERTS_SQL)


def test_daily_sales_stream_counts_numbers_once_across_restarts(spark):
    from decimal import Decimal

    from tests.frames import table, ts

    work = tempfile.mkdtemp(prefix="tallyhouse-late-")
    incoming = os.path.join(work, "in")
    # made-up invoices: a late row, and numbers that come again at once and months later
    first = table(spark, "invoices", [
        {"id": 1, "invoice_no": "INV-A", "net_amount": Decimal("10"), "sale_date": ts("2024-01-10T10:00:00")},
    ])
    second = table(spark, "invoices", [
        {"id": 2, "invoice_no": "INV-B", "net_amount": Decimal("5"), "sale_date": ts("2024-01-09T23:00:00")},
        {"id": 3, "invoice_no": "INV-A", "net_amount": Decimal("10"), "sale_date": ts("2024-01-10T10:00:00")},
        {"id": 4, "invoice_no": None, "net_amount": Decimal("1"), "sale_date": ts("2024-01-10T11:00:00")},
    ])
    first.coalesce(1).write.parquet(os.path.join(work, "p1"))
    second.coalesce(1).write.parquet(os.path.join(work, "p2"))
    os.makedirs(incoming)
    third = table(spark, "invoices", [
        {"id": 5, "invoice_no": "INV-A", "net_amount": Decimal("10"), "sale_date": ts("2024-07-10T10:00:00")},
        {"id": 6, "invoice_no": "INV-B", "net_amount": Decimal("5"), "sale_date": None},
    ])
    third.coalesce(1).write.parquet(os.path.join(work, "p3"))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for part in ("p1", "p2", "p3"):
        for name in os.listdir(os.path.join(work, part)):
            if name.endswith(".parquet"):
                os.link(os.path.join(work, part, name), os.path.join(incoming, f"{part}-{name}"))
        daily_sales.run_daily_sales(spark, daily_sales.invoice_stream(spark, incoming, files_per_batch=1), out, ckpt)
    got = {r.day.isoformat(): (r.transactions, r.net_total) for r in daily_sales.latest_totals(spark, out).collect()}
    assert got == {"2024-01-09": (1, Decimal("5.000000")), "2024-01-10": (2, Decimal("11.000000"))}


def test_stock_alert_stream_skips_a_copy_in_a_later_file(spark):
    from tests.frames import table, ts

    work = tempfile.mkdtemp(prefix="tallyhouse-copy-")
    incoming = os.path.join(work, "in")
    t0 = ts("2024-01-01T00:00:00")
    # made-up stock events; the sale with seq 2 arrives again in the second file
    first = table(spark, "stock_events", [
        {"seq": 1, "ts": t0, "product_id": 7, "kind": "count", "quantity": 10},
        {"seq": 2, "ts": t0, "product_id": 7, "kind": "sale", "quantity": 3},
    ])
    second = table(spark, "stock_events", [
        {"seq": 2, "ts": t0, "product_id": 7, "kind": "sale", "quantity": 3},
        {"seq": 3, "ts": t0, "product_id": 7, "kind": "return", "quantity": 1},
        {"seq": 4, "ts": t0, "product_id": 7, "kind": "count", "quantity": -2},
    ])
    products = table(spark, "products", [{"id": 7, "name": "Tea", "selling_price": None, "min_stock": 8}])
    first.coalesce(1).write.parquet(os.path.join(work, "p1"))
    second.coalesce(1).write.parquet(os.path.join(work, "p2"))
    os.makedirs(incoming)
    third = table(spark, "invoices", [
        {"id": 5, "invoice_no": "INV-A", "net_amount": Decimal("10"), "sale_date": ts("2024-07-10T10:00:00")},
        {"id": 6, "invoice_no": "INV-B", "net_amount": Decimal("5"), "sale_date": None},
    ])
    third.coalesce(1).write.parquet(os.path.join(work, "p3"))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for part in ("p1", "p2", "p3"):
        for name in os.listdir(os.path.join(work, part)):
            if name.endswith(".parquet"):
                os.link(os.path.join(work, part, name), os.path.join(incoming, f"{part}-{name}"))
        stream = stock_alerts.stock_event_stream(spark, incoming, files_per_batch=1)
        stock_alerts.run_stock_alerts(spark, stream, products, out, ckpt)
    row = stock_alerts.latest_balances(spark, out).collect()[0]
    assert (row.product_id, row.balance, row.min_stock, row.low, row.last_seq) == (7, 8, 8, True, 3)


def test_stock_alert_stream_takes_events_in_any_order(spark):
    from tests.frames import table, ts

    work = tempfile.mkdtemp(prefix="tallyhouse-order-")
    incoming = os.path.join(work, "in")
    os.makedirs(incoming)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    # made-up stock events: a sale, then a whole earlier count, arrive after later events
    files = [
        [(1, "count", 10), (3, "return", 1), (300_000, "sale", 2)],
        [(2, "sale", 2), (3, "return", 1)],
        [(299_999, "count", 50)],
    ]
    products = table(spark, "products", [{"id": 7, "name": "Tea", "min_stock": 8}])
    got = []
    for k, rows in enumerate(files):
        made = [{"seq": s, "ts": ts("2024-01-01T00:00:00"), "product_id": 7, "kind": kind, "quantity": q} for s, kind, q in rows]
        path = os.path.join(work, f"p{k}")
        table(spark, "stock_events", made).coalesce(1).write.parquet(path)
        _stage([path], incoming, 1)
        stock_alerts.run_stock_alerts(spark, stock_alerts.stock_event_stream(spark, incoming), products, out, ckpt)
        row = stock_alerts.latest_balances(spark, out).collect()[0]
        got.append((row.balance, row.low, row.last_seq))
    assert got == [(9, False, 300_000), (7, True, 300_000), (48, False, 300_000)]
