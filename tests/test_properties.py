"""Properties that tie the jobs together.

Inputs built here are made up for the tests.
"""

from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.operators import checkout, invoices, reports
from tallyhouse.plans import checkout as checkout_jobs
from tallyhouse.plans import reports as report_jobs
from tallyhouse.sources.tables import scan_events, scan_table
from tests.conftest import data_root
from tests.frames import table


def test_daily_and_payment_totals_agree(spark):
    root = data_root("sf0.001")
    days = report_jobs.daily_sales(spark, root, "2025-01-01", "2026-06-30").agg(F.sum("net_total")).first()[0]
    pays = report_jobs.payment_mix(spark, root, "2025-01-01", "2026-06-30").agg(F.sum("net_total")).first()[0]
    assert days == pays


def test_invoice_numbers_are_unique_and_gapless_per_day(spark):
    root = data_root("sf0.001")
    nums = checkout_jobs.number_invoices(spark, root)
    parts = nums.select(
        F.split("invoice_no", "-")[1].alias("day"), F.split("invoice_no", "-")[2].cast("int").alias("n")
    )
    per_day = parts.groupBy("day").agg(F.min("n").alias("lo"), F.max("n").alias("hi"), F.count("*").alias("k"))
    assert per_day.filter(F.col("hi") - F.col("lo") + 1 != F.col("k")).count() == 0
    assert nums.select("invoice_no").distinct().count() == nums.count()
    assert nums.join(scan_table(spark, root, "invoices"), "invoice_no", "left_semi").count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    root = data_root("sf0.001")
    raw = scan_events(spark, root, "store_events", "checkout")
    inv = scan_table(spark, root, "invoices")
    one = checkout.number_invoices(checkout.accepted_checkouts(raw.coalesce(1)), inv.coalesce(1))
    many = checkout.number_invoices(checkout.accepted_checkouts(raw.repartition(7)), inv.repartition(5))
    assert sorted(one.collect()) == sorted(many.collect())
    lines = scan_table(spark, root, "invoice_lines")
    products = scan_table(spark, root, "products")
    a = reports.top_products(lines.repartition(9), products).collect()
    b = reports.top_products(lines.coalesce(1), products.repartition(3)).collect()
    assert a == b


def test_percentage_discount_and_requested_details(spark):
    sale = table(spark, "invoices", [{"id": 1, "invoice_no": "INV-1"}])
    lines = table(spark, "invoice_lines", [{"id": 5, "invoice_no": "INV-1", "quantity": 2}])
    asked = spark.createDataFrame([("INV-1",), ("INV-404",)], "invoice_no string")
    assert invoices.invoice_details(sale, lines, asked).count() == 1
    assert [r.invoice_no for r in invoices.missing_invoices(asked, sale).collect()] == ["INV-404"]

    priced = checkout.price_sales(
        spark.createDataFrame(
            [(1, Decimal("421.00"), Decimal("10.00"), "07")],
            "seq bigint, subtotal decimal(18,2), discount_pct decimal(5,2), customer_phone string",
        )
    ).collect()[0]
    assert (priced.discount, priced.net_amount) == (Decimal("42.100000"), Decimal("446.260000"))
