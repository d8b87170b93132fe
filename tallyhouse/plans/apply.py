"""Jobs that write the next versions of the tables a kind of request changes.

Each job reads the tables and the requests under ``root``, computes the
change with the operators, writes every changed table under a new folder
below the shared folder (``out``), and returns the rows written per table,
counted from the written files.  Tables that only grow get their new rows;
the others are written in full.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import changes, checkout, customers, deliveries, expenses, intake, inventory, quotations, returns
from tallyhouse.operators import shifts as shift_ops
from tallyhouse.operators.checkout import cart_events
from tallyhouse.session import run_folder
from tallyhouse.sources.tables import scan_events, scan_table


def write_tables(spark: SparkSession, out: str, tables: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Write ``{name: (change, frame)}`` under ``out``; rows per table read back."""
    counts = []
    for name, (change, df) in tables.items():
        path = os.path.join(out, name)
        df.write.mode("errorifexists").parquet(path)
        counts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit(change).alias("change"), "rows"
            )
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def apply_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Quotation conversions: new sales and lines, stock, quotation status."""
    reqs = quotations.conversion_requests(scan_events(spark, root, "store_events", "convert"))
    made = quotations.conversion_sales(
        reqs,
        scan_table(spark, root, "quotations"),
        scan_table(spark, root, "products"),
        scan_table(spark, root, "invoices"),
        scan_table(spark, root, "invoice_lines"),
    )
    return write_tables(spark, run_folder(spark, "conversions"), {
        "invoices": ("appended", made.invoices),
        "invoice_lines": ("appended", made.invoice_lines),
        "products": ("rewritten", made.products),
        "quotations": ("rewritten", made.quotations),
    })


def apply_returns(spark: SparkSession, root: str) -> DataFrame:
    """Return requests: refund records, restocked products, refused requests."""
    reqs = returns.return_requests(scan_events(spark, root, "store_events", "return"))
    invoices = scan_table(spark, root, "invoices")
    processed = returns.process_returns(reqs, invoices)
    restocked = inventory.restock_returns(
        reqs.filter(F.col("_obj")).select("seq", "ts", "invoice"),
        invoices,
        scan_table(spark, root, "invoice_lines"),
        scan_table(spark, root, "products"),
    )
    products = scan_table(spark, root, "products")
    next_products = products.drop("quantity").join(restocked.select("id", "quantity"), "id").select(*products.columns)
    return write_tables(spark, run_folder(spark, "returns"), {
        "returns": ("appended", returns.returns_table(processed)),
        "products": ("rewritten", next_products),
        "refused_returns": ("appended", processed.filter(F.col("reject_reason").isNotNull())),
    })


def apply_product_intake(spark: SparkSession, root: str) -> DataFrame:
    """New-product submissions: added catalogue rows and refused submissions."""
    products = scan_table(spark, root, "products")
    validated = intake.validate_products(scan_events(spark, root, "store_events", "product_add"))
    decided = intake.add_products(products, validated)
    added = decided.filter(F.col("reject_reason").isNull()).select(
        *[c for c in products.columns if c != "created_at"], F.col("ts").alias("created_at")
    )
    refused = validated.filter(F.col("reject_reason").isNotNull()).select("seq", "name", "reject_reason").unionByName(
        decided.filter(F.col("reject_reason").isNotNull()).select("seq", "name", "reject_reason")
    )
    return write_tables(spark, run_folder(spark, "product-intake"), {
        "products": ("appended", added),
        "refused_products": ("appended", refused),
    })


def apply_stock_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stock counts: the next catalogue and the refused counts."""
    products = scan_table(spark, root, "products")
    counts = inventory.stock_count_requests(scan_events(spark, root, "store_events", "stock_count"))
    applied = inventory.apply_stock_counts(counts, products)
    next_products = products.drop("quantity").join(applied.select("id", "quantity"), "id").select(*products.columns)
    return write_tables(spark, run_folder(spark, "stock-counts"), {
        "products": ("rewritten", next_products),
        "refused_counts": ("appended", counts.filter(F.col("reject_reason").isNotNull()).select("seq", "reject_reason")),
    })


def apply_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Delete requests: the next versions of the four deletable tables."""
    reqs = changes.delete_requests(scan_events(spark, root, "store_events", "delete"))
    tables = {
        name: ("rewritten", changes.without_deleted(scan_table(spark, root, name), name, reqs))
        for name in changes.DELETABLE
    }
    return write_tables(spark, run_folder(spark, "deletes"), tables)


def apply_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Member registrations: the next members table."""
    regs = customers.registration_requests(scan_events(spark, root, "store_events", "register"))
    return write_tables(spark, run_folder(spark, "registrations"), {
        "members": ("rewritten", customers.register_members(scan_table(spark, root, "members"), regs)),
    })


def apply_delivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """Delivery assignments, then edits: the next deliveries table."""
    current = scan_table(spark, root, "deliveries")
    assigned = deliveries.assign_deliveries(
        current, deliveries.assignment_requests(scan_events(spark, root, "store_events", "delivery_assign"))
    )
    edited = deliveries.update_deliveries(
        assigned, deliveries.update_requests(scan_events(spark, root, "store_events", "delivery_update"))
    )
    return write_tables(spark, run_folder(spark, "deliveries"), {"deliveries": ("rewritten", edited)})


def apply_supplier_edits(spark: SparkSession, root: str) -> DataFrame:
    """Supplier edits: the next suppliers table."""
    edits = intake.supplier_edits(scan_events(spark, root, "store_events", "supplier_edit"))
    updated = intake.update_suppliers(scan_table(spark, root, "suppliers"), edits).drop("change")
    return write_tables(spark, run_folder(spark, "suppliers"), {"suppliers": ("rewritten", updated)})


def apply_expenses(spark: SparkSession, root: str) -> DataFrame:
    """Expense requests: new ledger rows and refused requests."""
    reqs = expenses.expense_requests(scan_events(spark, root, "store_events", "expense"))
    return write_tables(spark, run_folder(spark, "expenses"), {
        "expenses": ("appended", expenses.record_expenses(scan_table(spark, root, "expenses"), reqs)),
        "refused_expenses": ("appended", reqs.filter(F.col("reject_reason").isNotNull()).select("seq", "reject_reason")),
    })


def apply_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quote requests: new draft quotations with their items as JSON text."""
    stored = scan_table(spark, root, "quotations")
    requests = scan_events(spark, root, "store_events", ["cart", "quote"])
    created = quotations.create_quotations(
        cart_events(requests.filter(F.col("kind") == "cart")),
        quotations.quote_requests(requests.filter(F.col("kind") == "quote")),
        scan_table(spark, root, "products"),
        stored,
    )
    return write_tables(spark, run_folder(spark, "quotes"), {
        "quotations": ("appended", quotations.stored_quotations(created, stored)),
    })


def apply_shift_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sales posted to their shifts: the next shifts table."""
    stored = scan_table(spark, root, "shifts")
    totals = shift_ops.shift_totals(stored, scan_table(spark, root, "invoices")).select("id", "total_sales")
    next_shifts = stored.drop("total_sales").join(totals, "id").select(
        *[F.col(c).cast("decimal(18,6)").alias(c) if c == "total_sales" else F.col(c) for c in stored.columns]
    )
    return write_tables(spark, run_folder(spark, "shift-totals"), {"shifts": ("rewritten", next_shifts)})


def apply_loyalty(spark: SparkSession, root: str) -> DataFrame:
    """Points and spend from accepted checkouts: the next members table."""
    sales = checkout.with_prices(checkout.accepted_checkouts(scan_events(spark, root, "store_events", "checkout")))
    members = checkout.accrue_loyalty(scan_table(spark, root, "members"), sales).select(
        "customer_phone", "customer_name", "points", "tier",
        F.col("total_spent").cast("decimal(18,6)").alias("total_spent"), "joined_date",
    )
    return write_tables(spark, run_folder(spark, "loyalty"), {"members": ("rewritten", members)})
