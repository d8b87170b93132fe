"""Invoice search, details and receipts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_text
from tallyhouse.functions.numbers import plain_decimal_text, two_places_text
from tallyhouse.functions.text import like_contains_pattern, or_none

# Receipt defaults: currency code, header and footer lines, the 32-dash
# separator and the rate the till prints tax at.
CURRENCY = "Ksh"
RECEIPT_HEADER = "Your Trusted Store"
RECEIPT_FOOTER = "Thank you for shopping with us!\nVisit again!"
RULE = "-" * 32
TILL_TAX_RATE = "0.16"


def search_invoices(invoices: DataFrame, term: str) -> DataFrame:
    """Invoices whose number or customer name is LIKE ``%term%``, ignoring case.

    ``%`` and ``_`` in the term are wildcards; an empty term matches every
    invoice.  Newest first.
    """
    found = invoices
    if term != "":
        pattern = like_contains_pattern(term)
        found = invoices.filter(F.col("invoice_no").ilike(pattern) | F.col("customer_name").ilike(pattern))
    return found.select("id", "invoice_no", "customer_name", "net_amount", "payment_method", "sale_date").orderBy(
        F.col("sale_date").desc_nulls_last(), F.col("id").desc()
    )


def invoice_details(invoices: DataFrame, lines: DataFrame, requested: DataFrame | None = None) -> DataFrame:
    """Every invoice with each of its lines; invoices without lines keep one row.

    ``requested`` (a column ``invoice_no``) limits the result to those
    invoice numbers, as a batch of look-ups; ``missing_invoices`` lists the
    requested numbers that match nothing.
    """
    if requested is not None:
        invoices = invoices.join(requested.select("invoice_no").distinct(), "invoice_no", "left_semi")
    header = invoices.select(
        F.col("id").alias("invoice_id"), "invoice_no", "customer_name", "customer_phone", "sale_date",
        "total_amount", "discount", "tax", "net_amount", "payment_method", "cashier",
    )
    items = lines.select(
        "invoice_no", F.col("id").alias("line_id"), "product_name", "quantity", "unit_price", "total"
    )
    return header.join(items, "invoice_no", "left").select(
        "invoice_id", "invoice_no", "customer_name", "customer_phone", "sale_date", "total_amount",
        "discount", "tax", "net_amount", "payment_method", "cashier", "line_id", "product_name",
        "quantity", "unit_price", "total",
    )


def missing_invoices(requested: DataFrame, invoices: DataFrame) -> DataFrame:
    """Requested invoice numbers that match no invoice."""
    return requested.select("invoice_no").distinct().join(invoices.select("invoice_no"), "invoice_no", "left_anti")


def _receipt_lines(lines: DataFrame, render: Column) -> DataFrame:
    """Rendered item lines per invoice number, in line-id order.

    Lines are rendered and collected per invoice number before the join, so
    each invoice meets one row of at most a cart's worth of text; lines of
    unknown invoices fall away in that join.  An invoice has only a few
    lines, so a map-side partial collect saves nothing: the lines are
    shuffled by invoice number directly and collected once.
    """
    return lines.repartition("invoice_no").groupBy("invoice_no").agg(
        F.sort_array(F.collect_list(F.struct(F.col("id"), render.alias("text")))).alias("items")
    ).select("invoice_no", F.transform("items", lambda x: x["text"]).alias("item_text"))


def _assemble(invoices: DataFrame, per_invoice: DataFrame, head: list[Column], tail: list[Column]) -> DataFrame:
    joined = invoices.join(per_invoice, "invoice_no", "left")
    body = F.coalesce(F.col("item_text"), F.array().cast("array<string>"))
    parts = F.concat(F.array(*head), body, F.array(*tail))
    return joined.select("id", F.array_join(parts, "\n").alias("receipt"))


def reprint_receipts(
    invoices: DataFrame,
    lines: DataFrame,
    currency: str = CURRENCY,
    header: str = RECEIPT_HEADER,
    footer: str = RECEIPT_FOOTER,
) -> DataFrame:
    """One plain-text receipt per invoice, as reprinted from the stored sale."""
    cur = F.lit(f"{currency} ")

    def amount(c: str) -> Column:
        return F.coalesce(plain_decimal_text(F.col(c)), F.lit("None"))

    item = F.concat(
        or_none(F.col("product_name")), F.lit(" x"), or_none(F.col("quantity")),
        F.lit(" @ "), cur, amount("unit_price"), F.lit(" = "), cur, amount("total"),
    )
    per_invoice = _receipt_lines(lines, item)
    head = [
        F.lit(header),
        F.concat(F.lit("Invoice: "), or_none(F.col("invoice_no"))),
        F.concat(F.lit("Customer: "), or_none(F.col("customer_name")), F.lit(" ("), or_none(F.col("customer_phone")), F.lit(")")),
        F.concat(F.lit("Date: "), F.coalesce(utc_text("sale_date"), F.lit("None"))),
        F.concat(F.lit("Cashier: "), or_none(F.col("cashier"))),
        F.lit(RULE),
    ]
    tail = [
        F.lit(RULE),
        F.concat(F.lit("Subtotal: "), cur, amount("total_amount")),
        F.concat(F.lit("Discount: "), cur, amount("discount")),
        F.concat(F.lit("Tax: "), cur, amount("tax")),
        F.concat(F.lit("Total: "), cur, amount("net_amount")),
        F.concat(F.lit("Payment: "), or_none(F.col("payment_method"))),
        F.lit(footer),
    ]
    return _assemble(invoices, per_invoice, head, tail)


def till_receipts(
    invoices: DataFrame,
    lines: DataFrame,
    currency: str = CURRENCY,
    header: str = RECEIPT_HEADER,
    footer: str = RECEIPT_FOOTER,
) -> DataFrame:
    """The receipt printed at checkout.

    Amounts have exactly two decimals; a blank name prints ``Walk-in`` and a
    blank phone ``—``; tax is printed on the discounted subtotal, so it can
    differ from the stored tax.
    """
    cur = F.lit(f"{currency} ")

    def money(c: Column) -> Column:
        return F.coalesce(two_places_text(c), F.lit("None"))

    item = F.concat(
        or_none(F.col("product_name")), F.lit(" x"), or_none(F.col("quantity")),
        F.lit(" @ "), cur, money(F.col("unit_price")), F.lit(" = "), cur,
        money(F.col("unit_price") * F.col("quantity")),
    )
    per_invoice = _receipt_lines(lines, item)
    name = F.when(F.coalesce(F.col("customer_name"), F.lit("")) == "", F.lit("Walk-in")).otherwise(F.col("customer_name"))
    phone = F.when(F.coalesce(F.col("customer_phone"), F.lit("")) == "", F.lit("—")).otherwise(F.col("customer_phone"))
    tax = F.lit(TILL_TAX_RATE).cast("decimal(3,2)") * (F.col("total_amount") - F.col("discount"))
    head = [
        F.lit(header),
        F.concat(F.lit("Invoice: "), or_none(F.col("invoice_no"))),
        F.concat(F.lit("Cashier: "), or_none(F.col("cashier"))),
        F.concat(F.lit("Customer: "), name, F.lit(" ("), phone, F.lit(")")),
        F.concat(F.lit("Payment: "), or_none(F.col("payment_method"))),
    ]
    tail = [
        F.concat(F.lit("Subtotal: "), cur, money(F.col("total_amount"))),
        F.concat(F.lit("Discount: -"), cur, money(F.col("discount"))),
        F.concat(F.lit("Tax (16%): "), cur, money(tax)),
        F.concat(F.lit("TOTAL: "), cur, money(F.col("net_amount"))),
        F.lit(footer),
    ]
    return _assemble(invoices, per_invoice, head, tail)
