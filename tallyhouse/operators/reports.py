"""Sales reports, rankings and the dashboard.

"Revenue" has two meanings in the store.  Invoice reports sum
``invoices.net_amount`` (after discount, with tax).  Product and category
reports sum ``invoice_lines.total`` (before both).  Neither subtracts refunds.

Rankings aggregate lines per product before joining the catalogue, so a
best-selling product that appears on a large share of all lines is reduced
map-side and never becomes one hot join key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import as_date, on_utc_days, utc_date
from tallyhouse.functions.joins import attach_scalars

# Daily sales target shown on the dashboard.
DAILY_TARGET = 100000


def _lines_per_product(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("qty"), F.sum("total").alias("revenue"))
    )


def _invoice_numbers_on(invoices: DataFrame, first_day, last_day) -> DataFrame:
    return invoices.filter(on_utc_days("sale_date", first_day, last_day)).select("invoice_no")


def _ranked_products(per_product: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """Top ``k`` products by units, ties to the lower id, with catalogue names."""
    catalogue = products.select(F.col("id").alias("product_id"), "name")
    joined = per_product.join(catalogue, "product_id", "inner")
    top = joined.orderBy(F.col("qty").desc_nulls_last(), F.col("product_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("qty").desc_nulls_last(), F.col("product_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        F.col("product_id").alias("id"),
        "name",
        F.col("qty").cast("bigint").alias("qty"),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
    )


def daily_sales(invoices: DataFrame, from_date, to_date) -> DataFrame:
    """Transactions and net sales per UTC day over an inclusive range."""
    return (
        invoices.filter(on_utc_days("sale_date", from_date, to_date))
        .groupBy(utc_date("sale_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("net_amount").cast("decimal(38,6)").alias("net_total"),
        )
        .orderBy("day")
    )


def payment_mix(invoices: DataFrame, from_date, to_date) -> DataFrame:
    """Transactions and net sales per payment method, as stored, over a range."""
    return (
        invoices.filter(on_utc_days("sale_date", from_date, to_date))
        .groupBy("payment_method")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum("net_amount").cast("decimal(38,6)").alias("net_total"),
        )
    )


def sales_on_day(invoices: DataFrame, as_of) -> DataFrame:
    """One row: net sales and transactions on the UTC day ``as_of``."""
    return invoices.filter(on_utc_days("sale_date", as_of, as_of)).agg(
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast("decimal(38,6)").alias("net_sales"),
        F.count(F.lit(1)).alias("transactions"),
    )


def lifetime_revenue(invoices: DataFrame) -> DataFrame:
    """One row: the sum of every invoice's net amount."""
    return invoices.agg(F.coalesce(F.sum("net_amount"), F.lit(0)).cast("decimal(38,6)").alias("revenue"))


def sales_trend(invoices: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Net sales per UTC day from midnight of ``as_of - days`` onward, unbounded above."""
    start = as_date(as_of) - _dt.timedelta(days=days)
    return (
        invoices.filter(on_utc_days("sale_date", start, None))
        .groupBy(utc_date("sale_date").alias("day"))
        .agg(F.sum("net_amount").cast("decimal(38,6)").alias("net_total"))
        .orderBy("day")
    )


def top_products(lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Best sellers of all time by units, with revenue before discount and tax."""
    return _ranked_products(_lines_per_product(lines), products, k)


def top_products_in_range(
    lines: DataFrame, invoices: DataFrame, products: DataFrame, from_date, to_date, k: int = 10
) -> DataFrame:
    """Best sellers by units among invoices dated in an inclusive range."""
    in_range = lines.join(_invoice_numbers_on(invoices, from_date, to_date), "invoice_no", "left_semi")
    return _ranked_products(_lines_per_product(in_range), products, k)


def top_categories(lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Categories with the highest line revenue; null is a category of its own."""
    per_product = _lines_per_product(lines)
    catalogue = products.select(F.col("id").alias("product_id"), "category")
    per_category = (
        per_product.join(catalogue, "product_id", "inner")
        .groupBy("category")
        .agg(F.sum("revenue").alias("revenue"))
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last()]
    top = per_category.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "category",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
    )


def top_product_on_day(lines: DataFrame, invoices: DataFrame, products: DataFrame, as_of) -> DataFrame:
    """One row: the day's best seller by units, or ``('None', 0)``."""
    day_lines = lines.join(_invoice_numbers_on(invoices, as_of, as_of), "invoice_no", "left_semi")
    best = _ranked_products(_lines_per_product(day_lines), products, 1)
    return best.agg(
        F.coalesce(F.first("name"), F.lit("None")).alias("name"),
        F.coalesce(F.first("qty"), F.lit(0)).cast("bigint").alias("qty"),
    )


def returns_on_day(returns: DataFrame, invoices: DataFrame, as_of) -> DataFrame:
    """One row: return requests on ``as_of`` that name an existing invoice.

    ``returns`` holds one row per request with ``ts`` and ``invoice``.
    """
    known = invoices.select(F.col("invoice_no").alias("invoice")).filter(F.col("invoice").isNotNull())
    todays = returns.filter(on_utc_days("ts", as_of, as_of)).join(known, "invoice", "left_semi")
    return todays.agg(F.count(F.lit(1)).alias("returns_today"))


def expenses_between(expenses: DataFrame, first_day, last_day) -> DataFrame:
    """One row: total expenses dated in an inclusive range, 0 when none."""
    rows = expenses.filter(
        (F.col("expense_date") >= F.lit(as_date(first_day))) & (F.col("expense_date") <= F.lit(as_date(last_day)))
    )
    return rows.agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("total"))


def expenses_month_to_date(expenses: DataFrame, as_of) -> DataFrame:
    """One row: expenses from the first of ``as_of``'s month to ``as_of``."""
    d = as_date(as_of)
    return expenses_between(expenses, d.replace(day=1), d)


def expense_total(expenses: DataFrame) -> DataFrame:
    """One row: the sum of all expenses."""
    return expenses.agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("total"))


def product_counts(products: DataFrame) -> DataFrame:
    """One row: catalogue size and products at or below their minimum stock."""
    return products.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("quantity") <= F.col("min_stock")).alias("low_stock"),
    )


def dashboard(
    products: DataFrame,
    invoices: DataFrame,
    lines: DataFrame,
    expenses: DataFrame,
    returns: DataFrame,
    as_of,
) -> DataFrame:
    """The store dashboard for ``as_of`` as exactly one row.

    Each figure is a one-row aggregate; the day's sales and lifetime revenue
    share one scan of the invoices through conditional aggregates.
    """
    counts = product_counts(products).select(
        F.col("products").alias("total_products"), "low_stock"
    )
    today = on_utc_days("sale_date", as_of, as_of)
    sales = invoices.agg(
        F.coalesce(F.sum(F.when(today, F.col("net_amount"))), F.lit(0)).cast("decimal(38,6)").alias("today_sales"),
        F.count_if(today).alias("today_transactions"),
        F.coalesce(F.sum("net_amount"), F.lit(0)).cast("decimal(38,6)").alias("total_revenue"),
    )
    month = expenses_month_to_date(expenses, as_of).select(F.col("total").alias("month_expenses"))
    ret = returns_on_day(returns, invoices, as_of)
    best = top_product_on_day(lines, invoices, products, as_of).select(
        F.col("name").alias("top_product"), F.col("qty").alias("top_qty")
    )
    # every part is a one-row aggregate; the others ride on the first as
    # scalar subqueries
    row = counts
    for part in (sales, month, ret, best):
        row = attach_scalars(row, part)
    return row.select(
        "total_products",
        "low_stock",
        "today_sales",
        "today_transactions",
        "total_revenue",
        "month_expenses",
        "returns_today",
        "top_product",
        "top_qty",
        F.lit(DAILY_TARGET).cast("decimal(18,2)").alias("daily_target"),
    )


def sales_report(lines: DataFrame, invoices: DataFrame, products: DataFrame, from_date, to_date, k: int = 10):
    """The sales report page as one table with sections ``day``, ``payment`` and ``product``."""
    days = daily_sales(invoices, from_date, to_date)
    day_rows = days.select(
        F.lit("day").alias("section"),
        F.row_number().over(Window.orderBy("day")).cast("int").alias("rank"),
        F.date_format("day", "yyyy-MM-dd").alias("label"),
        F.lit(None).cast("string").alias("name"),
        F.col("transactions").alias("count"),
        F.col("net_total").cast("decimal(38,6)").alias("amount"),
    )
    pay = payment_mix(invoices, from_date, to_date)
    pay_rows = pay.select(
        F.lit("payment").alias("section"),
        F.row_number()
        .over(Window.orderBy(F.col("net_total").desc_nulls_last(), F.col("payment_method").asc_nulls_last()))
        .cast("int")
        .alias("rank"),
        F.col("payment_method").alias("label"),
        F.lit(None).cast("string").alias("name"),
        F.col("transactions").alias("count"),
        F.col("net_total").cast("decimal(38,6)").alias("amount"),
    )
    prod = top_products_in_range(lines, invoices, products, from_date, to_date, k)
    prod_rows = prod.select(
        F.lit("product").alias("section"),
        "rank",
        F.col("id").cast("string").alias("label"),
        "name",
        F.col("qty").alias("count"),
        F.col("revenue").cast("decimal(38,6)").alias("amount"),
    )
    return day_rows.unionByName(pay_rows).unionByName(prod_rows)


def chart_series(invoices: DataFrame, lines: DataFrame, products: DataFrame, as_of, days: int = 30, k: int = 5):
    """Chart feeds as parallel label and value arrays: ``trend`` and ``categories``."""
    trend = sales_trend(invoices, as_of, days)
    trend_row = trend.agg(
        F.sort_array(F.collect_list(F.struct(F.col("day"), F.col("net_total")))).alias("pairs")
    ).select(
        F.lit("trend").alias("series"),
        F.transform("pairs", lambda p: F.date_format(p["day"], "yyyy-MM-dd")).alias("labels"),
        F.transform("pairs", lambda p: p["net_total"].cast("decimal(38,6)")).alias("values"),
    )
    cats = top_categories(lines, products, k)
    cat_row = cats.agg(
        F.sort_array(F.collect_list(F.struct("rank", "category", "revenue"))).alias("pairs")
    ).select(
        F.lit("categories").alias("series"),
        F.transform("pairs", lambda p: p["category"]).alias("labels"),
        F.transform("pairs", lambda p: p["revenue"].cast("decimal(38,6)")).alias("values"),
    )
    return trend_row.unionByName(cat_row)


def customer_spend(invoices: DataFrame) -> DataFrame:
    """Visits and net spend per (name, phone) pair, highest spend first."""
    named = invoices.filter(F.col("customer_name").isNotNull() & (F.col("customer_name") != ""))
    return (
        named.groupBy("customer_name", "customer_phone")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.sum("net_amount").cast("decimal(38,6)").alias("total_spent"),
        )
        .orderBy(
            F.col("total_spent").desc_nulls_last(),
            F.col("customer_name").asc(),
            F.col("customer_phone").asc_nulls_last(),
        )
    )


def recent_invoices(invoices: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` newest invoices, ties to the higher id."""
    order = [F.col("sale_date").desc_nulls_last(), F.col("id").desc()]
    top = invoices.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "invoice_no",
        "customer_name",
        "net_amount",
        "payment_method",
        "sale_date",
    )
