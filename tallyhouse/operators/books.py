"""The store's books: profit by month, records whose amounts disagree, and sales charged twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.operators.checkout import TAX_RATE

MONEY = "decimal(38,6)"
MEASURES = ("sales", "tax", "cost", "uncosted", "refunds", "expenses")


def monthly_profit(
    invoices: DataFrame, lines: DataFrame, products: DataFrame, expenses: DataFrame, refunds: DataFrame
) -> DataFrame:
    """Sales, tax, cost of goods, refunds and expenses per UTC month, and what remains.

    Goods cost what their product costs now; ``uncosted`` counts the lines
    whose cost is unknown.  ``refunds`` holds accepted returns.  Undated
    records form the null month.
    """

    def month(day: Column) -> Column:
        return F.trunc(day, "month").alias("month")

    sale_month = month(utc_date("sale_date"))
    homes = invoices.where("invoice_no is not null").groupBy("invoice_no").agg(F.min_by(sale_month, "id").alias("month"))
    cost = F.col("quantity") * F.col("buying_price")
    costs = (
        lines.where("invoice_no is not null")
        .join(products.select(F.col("id").alias("product_id"), "buying_price"), "product_id", "left")
        .groupBy("invoice_no")
        .agg(F.sum(cost).alias("cost"), F.count_if(cost.isNull()).alias("uncosted"))
        .join(homes, "invoice_no")
    )
    parts = [
        invoices.select(sale_month, F.col("net_amount").alias("sales"), "tax"),
        costs.select("month", "cost", "uncosted"),
        refunds.select(month(utc_date("return_date")), F.col("refund_amount").alias("refunds")),
        expenses.select(month(F.col("expense_date")), F.col("amount").alias("expenses")),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = [
        F.coalesce(F.sum(m), F.lit(0)).cast("long" if m == "uncosted" else MONEY).alias(m) for m in MEASURES
    ]
    profit = F.expr("sales - tax - cost - refunds - expenses").cast(MONEY)
    return together.groupBy("month").agg(*sums).withColumn("profit", profit)


def _disagreeing(records: DataFrame, rules: dict[str, tuple[Column, Column]]) -> DataFrame:
    """One row per record and rule whose stored and expected amounts differ."""
    checks = [
        F.struct(F.lit(rule).alias("rule"), stored.cast(MONEY).alias("stored"), expected.cast(MONEY).alias("expected"))
        for rule, (stored, expected) in rules.items()
    ]
    found = records.select(F.col("id").alias("record_id"), F.explode(F.array(*checks)).alias("check"))
    return found.select("check.rule", "record_id", "check.stored", "check.expected").where("not stored <=> expected")


def reconcile_sales(invoices: DataFrame, lines: DataFrame, shifts: DataFrame) -> DataFrame:
    """Invoices, lines and shifts whose amounts break a pricing rule or disagree with each other."""
    listed = (
        lines.where("invoice_no is not null").groupBy("invoice_no").agg(F.coalesce(F.sum("total"), F.lit(0)).alias("listed"))
    )
    headers = invoices.join(listed, "invoice_no", "left")
    total, has_lines = F.col("total_amount"), F.col("listed").isNotNull()
    sold = (
        invoices.where("shift_id is not null")
        .groupBy(F.col("shift_id").alias("id"))
        .agg(F.coalesce(F.sum("net_amount"), F.lit(0)).alias("sold"))
    )
    # lines without a number match no invoice, so they need no join
    numbers = invoices.select("invoice_no")
    orphans = lines.where("invoice_no is null").select("id").union(
        lines.where("invoice_no is not null").join(numbers, "invoice_no", "left_anti").select("id")
    )

    def always(rule: str, records: DataFrame) -> DataFrame:
        nothing = F.lit(None).cast(MONEY)
        return records.select(F.lit(rule).alias("rule"), F.col("id").alias("record_id"), nothing.alias("stored"), nothing.alias("expected"))

    parts = [
        _disagreeing(headers, {
            "subtotal": (F.when(has_lines, total), F.col("listed")),
            "tax": (F.col("tax"), F.lit(TAX_RATE) * total),
            "net": (F.col("net_amount"), total - F.col("discount") + F.col("tax")),
        }),
        _disagreeing(lines, {"line_total": (F.col("total"), F.col("quantity") * F.col("unit_price"))}),
        _disagreeing(shifts.join(sold, "id", "left"), {"shift_total": (F.col("total_sales"), F.coalesce("sold", F.lit(0)))}),
        always("no_lines", headers.where(~has_lines)),
        always("orphan_line", orphans),
    ]
    return reduce(DataFrame.unionByName, parts)


def double_sales(invoices: DataFrame, lines: DataFrame, minutes: int = 10) -> DataFrame:
    """Sales that repeat one made at most ``minutes`` minutes before, with the nearest such sale.

    Sales are alike when till, customer and amount are equal and so are their
    goods, each line as often.  Only sales with a neighbour of equal till,
    customer and amount within the time have their lines compared.
    """
    alike = ["shift_id", "cashier", "customer_phone", "net_amount"]
    limit = minutes * 60_000_000

    def since_last(*key: str) -> tuple[Column, Column, Column]:
        order = Window.partitionBy(*key).orderBy("at", "id")
        return F.lag("id").over(order), F.col("at") - F.lag("at").over(order), F.lead("at").over(order) - F.col("at")

    _, before, after = since_last(*alike)
    headers = invoices.where("sale_date is not null and invoice_no is not null").select(
        "id", "invoice_no", F.unix_micros("sale_date").alias("at"), *alike
    )
    near = headers.withColumn("gap", F.least(before, after)).where(F.col("gap") <= limit)
    goods = lines.select("invoice_no", F.struct("product_id", "quantity", "total").alias("line"))
    sales = near.join(goods, "invoice_no").groupBy("id", "at", *alike).agg(F.array_sort(F.collect_list("line")).alias("goods"))
    original, before, _ = since_last(*alike, "goods")
    return (
        sales.select("id", original.alias("original_id"), before.alias("gap"), "net_amount")
        .where(F.col("gap") <= limit)
        .select("id", "original_id", F.floor(F.col("gap") / 1_000_000).alias("seconds"), "net_amount")
    )
