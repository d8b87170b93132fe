"""What customers buy, and what to order for them: baskets, forecasts, purchase orders."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import as_date, utc_date
from tallyhouse.functions.joins import attach_scalars

# Shares of a period's weight that the period before it gets: from the latest
# period alone to the plain mean of all.
FADES = tuple(k / 10 for k in range(11))

# Spaces, tabs and line breaks at either end.
OUTER_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def bought_together(lines: DataFrame, products: DataFrame, min_support: str = "0.001") -> DataFrame:
    """Pairs of products found together in at least ``min_support`` of all baskets.

    A pair can only be that frequent if both products are, so rarer products
    leave the baskets before pairs are formed.  At most (mean basket size /
    ``min_support``) products remain, whatever the size of a basket.
    """
    known = products.select(F.col("id").alias("product_id"))
    baskets = (
        lines.where("invoice_no is not null")
        .join(known, "product_id", "left_semi")
        .groupBy("invoice_no")
        .agg(F.collect_set("product_id").alias("basket"))
    )
    items = baskets.select("invoice_no", F.explode("basket").alias("product_id"))
    # Counting a column of the baskets keeps their shuffle equal to that of the items, so it runs once.
    n = baskets.agg(F.count_if(F.size("basket") > 0).alias("n"))
    enough = F.lit(Decimal(str(min_support))) * F.col("n")
    frequent = attach_scalars(items.groupBy("product_id").agg(F.count("*").alias("holding")), n).where(
        F.col("holding") >= enough
    )
    kept = (
        items.join(frequent.select("product_id"), "product_id", "left_semi")
        .groupBy("invoice_no")
        .agg(F.array_sort(F.collect_list("product_id")).alias("basket"))
    )
    later = F.slice("basket", F.col("at") + 2, F.size("basket"))
    pairs = (
        kept.select("basket", F.posexplode("basket").alias("at", "product_a"))
        .select("product_a", F.explode(later).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("baskets"))
    )
    found = (
        pairs.join(frequent.select(F.col("product_id").alias("product_a"), F.col("holding").alias("a"), "n"), "product_a")
        .where(F.col("baskets") >= enough)
        .join(frequent.select(F.col("product_id").alias("product_b"), F.col("holding").alias("b")), "product_b")
    )
    return found.select(
        "product_a",
        "product_b",
        "baskets",
        (F.col("baskets") / F.col("n")).alias("support"),
        (F.col("baskets") / F.col("a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("b")).alias("confidence_ba"),
        ((F.col("baskets") / F.col("a")) / (F.col("b") / F.col("n"))).alias("lift"),
    )


def _units_by_period(invoices: DataFrame, lines: DataFrame, as_of, days: int) -> DataFrame:
    """Units per product and period of ``days`` days; period 0 ends with ``as_of``, 1 is the one before, -1 the one after.

    A line is as old as the invoice of its number, the one with the lowest id
    if several share it.
    """
    period = F.floor(F.datediff(F.lit(as_date(as_of)), utc_date("sale_date")) / days)
    sales = (
        invoices.where("invoice_no is not null")
        .groupBy("invoice_no")
        .agg(F.min_by(period, "id").alias("period"))
        .where("period >= -1")
    )
    return (
        lines.where("product_id is not null")
        .join(sales, "invoice_no")
        .groupBy("product_id", "period")
        .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("units"))
    )


def _fading_mean(history: Column, fade: float) -> Column:
    """Mean of a history, oldest first, in which each period weighs ``fade`` times the next; and how far off it was.

    ``missed`` adds up how far the mean of the periods before each period was
    from that period.
    """
    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("weight"), F.lit(0.0).alias("missed"))

    def mean(state: Column) -> Column:
        return F.when(state.weight > 0, state.total / state.weight)

    def add(state: Column, units: Column) -> Column:
        return F.struct(
            (state.total * fade + units).alias("total"),
            (state.weight * fade + 1).alias("weight"),
            (state.missed + F.coalesce(F.abs(mean(state) - units), F.lit(0.0))).alias("missed"),
        )

    def finish(state: Column) -> Column:
        # Exact sums of rounded misses do not depend on the order in which tasks finish.
        return F.struct(
            F.lit(fade).alias("fade"),
            F.greatest(F.coalesce(mean(state), F.lit(0.0)), F.lit(0.0)).alias("forecast"),
            state.missed.cast("decimal(28,4)").alias("missed"),
        )

    return F.aggregate(history, start, add, finish)


def forecast_demand(invoices: DataFrame, lines: DataFrame, products: DataFrame, as_of, days: int = 28) -> DataFrame:
    """Units of each product expected in the ``days`` days after ``as_of``, beside those sold then and just before.

    The forecast is a fading mean of the product's past periods.  How fast it
    fades is learned: the fade that would have come closest over all past
    periods and products is used for every product.  Sales after ``as_of``
    have no part in it.
    """
    units = _units_by_period(invoices, lines, as_of, days)
    sold = units.groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "units"))).alias("sold"), F.max("period").alias("oldest")
    )

    def in_period(period: Column) -> Column:
        return F.coalesce(F.try_element_at("sold", period.cast("long")), F.lit(0))

    history = F.when(
        F.col("oldest") >= 0,
        F.transform(F.sequence("oldest", F.lit(0), F.lit(-1)), lambda period: in_period(period).cast("double")),
    ).otherwise(F.array().cast("array<double>"))
    means = sold.select(
        "product_id",
        in_period(F.lit(-1)).alias("actual"),
        in_period(F.lit(0)).alias("previous"),
        F.array(*[_fading_mean(history, fade) for fade in FADES]).alias("means"),
    )
    known = means.join(products.select(F.col("id").alias("product_id")), "product_id", "right")
    closest = (
        known.select(F.inline("means"))
        .groupBy("fade")
        .agg(F.sum("missed").alias("missed"))
        .agg(F.min_by("fade", F.struct(F.col("missed"), -F.col("fade"))).alias("closest"))
    )
    chosen = F.filter("means", lambda mean: mean.fade == F.col("closest"))
    return attach_scalars(known, closest).select(
        "product_id",
        F.coalesce(F.get(chosen, 0).forecast, F.lit(0.0)).alias("forecast"),
        F.coalesce("actual", F.lit(0)).alias("actual"),
        F.coalesce("previous", F.lit(0)).alias("previous"),
    )


def forecast_error(forecast: DataFrame) -> DataFrame:
    """One row: units by which the forecast missed, and by which repeating the previous period would have."""
    return forecast.agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_missed"),
        F.sum(F.abs(F.col("previous") - F.col("actual"))).alias("previous_missed"),
    )


def _supplier_key(name: Column | str) -> Column:
    """A supplier's name without outer white space and ASCII case; null if nothing is left."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.nullif(F.translate(F.regexp_replace(name, OUTER_SPACE, ""), upper, upper.lower()), F.lit(""))


def purchase_orders(
    products: DataFrame, suppliers: DataFrame, invoices: DataFrame, lines: DataFrame, as_of, days: int = 28
) -> DataFrame:
    """Products to order so that stock covers the minimum and as many units as the last ``days`` days sold."""
    sold = _units_by_period(invoices, lines, as_of, days).where("period = 0")
    names = (
        suppliers.select("id", _supplier_key("name").alias("key"))
        .where("key is not null")
        .groupBy("key")
        .agg(F.min("id").alias("supplier_id"))
    )
    needed = (
        products.join(sold.select(F.col("product_id").alias("id"), "units"), "id", "left")
        .withColumn("key", _supplier_key("supplier"))
        .join(names, "key", "left")
    )
    return needed.select(
        F.col("id").alias("product_id"),
        "supplier_id",
        F.coalesce("units", F.lit(0)).alias("sold"),
        F.expr("coalesce(min_stock, 0) + coalesce(units, 0) - coalesce(quantity, 0)").alias("units"),
        "buying_price",
    ).where("units > 0").select(
        "product_id", "supplier_id", "sold", "units", (F.col("units") * F.col("buying_price")).cast("decimal(38,2)").alias("cost")
    )


def order_totals(orders: DataFrame) -> DataFrame:
    """One order per supplier: its products, units and cost, and how many products have no known cost."""
    return (
        orders.where("supplier_id is not null")
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("products"),
            F.sum("units").alias("units"),
            F.sum("cost").alias("cost"),
            F.count_if(F.col("cost").isNull()).alias("uncosted"),
        )
    )
