"""Catalogue views: the till's product list, search, categories and tax rates."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.numbers import plain_decimal_text

# Currency code in price labels.
CURRENCY = "Ksh"

# Tax rules as configured for the store: (name, rate, categories), in order.
DEFAULT_TAX_RULES: tuple[tuple[str, Decimal, tuple[str, ...]], ...] = (
    ("VAT 16%", Decimal("0.16"), ("general", "electronics", "beverages", "snacks")),
)
DEFAULT_TAX_RATE = Decimal("0.16")

_SELLABLE_COLUMNS = ("id", "name", "selling_price", "quantity", "category")


def sellable_products(products: DataFrame) -> DataFrame:
    """Products with stock above zero, ordered by name then id."""
    return products.filter(F.col("quantity") > 0).select(*_SELLABLE_COLUMNS).orderBy("name", "id")


def products_in_category(products: DataFrame, category: str = "all") -> DataFrame:
    """Sellable products in exactly one category, or all with ``'all'``."""
    sellable = products.filter(F.col("quantity") > 0)
    if category != "all":
        sellable = sellable.filter(F.col("category") == F.lit(category))
    return sellable.select(*_SELLABLE_COLUMNS)


def price_label(products: DataFrame, currency: str = CURRENCY) -> DataFrame:
    return products.withColumn(
        "label", F.concat(F.col("name"), F.lit(f" - {currency} "), plain_decimal_text(F.col("selling_price")))
    )


def search_products(products: DataFrame, term: str, on: str = "name", currency: str = CURRENCY) -> DataFrame:
    """Case-insensitive literal substring search.

    ``on='name'`` searches the names of sellable products, as the till does;
    ``on='label'`` searches ``name - Ksh price`` over the whole catalogue, as
    the quotation picker does.
    """
    if on == "name":
        candidates = products.filter(F.col("quantity") > 0).withColumn("label", F.col("name"))
    elif on == "label":
        candidates = price_label(products, currency)
    else:
        raise ValueError(f"unknown search field: {on!r}")
    # instr is a literal match: % and _ are ordinary characters here
    hit = F.instr(F.lower(F.col("label")), term.lower()) > 0
    return candidates.filter(hit).select("id", "name", "selling_price", "label")


def inventory_list(products: DataFrame) -> DataFrame:
    """Every product with every column except the creation time."""
    return products.drop("created_at")


def low_stock(products: DataFrame) -> DataFrame:
    """Products at or below their own minimum stock level."""
    return products.filter(F.col("quantity") <= F.col("min_stock")).select("id", "name", "quantity", "min_stock")


def product_categories(products: DataFrame) -> DataFrame:
    """Category buttons: distinct categories of sellable products.

    Positioned by the smallest product name in each category, the order in
    which they first appear on the name-sorted till list.  The table has one
    row per category, so ranking it in one task is cheap.
    """
    cats = (
        products.filter((F.col("quantity") > 0) & F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.min("name").alias("first_name"))
    )
    pos = F.row_number().over(Window.orderBy(F.col("first_name").asc_nulls_last(), F.col("category")))
    return cats.select("category", "first_name", pos.cast("int").alias("position"))


def tax_rules_frame(spark: SparkSession, rules: Sequence[tuple[str, Decimal, Sequence[str]]]) -> DataFrame:
    """The configured tax rules as a small table, one row per (rule, category)."""
    rows = [
        (pos, name, Decimal(str(rate)), cat)
        for pos, (name, rate, cats) in enumerate(rules)
        for cat in cats
    ]
    schema = T.StructType(
        [
            T.StructField("rule_pos", T.IntegerType()),
            T.StructField("rule_name", T.StringType()),
            T.StructField("rate", T.DecimalType(5, 4)),
            T.StructField("category", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def category_tax_rates(
    products: DataFrame,
    rules: Sequence[tuple[str, Decimal, Sequence[str]]] = DEFAULT_TAX_RULES,
    default_rate: Decimal = DEFAULT_TAX_RATE,
) -> DataFrame:
    """Tax rate per product: the first rule listing its category, else the default."""
    table = tax_rules_frame(products.sparkSession, rules)
    first = table.groupBy("category").agg(F.min_by(F.struct("rule_name", "rate"), "rule_pos").alias("rule"))
    # the rule table comes from configuration, a handful of rows: broadcast it
    joined = products.select("id", "category").join(F.broadcast(first), "category", "left")
    return joined.select(
        "id",
        "category",
        F.coalesce(F.col("rule.rate"), F.lit(Decimal(str(default_rate)))).cast("decimal(5,4)").alias("rate"),
        F.col("rule.rule_name").alias("rule_name"),
    )


def supplier_directory(suppliers: DataFrame) -> DataFrame:
    return suppliers.select("id", "name", "contact_person", "phone", "email", "address")


def staff_directory(staff: DataFrame) -> DataFrame:
    """Staff accounts without credentials."""
    return staff.select("id", "username", "role", "full_name")


def opening_movements(products: DataFrame) -> DataFrame:
    """One opening stock-in movement per product, by the system user."""
    return products.select(
        F.col("id").alias("product_id"),
        F.lit("stock_in").alias("movement_type"),
        "quantity",
        F.lit("Initial stock").alias("reason"),
        F.lit("system").alias("user"),
        F.col("created_at").alias("movement_date"),
    )
