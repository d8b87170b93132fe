"""Catalogue jobs: product lists, search, categories, tax rates, directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import catalog as ops
from tallyhouse.sources.tables import scan_table


def _products(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "products")


def low_stock(spark: SparkSession, root: str) -> DataFrame:
    """Products at or below their own minimum stock level."""
    return ops.low_stock(_products(spark, root))


LOW_STOCK_SQL = "SELECT id, name, quantity, min_stock FROM products WHERE quantity <= min_stock"


def sellable_products(spark: SparkSession, root: str) -> DataFrame:
    """The till's product list: products in stock, by name then id."""
    return ops.sellable_products(_products(spark, root))


SELLABLE_PRODUCTS_SQL = """
SELECT id, name, selling_price, quantity, category FROM products WHERE quantity > 0 ORDER BY name, id
"""


def products_in_category(spark: SparkSession, root: str, category: str = "all") -> DataFrame:
    """Products in stock in one category, or all of them with ``'all'``."""
    return ops.products_in_category(_products(spark, root), category)


PRODUCTS_IN_CATEGORY_SQL = "SELECT id, name, selling_price, quantity, category FROM products WHERE quantity > 0"


def search_products(spark: SparkSession, root: str, term: str = "beans", on: str = "name") -> DataFrame:
    """Case-insensitive literal search over names in stock, or over price labels."""
    return ops.search_products(_products(spark, root), term, on)


SEARCH_PRODUCTS_SQL = """
SELECT id, name, selling_price, name AS label FROM products
WHERE quantity > 0 AND strpos(lower(name), 'beans') > 0
"""


def inventory_list(spark: SparkSession, root: str) -> DataFrame:
    """Every product with every column except the creation time."""
    return ops.inventory_list(_products(spark, root))


INVENTORY_LIST_SQL = """
SELECT id, barcode, name, category, buying_price, selling_price, quantity, min_stock, unit, supplier FROM products
"""


def product_categories(spark: SparkSession, root: str) -> DataFrame:
    """The till's category buttons, in order of first appearance by product name."""
    return ops.product_categories(_products(spark, root))


PRODUCT_CATEGORIES_SQL = """
SELECT category, MIN(name) AS first_name,
       CAST(ROW_NUMBER() OVER (ORDER BY MIN(name), category) AS INTEGER) AS position
FROM products WHERE quantity > 0 AND category IS NOT NULL GROUP BY category
"""


def category_tax_rates(spark: SparkSession, root: str) -> DataFrame:
    """Tax rate of each product from the first configured rule listing its category."""
    return ops.category_tax_rates(_products(spark, root))


CATEGORY_TAX_RATES_SQL = """
SELECT id, category,
       CAST(CASE WHEN category IN ('general', 'electronics', 'beverages', 'snacks') THEN 0.16 ELSE 0.16 END
            AS DECIMAL(5,4)) AS rate,
       CASE WHEN category IN ('general', 'electronics', 'beverages', 'snacks') THEN 'VAT 16%' END AS rule_name
FROM products
"""


def supplier_directory(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers with their contact details."""
    return ops.supplier_directory(scan_table(spark, root, "suppliers"))


SUPPLIER_DIRECTORY_SQL = "SELECT id, name, contact_person, phone, email, address FROM suppliers"


def staff_directory(spark: SparkSession, root: str) -> DataFrame:
    """Staff accounts without credentials."""
    return ops.staff_directory(scan_table(spark, root, "staff"))


STAFF_DIRECTORY_SQL = "SELECT id, username, role, full_name FROM staff"


def opening_movements(spark: SparkSession, root: str) -> DataFrame:
    """One opening stock-in movement per product, by the system user."""
    return ops.opening_movements(_products(spark, root))


OPENING_MOVEMENTS_SQL = """
SELECT id AS product_id, 'stock_in' AS movement_type, quantity, 'Initial stock' AS reason, 'system' AS user,
       created_at AS movement_date
FROM products
"""
