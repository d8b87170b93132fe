"""Declared schemas of the store tables.

Tables are always read with these schemas, never inferred.  Money is
``decimal(18,2)`` for entered prices and ``decimal(18,6)`` for derived
amounts; timestamps are instants (UTC at one-second resolution).
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 2)
AMOUNT = T.DecimalType(18, 6)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, TS, D, B = T.StringType(), T.LongType(), T.TimestampType(), T.DateType(), T.BooleanType()

SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(
        ("id", L), ("barcode", S), ("name", S), ("category", S), ("buying_price", PRICE),
        ("selling_price", PRICE), ("quantity", L), ("min_stock", L), ("unit", S), ("supplier", S),
        ("created_at", TS),
    ),
    "staff": _schema(("id", L), ("username", S), ("role", S), ("full_name", S), ("created_at", TS)),
    "suppliers": _schema(
        ("id", L), ("name", S), ("contact_person", S), ("phone", S), ("email", S), ("address", S)
    ),
    "members": _schema(
        ("customer_phone", S), ("customer_name", S), ("points", L), ("tier", S),
        ("total_spent", AMOUNT), ("joined_date", TS),
    ),
    "shifts": _schema(
        ("id", L), ("user_id", L), ("cashier_name", S), ("start_time", TS), ("end_time", TS),
        ("total_sales", AMOUNT), ("status", S),
    ),
    "invoices": _schema(
        ("id", L), ("invoice_no", S), ("customer_name", S), ("customer_phone", S),
        ("total_amount", PRICE), ("discount", AMOUNT), ("tax", AMOUNT), ("net_amount", AMOUNT),
        ("payment_method", S), ("cash_tendered", PRICE), ("change_given", PRICE), ("cashier", S),
        ("sale_date", TS), ("branch_id", L), ("shift_id", L),
    ),
    "invoice_lines": _schema(
        ("id", L), ("invoice_no", S), ("product_id", L), ("product_name", S), ("quantity", L),
        ("unit_price", PRICE), ("total", PRICE), ("returned", B),
    ),
    "quotations": _schema(
        ("id", L), ("quote_no", S), ("customer_name", S), ("customer_phone", S), ("quote_date", D),
        ("expiry_date", D), ("items_json", S), ("subtotal", PRICE), ("tax", AMOUNT), ("total", AMOUNT),
        ("status", S), ("created_by", S), ("created_at", TS),
    ),
    "deliveries": _schema(
        ("id", L), ("invoice_no", S), ("delivery_address", S), ("delivery_date", D), ("status", S),
        ("driver_name", S), ("tracking_info", S),
    ),
    "expenses": _schema(
        ("id", L), ("category", S), ("amount", PRICE), ("description", S), ("expense_date", D), ("user", S)
    ),
    "stock_events": _schema(
        ("seq", L), ("ts", TS), ("product_id", L), ("kind", S), ("quantity", L), ("username", S)
    ),
    "store_events": _schema(
        ("seq", L), ("ts", TS), ("user_id", L), ("username", S), ("kind", S), ("body", S)
    ),
}

# Tables whose rows are events: copies share a ``seq`` and count once.
EVENT_TABLES = ("stock_events", "store_events")

STORE_TABLES = tuple(SCHEMAS)

# Unique keys besides each table's first column (its primary key).
UNIQUE_COLUMNS: dict[str, tuple[str, ...]] = {
    "products": ("barcode",),
    "staff": ("username",),
    "suppliers": ("name",),
    "invoices": ("invoice_no",),
    "quotations": ("quote_no",),
}

# Columns that must be filled besides each table's first column.
NOT_NULL_COLUMNS: dict[str, tuple[str, ...]] = {
    "products": ("name", "selling_price"),
}


def key_column(table: str) -> str:
    """The first column of a table, which is its primary key."""
    return SCHEMAS[table].fields[0].name
