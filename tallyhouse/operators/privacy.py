"""Copies of the store's tables in which customers can be counted but not known."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.joins import look_up

HMAC_BLOCK = 64

# Columns of customers' phones, and of their names and addresses.
PHONES = {"members": ["customer_phone"], "invoices": ["customer_phone"], "quotations": ["customer_phone"]}
PERSONAL = {
    "members": ["customer_name"],
    "invoices": ["customer_name"],
    "quotations": ["customer_name"],
    "deliveries": ["delivery_address"],
}

# The same for the fields of each kind of request.
REQUEST_PHONES = {"checkout": ["customer_phone"], "quote": ["customer_phone"], "register": ["phone"]}
REQUEST_PERSONAL = {
    "checkout": ["customer_name"],
    "quote": ["customer_name"],
    "register": ["name"],
    "delivery_assign": ["address"],
    "delivery_update": ["address"],
}


def token(phone: Column, secret: str) -> Column:
    """HMAC-SHA256 of a phone under ``secret``, in hex; null and empty text stay as they are.

    Phones are few enough to try them all, so a plain hash would not hide them.
    Query plans hold the key: keep plans and event logs as safe as the secret.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > HMAC_BLOCK else key).ljust(HMAC_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(inner, F.encode(phone, "UTF-8")), 256)
    return F.when(phone == "", phone).otherwise(F.sha2(F.concat(outer, F.unhex(digest)), 256))


def _listed(kind: Column, field: Column, fields: dict[str, list[str]]) -> Column:
    """Whether a request of some kind has a field on the list."""
    return F.concat_ws(".", kind, field).isin([f"{k}.{name}" for k, names in fields.items() for name in names])


def _without_customers(kind: Column, body: Column, secret: str) -> Column:
    """A request's JSON with tokens for phones and no names or addresses; empty if it is no JSON object."""

    def hidden(field: Column, value: Column) -> Column:
        text = F.try_variant_get(value, "$", "string")
        return (
            F.when(text.isNull(), value)
            .when(_listed(kind, field, REQUEST_PHONES), token(text, secret).cast("variant"))
            .when(_listed(kind, field, REQUEST_PERSONAL), F.lit("").cast("variant"))
            .otherwise(value)
        )

    fields = F.from_json(body, "map<string,variant>")
    return F.when(body.isNotNull(), F.coalesce(F.to_json(F.transform_values(fields, hidden)), F.lit("")))


def pseudonymize(name: str, rows: DataFrame, secret: str) -> DataFrame:
    """Rows of store table ``name`` with a token for each customer phone and '' for names and addresses."""
    if name == "store_events":
        return rows.withColumn("body", _without_customers(F.col("kind"), F.col("body"), secret))
    hidden = {column: token(F.col(column), secret) for column in PHONES.get(name, [])}
    blank = {column: F.when(F.col(column).isNotNull(), F.lit("")) for column in PERSONAL[name]}
    return rows.withColumns(hidden | blank)


def invoice_customers(invoices: DataFrame, members: DataFrame) -> DataFrame:
    """The customer token of each invoice, and whether it is a member's."""
    sales = invoices.select("id", F.nullif("customer_phone", F.lit("")).alias("customer"))
    known = members.select(F.col("customer_phone").alias("customer"), F.lit(True).alias("found")).where("customer <> ''").distinct()
    found = look_up(sales, known, "customer", F.col("customer").isNotNull(), "id")
    return found.select("id", "customer", F.coalesce("found", F.lit(False)).alias("member"))
