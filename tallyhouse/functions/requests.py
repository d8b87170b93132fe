"""Reading the JSON bodies of till and back-office requests.

Every request in ``store_events`` carries a JSON object in ``body``.  Bodies
may be cut short, fields may be absent, and numbers that need checking come
as text.  Fields are read as text unless a caller needs to know whether a
JSON value was a number: such fields are read as ``double`` (a JSON string
then reads as null) and, for exact money, a second time as a wide decimal.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT = T.StringType()
NUMBER = T.DoubleType()
EXACT = T.DecimalType(38, 10)


def body_schema(fields: Mapping[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields.items()])


def parse_body(body: Column | str, fields: Mapping[str, T.DataType]) -> Column:
    """Struct of the named fields; an unreadable body gives all-null fields."""
    c = F.col(body) if isinstance(body, str) else body
    return F.from_json(c, body_schema(fields))


def is_json_object(body: Column | str) -> Column:
    """True when the body is one well-formed JSON object and nothing else.

    JSON functions stop at the end of the first value, so text after it would
    pass unseen.  Put into an array, the body must be its only element, and
    must leave room for another behind it.
    """
    c = F.col(body) if isinstance(body, str) else body
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]"))) == 2
    return F.coalesce(c.rlike(r"^\s*\{") & alone & followed, F.lit(False))


# Fields of a checkout body.  The amounts are read twice: once to learn which
# values are JSON numbers and how large, once as exact decimals.
CART_SHAPE = T.ArrayType(
    body_schema({"id": TEXT, "name": TEXT, "quantity": NUMBER, "price": NUMBER, "total": NUMBER})
)
CART_AMOUNTS = T.ArrayType(body_schema({"quantity": EXACT, "price": EXACT, "total": EXACT}))
CHECKOUT_FIELDS = {
    "cart": CART_SHAPE,
    "customer_name": TEXT,
    "customer_phone": TEXT,
    "payment_method": TEXT,
    "discount": NUMBER,
}
CHECKOUT_AMOUNT_FIELDS = {"cart": CART_AMOUNTS, "discount": EXACT}
CART_IS_ARRAY_FIELDS = {"cart": T.ArrayType(TEXT)}


def parsed_once(parsed: DataFrame, label: str) -> DataFrame:
    """Keep downstream filters from re-running the JSON parse.

    Spark's optimizer moves a filter on a parsed field below the projection
    that parses it, by inlining the parse into the filter; a request body
    would then be parsed once per reference, and before de-duplication.
    Observing the parsed rows (a row-count metric, readable from the
    query's observed metrics) is a plan boundary that filters do not cross,
    so each body is parsed once.
    """
    return parsed.observe(f"{label}_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("rows"))


def read_requests(
    events: DataFrame, fields: Mapping[str, T.DataType], label: str, keep: tuple[str, ...] = ("seq", "ts", "user_id", "username")
) -> DataFrame:
    """Requests with their bodies read once.

    Columns: the ``keep`` columns present in ``events``, ``_obj`` (the body
    is a JSON object) and ``_b`` (a struct of the named fields).
    """
    cols = [c for c in keep if c in events.columns]
    parsed = events.select(*cols, is_json_object("body").alias("_obj"), parse_body("body", fields).alias("_b"))
    return parsed_once(parsed, label)
