"""New-product intake and supplier edits from back-office requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import is_decimal, is_negative, parse_money, parse_whole
from tallyhouse.functions.ranking import assign_ids
from tallyhouse.functions.requests import TEXT, read_requests

PRODUCT_FIELDS = (
    "name", "barcode", "category", "buying_price", "selling_price", "quantity", "min_stock", "unit", "supplier",
)
# Values the store assumes for fields a submission leaves out.
PRODUCT_DEFAULTS = {
    "buying_price": "0", "quantity": "0", "min_stock": "5", "unit": "pcs", "category": "", "supplier": "",
}
# Numeric fields in the order the store checks them, and how each parses.
CHECKED_NUMBERS = (
    ("buying_price", "decimal"), ("selling_price", "decimal"), ("quantity", "whole"), ("min_stock", "whole"),
)
GENERATED_BARCODE_PREFIX = "890"


def validate_products(events: DataFrame) -> DataFrame:
    """Check new-product submissions field by field; the first failure is the reason.

    A price too large for the catalogue is ``out_of_range``.
    """
    r = read_requests(events, {f: TEXT for f in PRODUCT_FIELDS}, "product_submissions")
    b = F.col("_b")

    def field(name: str) -> Column:
        raw = b[name]
        return F.coalesce(raw, F.lit(PRODUCT_DEFAULTS[name])) if name in PRODUCT_DEFAULTS else raw

    parsed: dict[str, Column] = {}
    reason = F.when(~F.col("_obj"), F.lit("bad_json")).when(
        b["name"].isNull() | b["selling_price"].isNull(), F.lit("missing_field")
    )
    for name, kind in CHECKED_NUMBERS:
        text = field(name)
        value = parse_money(text) if kind == "decimal" else parse_whole(text)
        valid = is_decimal(text) if kind == "decimal" else value.isNotNull()
        parsed[name] = value
        reason = (
            reason.when(~valid, F.lit("invalid_number"))
            .when(is_negative(text), F.lit(f"{name}_negative"))
            .when(value.isNull(), F.lit("out_of_range"))
        )
    ok = reason.isNull()
    return r.select(
        "seq",
        "ts",
        "username",
        b["name"].alias("name"),
        F.when(ok, b["barcode"]).alias("barcode"),
        F.when(ok, field("category")).alias("category"),
        F.when(ok, parsed["buying_price"]).alias("buying_price"),
        F.when(ok, parsed["selling_price"]).alias("selling_price"),
        F.when(ok, parsed["quantity"]).cast("bigint").alias("quantity"),
        F.when(ok, parsed["min_stock"]).cast("bigint").alias("min_stock"),
        F.when(ok, field("unit")).alias("unit"),
        F.when(ok, field("supplier")).alias("supplier"),
        reason.alias("reject_reason"),
    )


def add_products(products: DataFrame, validated: DataFrame) -> DataFrame:
    """Accepted submissions appended with new ids, or refused as duplicates.

    Absent or empty barcodes become ``890`` plus the new id on ten digits.  A
    submission whose barcode is already in the catalogue, or is that of an
    earlier added one, is refused (``duplicate_barcode``) and uses up no id.
    Returns every accepted submission with its ``id`` (null when refused) and
    ``reject_reason``.
    """
    accepted = validated.filter(F.col("reject_reason").isNull())
    sent = F.coalesce(F.col("barcode") != "", F.lit(False))
    firsts = accepted.filter(sent).groupBy("barcode").agg(F.min("seq").alias("_first"))
    stored = products.select("barcode").filter(F.col("barcode").isNotNull()).distinct()
    checked = accepted.join(firsts, "barcode", "left").join(stored.withColumn("_stored", F.lit(True)), "barcode", "left")
    dup = sent & (F.col("_stored").isNotNull() | (F.col("seq") > F.col("_first")))
    checked = checked.withColumn("_sent", sent).withColumn("_dup", dup).drop("_first", "_stored")

    # A refusal shifts all later ids, and so the barcodes made from them.  Each turn settles the
    # earliest clash of a made barcode; without one, which is the usual case, there is one turn.
    while True:
        added = assign_ids(checked.filter(~F.col("_dup")), products)
        made = F.concat(F.lit(GENERATED_BARCODE_PREFIX), F.format_string("%010d", F.col("id")))
        added = added.withColumn("barcode", F.when(F.col("_sent"), F.col("barcode")).otherwise(made))
        clash = _first_clash(added, stored)
        if clash is None:
            break
        checked = checked.withColumn("_dup", F.col("_dup") | clash)
    refused = checked.filter("_dup").withColumn("id", F.lit(None).cast("bigint"))
    refused = refused.withColumn("reject_reason", F.lit("duplicate_barcode"))
    return added.unionByName(refused).drop("_sent", "_dup")


def _first_clash(added: DataFrame, stored: DataFrame) -> Column | None:
    """The submissions to refuse for the earliest made barcode that is also a sent or stored one, if there is any."""
    made = added.filter(~F.col("_sent")).select("barcode", F.col("seq").alias("made"))
    others = added.filter("_sent").select("barcode", F.col("seq").alias("other"))
    others = others.unionByName(stored.withColumn("other", F.lit(None).cast("bigint")))
    others = others.filter(F.col("barcode").startswith(GENERATED_BARCODE_PREFIX))
    pair = made.join(others, "barcode").orderBy(F.greatest("made", "other")).first()
    if pair is None:
        return None
    if pair["other"] is not None and pair["other"] > pair["made"]:
        return F.col("seq") == pair["other"]
    # The id stays free, so submissions without a barcode are refused until a sent barcode uses it.
    until = added.filter(F.col("_sent") & (F.col("seq") > pair["made"])).agg(F.min("seq")).first()[0]
    run = ~F.col("_sent") & (F.col("seq") >= pair["made"])
    return run if until is None else run & (F.col("seq") < until)


def added_products(products: DataFrame, validated: DataFrame) -> DataFrame:
    """Catalogue rows for the added submissions."""
    return add_products(products, validated).filter(F.col("reject_reason").isNull()).select(
        "id", "seq", "barcode", "name", "category", "buying_price", "selling_price", "quantity", "min_stock",
        "unit", "supplier", F.col("ts").alias("created_at"),
    )


SUPPLIER_FIELDS = ("name", "contact_person", "phone", "email", "address")


def supplier_edits(events: DataFrame) -> DataFrame:
    """Readable supplier edits with an integer id; absent fields are ''."""
    r = read_requests(events, {"id": TEXT, **{f: TEXT for f in SUPPLIER_FIELDS}}, "supplier_edits")
    b = F.col("_b")
    return (
        r.filter("_obj")
        .select("seq", parse_whole(b["id"]).alias("id"), *[F.coalesce(b[f], F.lit("")).alias(f) for f in SUPPLIER_FIELDS])
        .filter(F.col("id").isNotNull())
    )


def update_suppliers(suppliers: DataFrame, edits: DataFrame) -> DataFrame:
    """Suppliers after applying the latest edit per id.

    Names are checked on the final state, with every counted edit applied:
    an edit is refused when another supplier ends up with the same name.
    """
    latest = edits.groupBy("id").agg(F.max_by(F.struct(*SUPPLIER_FIELDS), "seq").alias("e"))
    j = suppliers.select("id", *SUPPLIER_FIELDS).join(latest, "id", "left")
    edited = F.col("e").isNotNull()
    j = j.withColumn("_final_name", F.when(edited, F.col("e.name")).otherwise(F.col("name")))
    holders = j.filter(F.col("_final_name").isNotNull()).groupBy("_final_name").agg(F.count(F.lit(1)).alias("_holders"))
    j = j.join(holders, "_final_name", "left")
    refused = edited & (F.col("_holders") > 1)
    change = F.when(refused, F.lit("refused")).when(edited, F.lit("edited")).otherwise(F.lit("none"))
    take = edited & ~refused
    return j.select(
        "id",
        *[F.when(take, F.col(f"e.{f}")).otherwise(F.col(f)).alias(f) for f in SUPPLIER_FIELDS],
        change.alias("change"),
    )


def _added(requests: DataFrame, stored: DataFrame, key: str, missing: str, taken: str) -> DataFrame:
    """Requests for new rows under a name of their own, each with its ``id`` or ``reject_reason``.

    The first request for a name that no stored row has gets it.  Ids continue
    above the stored ones, in request order.
    """
    named = F.col("_obj") & (F.coalesce(F.col(key), F.lit("")) != "")
    free = requests.where(named).groupBy(key).agg(F.min("seq").alias("seq")).join(stored.select(key), key, "left_anti")
    reason = (
        F.when(~F.col("_obj"), "bad_json").when(~named, missing).when(F.col("id").isNull(), taken)
    )
    return requests.join(assign_ids(free.select("seq"), stored), "seq", "left").withColumn("reject_reason", reason)


def add_suppliers(events: DataFrame, suppliers: DataFrame) -> DataFrame:
    """New suppliers from submitted forms, or why a form was refused."""
    details = ("contact_person", "phone", "email", "address")
    forms = read_requests(events, {name: TEXT for name in ("name", *details)}, "new_suppliers")
    forms = forms.select("seq", "_obj", "_b.*")
    decided = _added(forms, suppliers, "name", "missing_name", "name_taken")
    sent = [F.when(F.col("id").isNotNull(), F.coalesce(name, F.lit(""))).alias(name) for name in details]
    return decided.select("seq", "id", "name", *sent, "reject_reason")


def add_staff(events: DataFrame, staff: DataFrame) -> DataFrame:
    """New cashier accounts from submitted forms, or why a form was refused; no credentials are kept."""
    forms = read_requests(events, {"name": TEXT}, "new_staff").select("seq", "ts", "_obj", F.col("_b.name").alias("username"))
    decided = _added(forms, staff, "username", "missing_username", "username_taken")
    added = F.col("id").isNotNull()
    return decided.select(
        "seq", "id", "username", F.when(added, "cashier").alias("role"), F.when(added, F.col("username")).alias("full_name"),
        F.when(added, F.col("ts")).alias("created_at"), "reject_reason",
    )
