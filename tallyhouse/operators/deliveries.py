"""Deliveries: the delivery board."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import strict_iso_date, utc_date
from tallyhouse.functions.numbers import parse_whole
from tallyhouse.functions.ranking import assign_ids
from tallyhouse.functions.requests import TEXT, read_requests

DELIVERY_COLUMNS = ("id", "invoice_no", "delivery_address", "delivery_date", "status", "driver_name", "tracking_info")


def delivery_board(deliveries: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every delivery with its invoice's customer name, latest delivery date first.

    Only invoices named by some delivery are looked at; if several invoices
    share a number, the lowest id gives the name.
    """
    wanted = deliveries.select("invoice_no").filter(F.col("invoice_no").isNotNull()).distinct()
    names = (
        invoices.join(wanted, "invoice_no", "left_semi")
        .groupBy("invoice_no")
        .agg(F.min_by("customer_name", "id").alias("customer_name"))
    )
    return (
        deliveries.select(*DELIVERY_COLUMNS)
        .join(names, "invoice_no", "left")
        .select(*DELIVERY_COLUMNS, "customer_name")
        .orderBy(F.col("delivery_date").desc_nulls_last(), F.col("id").desc())
    )


def assignment_requests(events: DataFrame) -> DataFrame:
    """Readable delivery assignments that name an invoice and an address."""
    fields = {f: TEXT for f in ("invoice_no", "address", "driver", "tracking", "delivery_date")}
    r = read_requests(events, fields, "delivery_assignments")
    b = F.col("_b")
    date = F.when(b["delivery_date"].isNull(), utc_date("ts")).otherwise(strict_iso_date(b["delivery_date"]))
    return (
        r.filter("_obj")
        .select(
            "seq",
            b["invoice_no"].alias("invoice_no"),
            b["address"].alias("delivery_address"),
            F.coalesce(b["driver"], F.lit("")).alias("driver_name"),
            F.coalesce(b["tracking"], F.lit("")).alias("tracking_info"),
            date.alias("delivery_date"),
        )
        .filter(F.col("invoice_no").isNotNull() & F.col("delivery_address").isNotNull())
    )


def assign_deliveries(deliveries: DataFrame, requests: DataFrame) -> DataFrame:
    """The next deliveries table after upserting assignments by invoice number.

    The latest request per invoice number wins; matching rows keep their id
    and go back to ``pending``; unknown invoice numbers get new ids above
    the stored maximum, in request order.
    """
    fields = ("delivery_address", "delivery_date", "driver_name", "tracking_info")
    latest = requests.groupBy("invoice_no").agg(F.max_by(F.struct("seq", *fields), "seq").alias("a"))
    latest = latest.select("invoice_no", "a.*")
    existing = deliveries.select(*DELIVERY_COLUMNS).join(latest.withColumnsRenamed({f: f"_{f}" for f in fields}).drop("seq"), "invoice_no", "left")
    hit = F.col("_delivery_address").isNotNull()
    updated = existing.select(
        "id",
        "invoice_no",
        *[
            F.when(hit, F.col(f"_{f}")).otherwise(F.col(f)).alias(f) if f != "status" else F.when(hit, F.lit("pending")).otherwise(F.col("status")).alias("status")
            for f in ("delivery_address", "delivery_date", "status", "driver_name", "tracking_info")
        ],
    )
    known = deliveries.select("invoice_no").filter(F.col("invoice_no").isNotNull()).distinct()
    fresh = latest.join(known, "invoice_no", "left_anti")
    fresh = assign_ids(fresh, deliveries).select(
        "id", "invoice_no", "delivery_address", "delivery_date", F.lit("pending").alias("status"), "driver_name",
        "tracking_info",
    )
    return updated.unionByName(fresh)


def update_requests(events: DataFrame) -> DataFrame:
    """Readable delivery edits that carry a numeric id; absent text is ''."""
    fields = {f: TEXT for f in ("id", "address", "delivery_date", "driver", "tracking", "status")}
    r = read_requests(events, fields, "delivery_edits")
    b = F.col("_b")
    return (
        r.filter("_obj")
        .select(
            "seq",
            parse_whole(b["id"]).alias("id"),
            F.coalesce(b["address"], F.lit("")).alias("delivery_address"),
            strict_iso_date(F.coalesce(b["delivery_date"], F.lit(""))).alias("delivery_date"),
            F.coalesce(b["status"], F.lit("pending")).alias("status"),
            F.coalesce(b["driver"], F.lit("")).alias("driver_name"),
            F.coalesce(b["tracking"], F.lit("")).alias("tracking_info"),
        )
        .filter(F.col("id").isNotNull())
    )


def update_deliveries(deliveries: DataFrame, requests: DataFrame) -> DataFrame:
    """The next deliveries table after the latest edit per delivery id."""
    fields = ("delivery_address", "delivery_date", "status", "driver_name", "tracking_info")
    latest = requests.groupBy("id").agg(F.max_by(F.struct(*fields), "seq").alias("u"))
    j = deliveries.select(*DELIVERY_COLUMNS).join(latest, "id", "left")
    hit = F.col("u").isNotNull()
    return j.select(
        "id", "invoice_no", *[F.when(hit, F.col(f"u.{f}")).otherwise(F.col(f)).alias(f) for f in fields]
    )
