"""The checkout: parsing till requests, pricing, numbering and attribution.

A checkout request is a ``store_events`` row of kind ``checkout`` whose JSON
body carries the cart and the customer.  The server trusts the amounts the
till sends: line totals and the discount are taken as sent.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.joins import attach_scalars, look_up, null_safe_join
from tallyhouse.functions.numbers import WIDE_DECIMAL, is_finite, parse_whole, strip_ws
from tallyhouse.functions.ranking import assign_ids
from tallyhouse.functions.requests import (
    CART_IS_ARRAY_FIELDS,
    CHECKOUT_AMOUNT_FIELDS,
    CHECKOUT_FIELDS,
    EXACT,
    TEXT,
    is_json_object,
    parse_body,
    parsed_once,
    read_requests,
)
from tallyhouse.operators.numbering import last_invoice_numbers, number_per_day

# Store rules: 16% tax, 1 loyalty point per 100 of subtotal, Cash when no
# payment method is sent, and the mobile-money method that needs a phone.
TAX_RATE = Decimal("0.16")
POINTS_RATE = Decimal("0.01")
DEFAULT_PAYMENT = "Cash"
MPESA = "MPESA"
PRICE = "decimal(18,2)"
AMOUNT = "decimal(18,6)"


def _zero() -> Column:
    return F.lit(0).cast(WIDE_DECIMAL)


def read_checkout_bodies(events: DataFrame) -> DataFrame:
    """Checkout requests with their bodies read: shape, exact amounts and raw cart."""
    parsed = events.select(
        "seq",
        "ts",
        "user_id",
        "username",
        is_json_object("body").alias("_obj"),
        parse_body("body", CHECKOUT_FIELDS).alias("_b"),
        parse_body("body", CHECKOUT_AMOUNT_FIELDS).alias("_exact"),
        parse_body("body", CART_IS_ARRAY_FIELDS)["cart"].alias("_raw_cart"),
    )
    return parsed_once(parsed, "checkout_requests")


def checkout_requests(events: DataFrame) -> DataFrame:
    """Every checkout request with its verdict and, when accepted, its items.

    Columns: seq, ts, user_id, username, customer_name, customer_phone,
    payment_method, discount, lines, subtotal, items, reject_reason.

    A checkout is refused as ``out_of_range`` when a column of the invoice or
    its lines cannot hold one of its numbers, the tax and net amount included.
    """
    r = read_checkout_bodies(events)
    cart, amounts, exact_discount = F.col("_b.cart"), F.col("_exact.cart"), F.col("_exact.discount")
    bad_item = F.exists(cart, lambda x: x.isNull() | ~is_finite(x["quantity"]) | ~is_finite(x["total"]))

    def held(number: Column, places: int, kind: str) -> Column:
        return F.round(number, places).try_cast(kind)

    def unheld(x: Column, exact: Column) -> Column:
        """Whether a line of the invoice could not hold a number of the item."""
        return (
            exact["quantity"].try_cast("bigint").isNull()
            | held(exact["total"], 2, PRICE).isNull()
            | (is_finite(x["price"]) & held(exact["price"], 2, PRICE).isNull())
        )

    large_item = F.exists(F.zip_with(cart, amounts, unheld), lambda x: x)
    bad_json = ~F.col("_obj") | F.col("_raw_cart").isNull() | cart.isNull() | bad_item
    method = F.coalesce(F.col("_b.payment_method"), F.lit(DEFAULT_PAYMENT))
    phone = F.coalesce(F.col("_b.customer_phone"), F.lit(""))
    subtotal = F.aggregate(
        amounts, _zero(), lambda acc, x: (acc + F.coalesce(x["total"], _zero())).try_cast(WIDE_DECIMAL)
    )
    total = held(subtotal, 2, PRICE)
    discount = held(F.when(F.col("_b.discount").isNull(), _zero()).otherwise(exact_discount), 6, AMOUNT)
    tax = held(F.lit(TAX_RATE) * total, 6, AMOUNT)
    large_sale = (total - discount + tax).try_cast(AMOUNT).isNull()
    reason = (
        F.when(bad_json, F.lit("bad_json"))
        .when(F.size("_raw_cart") == 0, F.lit("empty_cart"))
        .when((method == F.lit(MPESA)) & (strip_ws(phone) == ""), F.lit("mpesa_without_phone"))
        .when(large_item | large_sale, F.lit("out_of_range"))
    )
    items = F.transform(
        cart,
        lambda x, i: F.struct(
            i.cast("int").alias("position"),
            parse_whole(x["id"]).alias("product_id"),
            x["name"].alias("name"),
            amounts[i]["quantity"].try_cast("bigint").alias("quantity"),
            held(amounts[i]["price"], 2, PRICE).alias("price"),
            held(amounts[i]["total"], 2, PRICE).alias("total"),
        ),
    )
    ok = F.col("reject_reason").isNull()
    verdict = r.withColumn("reject_reason", reason)
    return verdict.select(
        "seq",
        "ts",
        "user_id",
        "username",
        F.when(ok, F.coalesce(F.col("_b.customer_name"), F.lit(""))).alias("customer_name"),
        F.when(ok, phone).alias("customer_phone"),
        F.when(ok, method).alias("payment_method"),
        F.when(ok, discount).alias("discount"),
        F.when(ok, F.size(cart)).cast("bigint").alias("lines"),
        F.when(ok, total).alias("subtotal"),
        F.when(ok, items).alias("items"),
        "reject_reason",
    )


def parse_checkouts(events: DataFrame) -> DataFrame:
    """One row per checkout request: parsed header fields or a reject reason."""
    return checkout_requests(events).select(
        "seq", "ts", "username", "customer_name", "customer_phone", "payment_method",
        "discount", "lines", "subtotal", "reject_reason",
    )


def accepted_checkouts(events: DataFrame) -> DataFrame:
    return checkout_requests(events).filter(F.col("reject_reason").isNull()).drop("reject_reason")


def checkout_lines(checkouts: DataFrame) -> DataFrame:
    """One row per cart item of the given (accepted) checkouts."""
    return checkouts.select("seq", F.explode("items").alias("item")).select(
        "seq", "item.position", "item.product_id", "item.name", "item.quantity", "item.price", "item.total"
    )


def with_prices(
    checkouts: DataFrame, tax_rate: Decimal = TAX_RATE, tax_base: str = "gross", points_rate: Decimal = POINTS_RATE
) -> DataFrame:
    """Add ``tax``, ``net_amount`` and ``points`` to accepted checkouts.

    Tax is on the gross subtotal (``tax_base='gross'``, what the store
    stores) or on the subtotal after discount (``'discounted'``).  Points
    are 1% of the subtotal truncated toward zero, and none without a phone.
    Checkouts that carry a ``discount_pct`` column instead of an amount, as
    the till's percentage field does, get ``discount = subtotal × pct / 100``
    rounded half up to six places.
    """
    if tax_base not in ("gross", "discounted"):
        raise ValueError(f"unknown tax base: {tax_base!r}")
    if "discount_pct" in checkouts.columns:
        from_pct = F.round(F.col("subtotal") * F.col("discount_pct") / F.lit(100), 6)
        amount = F.col("discount") if "discount" in checkouts.columns else F.lit(None)
        checkouts = checkouts.withColumn("discount", F.coalesce(amount, from_pct).cast("decimal(18,6)"))
    rate = F.lit(Decimal(str(tax_rate)))
    base = F.col("subtotal") if tax_base == "gross" else F.col("subtotal") - F.col("discount")
    tax = F.round(rate * base, 6).cast("decimal(18,6)")
    points = F.when(F.col("customer_phone") == "", F.lit(0)).otherwise(
        (F.col("subtotal") * F.lit(Decimal(str(points_rate)))).cast("bigint")
    )
    return checkouts.withColumns(
        {
            "tax": tax,
            "net_amount": F.round(F.col("subtotal") - F.col("discount") + tax, 6).cast("decimal(18,6)"),
            "points": points.cast("bigint"),
        }
    )


def price_sales(
    checkouts: DataFrame, tax_rate: Decimal = TAX_RATE, tax_base: str = "gross", points_rate: Decimal = POINTS_RATE
) -> DataFrame:
    """Subtotal, discount, tax, net amount and loyalty points per accepted checkout."""
    priced = with_prices(checkouts, tax_rate, tax_base, points_rate)
    return priced.select("seq", "subtotal", "discount", "tax", "net_amount", "points")


def with_invoice_numbers(checkouts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add ``invoice_no`` (``INV-yyyyMMdd-NNNN``) to accepted checkouts, keeping every column."""
    reqs = checkouts.withColumn("day", utc_date("ts"))
    return number_per_day(reqs, last_invoice_numbers(invoices), "INV", "invoice_no").drop("day")


def number_invoices(checkouts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoice numbers ``INV-yyyyMMdd-NNNN`` for accepted checkouts."""
    return with_invoice_numbers(checkouts.select("seq", "ts"), invoices).select("seq", "invoice_no")


def append_rows(checkouts: DataFrame, invoices: DataFrame) -> DataFrame:
    """New invoice rows: ids above the stored maximum and column defaults."""
    with_ids = assign_ids(checkouts.select("seq", "ts"), invoices)
    return with_ids.select(
        "seq",
        "id",
        F.lit(1).cast("bigint").alias("branch_id"),
        F.lit(None).cast("decimal(18,2)").alias("cash_tendered"),
        F.lit(None).cast("decimal(18,2)").alias("change_given"),
        F.col("ts").alias("sale_date"),
    )


def attribute_shifts(checkouts: DataFrame, staff: DataFrame, shifts: DataFrame) -> DataFrame:
    """The seller's role, shift and display name for each accepted checkout.

    A cashier's sale takes the open shift with the latest start (then the
    highest id); an admin's sale carries no shift.  Shifts are matched to
    sales through the UTC days they span, so each sale meets only the shifts
    of its seller on its own day instead of every shift of that seller.
    """
    users = staff.select(F.col("id").alias("user_id"), "role", "full_name", F.lit(True).alias("_known"))
    sales = checkouts.select("seq", "ts", "user_id").join(users, "user_id", "left")

    horizon = checkouts.agg(F.max(utc_date("ts")).alias("_horizon"))
    first_day = utc_date("start_time")
    last_day = F.coalesce(utc_date("end_time"), F.col("_horizon"))
    spans = attach_scalars(
        shifts.filter(F.col("start_time").isNotNull()).select(
            F.col("id").alias("shift_id"), "user_id", "cashier_name", "start_time", "end_time"
        ),
        horizon,
    ).withColumn(
        "day",
        F.explode(
            F.when(last_day >= first_day, F.sequence(first_day, last_day)).otherwise(F.array().cast("array<date>"))
        ),
    ).drop("_horizon")

    is_cashier = F.col("_known").isNotNull() & ~F.coalesce(F.col("role") == "admin", F.lit(False))
    cashier_sales = sales.filter(is_cashier).select(
        "seq", "ts", "user_id", utc_date("ts").alias("day")
    )
    open_at_sale = (
        cashier_sales.join(spans, ["user_id", "day"], "inner")
        .filter((F.col("start_time") <= F.col("ts")) & (F.col("end_time").isNull() | (F.col("ts") < F.col("end_time"))))
        .groupBy("seq")
        .agg(
            F.max_by(F.struct("shift_id", "cashier_name"), F.struct("start_time", "shift_id")).alias("shift")
        )
    )
    joined = sales.join(open_at_sale, "seq", "left")
    is_admin = F.coalesce(F.col("role") == "admin", F.lit(False))
    unknown = F.col("_known").isNull()
    no_shift = ~unknown & ~is_admin & F.col("shift").isNull()
    return joined.select(
        "seq",
        "role",
        F.when(~unknown & ~is_admin, F.col("shift.shift_id")).cast("bigint").alias("shift_id"),
        F.when(is_admin, F.col("full_name")).when(~unknown, F.col("shift.cashier_name")).alias("cashier"),
        F.when(unknown, F.lit("unknown_user")).when(no_shift, F.lit("no_shift")).alias("reject_reason"),
    )


def counted_for_stock(events: DataFrame) -> DataFrame:
    """Checkouts whose lines leave the shelf: a readable body with a non-empty
    cart that is not an MPESA sale without a phone."""
    r = read_checkout_bodies(events)
    method = F.coalesce(F.col("_b.payment_method"), F.lit(DEFAULT_PAYMENT))
    phone = F.coalesce(F.col("_b.customer_phone"), F.lit(""))
    counted = (
        F.col("_obj")
        & F.col("_raw_cart").isNotNull()
        & (F.size("_raw_cart") > 0)
        & ~((method == F.lit(MPESA)) & (strip_ws(phone) == ""))
    )
    return r.filter(counted).select(
        "seq", F.explode(F.arrays_zip(F.col("_b.cart").alias("item"), F.col("_exact.cart").alias("exact"))).alias("_i")
    ).select(
        "seq",
        parse_whole(F.col("_i.item.id")).alias("product_id"),
        F.when(is_finite(F.col("_i.item.quantity")), F.col("_i.exact.quantity")).alias("quantity"),
    )


def deduct_stock(events: DataFrame, products: DataFrame) -> DataFrame:
    """Product stock after subtracting what counted checkouts sold.

    Sold quantities are summed per product before meeting the catalogue,
    so a product on a large share of all lines is reduced map-side.  Stock
    that its column cannot hold becomes null.
    """
    sold = (
        counted_for_stock(events)
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("sold"))
    )
    joined = products.select("id", "quantity").join(
        sold.withColumnRenamed("product_id", "id"), "id", "left"
    )
    s = F.coalesce(F.col("sold"), F.lit(0))
    return joined.select("id", s.try_cast("bigint").alias("sold"), (F.col("quantity") - s).try_cast("bigint").alias("quantity"))


def resolve_customer_names(events: DataFrame, members: DataFrame) -> DataFrame:
    """The customer name the till shows: a member's name replaces the entered one."""
    r = read_requests(events, {"customer_name": TEXT, "customer_phone": TEXT}, "checkout_customers")
    reqs = r.filter("_obj").select(
        "seq",
        F.coalesce(F.col("_b.customer_phone"), F.lit("")).alias("customer_phone"),
        F.coalesce(F.col("_b.customer_name"), F.lit("")).alias("entered_name"),
    )
    known = members.filter(F.col("customer_phone") != "").select(
        "customer_phone", F.col("customer_name").alias("member_name"), F.lit(True).alias("member")
    )
    joined = look_up(reqs, known, "customer_phone", F.col("customer_phone") != "", "seq")
    member = F.coalesce(F.col("member"), F.lit(False))
    return joined.select(
        "seq",
        "customer_phone",
        F.when(member, F.col("member_name")).otherwise(F.col("entered_name")).alias("customer_name"),
        member.alias("member"),
    )


def accrue_loyalty(members: DataFrame, sales: DataFrame) -> DataFrame:
    """The next members table after crediting points and spend from sales.

    ``sales`` are priced checkouts (``seq``, ``ts``, ``customer_phone``,
    ``customer_name``, ``points``, ``net_amount``).  A phone that is not yet
    a member is enrolled at its first sale, under that sale's name (or
    ``Guest``), without that first sale's spend.  Sales are summed per phone
    before the join, so a house account used on many sales is reduced
    map-side.
    """
    per_phone = (
        sales.filter(F.col("customer_phone") != "")
        .groupBy("customer_phone")
        .agg(
            F.sum("points").alias("_points"),
            F.sum("net_amount").alias("_net"),
            F.min_by(F.struct("customer_name", "net_amount", "ts"), "seq").alias("_first"),
        )
    )
    current = members.withColumn("_member", F.lit(True))
    j = current.join(per_phone, "customer_phone", "full_outer")
    is_member = F.coalesce(F.col("_member"), F.lit(False))
    first_name = F.col("_first.customer_name")
    new_name = F.when(first_name.isNull() | (first_name == ""), F.lit("Guest")).otherwise(first_name)
    added_points = F.coalesce(F.col("_points"), F.lit(0))
    added_net = F.coalesce(F.col("_net"), F.lit(0))
    return j.select(
        "customer_phone",
        F.when(is_member, F.col("customer_name")).otherwise(new_name).alias("customer_name"),
        F.when(is_member, F.col("points") + added_points).otherwise(added_points).cast("bigint").alias("points"),
        F.when(is_member, F.col("tier")).otherwise(F.lit("Bronze")).alias("tier"),
        F.when(is_member, F.col("total_spent") + added_net)
        .otherwise(added_net - F.col("_first.net_amount"))
        .cast("decimal(38,6)")
        .alias("total_spent"),
        F.when(is_member, F.col("joined_date")).otherwise(F.col("_first.ts")).alias("joined_date"),
        (~is_member).alias("is_new"),
    )


def cart_events(events: DataFrame) -> DataFrame:
    """Cart add/remove requests with readable bodies."""
    fields = {"cart_id": TEXT, "action": TEXT, "product_id": TEXT, "price": EXACT, "qty": TEXT}
    r = read_requests(events, fields, "cart_requests")
    return r.filter("_obj").select(
        "seq",
        "ts",
        parse_whole(F.col("_b.cart_id")).alias("cart_id"),
        F.col("_b.action").alias("action"),
        parse_whole(F.col("_b.product_id")).alias("product_id"),
        F.col("_b.price").alias("price"),
        parse_whole(F.col("_b.qty")).alias("qty"),
    )


def build_carts(carts: DataFrame, products: DataFrame, check_stock: bool = True) -> DataFrame:
    """Cart lines from add and remove requests.

    An add counts when its quantity is positive and, with ``check_stock``,
    within the product's current stock (each add on its own).  A remove
    discards that product's earlier adds in that cart.
    """
    keys = ["cart_id", "product_id"]
    removes = (
        carts.filter(F.col("action") == "remove").groupBy(*keys).agg(F.max("seq").alias("_last_remove"))
    )
    adds = carts.filter((F.col("action") == "add") & (F.col("qty") > 0))
    if check_stock:
        stock = products.select(F.col("id").alias("product_id"), F.col("quantity").alias("_stock"))
        adds = adds.join(stock, "product_id", "inner").filter(F.col("qty") <= F.col("_stock")).drop("_stock")
    kept = null_safe_join(adds, removes, keys, "left").filter(
        F.col("_last_remove").isNull() | (F.col("seq") > F.col("_last_remove"))
    )
    lines = kept.groupBy(*keys).agg(
        F.sum("qty").alias("quantity"),
        F.min_by("price", "seq").alias("price"),
        F.min("seq").alias("first_seq"),
    )
    price = F.round(F.col("price"), 2).cast("decimal(18,2)")
    return lines.select(
        "cart_id",
        "product_id",
        F.col("quantity").cast("bigint").alias("quantity"),
        price.alias("price"),
        F.round(price * F.col("quantity"), 2).cast("decimal(18,2)").alias("total"),
        F.col("first_seq").cast("bigint").alias("first_seq"),
    )


def resolve_barcodes(scans: DataFrame, products: DataFrame) -> DataFrame:
    """Scanned barcodes looked up among products in stock (exact text)."""
    r = read_requests(scans, {"barcode": TEXT}, "scans")
    reqs = r.filter("_obj").select("seq", F.col("_b.barcode").alias("barcode"))
    in_stock = (
        products.filter((F.col("quantity") > 0) & F.col("barcode").isNotNull())
        .groupBy("barcode")
        .agg(F.min_by(F.struct("id", "name", F.col("selling_price").alias("price"), F.col("quantity").alias("stock")), "id").alias("p"))
    )
    joined = reqs.join(in_stock, "barcode", "left")
    return joined.select(
        "seq",
        "barcode",
        F.col("p").isNotNull().alias("found"),
        F.col("p.id").alias("id"),
        F.col("p.name").alias("name"),
        F.col("p.price").alias("price"),
        F.col("p.stock").alias("stock"),
    )
