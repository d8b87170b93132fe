"""Small cases worked out by hand from the store's rules.

All names, phone numbers, barcodes and request bodies here are made up for
the tests, including the deliberately cut-short JSON bodies.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.operators import catalog, checkout, deliveries, intake, invoices
from tallyhouse.operators import reports
from tests.frames import events, table, ts

D = Decimal


def _sale_body(phone="0711000001", name="Ann", discount="42.10"):
    return {
        "cart": [
            {"id": "3", "name": "Tea", "quantity": 2, "price": 120.50, "total": 241.00},
            {"id": 9, "name": "Jam", "quantity": 3, "price": 60.00, "total": 180.00},
        ],
        "customer_name": name,
        "customer_phone": phone,
        "payment_method": "Cash",
        "discount": float(discount),
    }


def test_pricing_follows_the_stored_formula(spark):
    accepted = checkout.accepted_checkouts(events(spark, "checkout", [_sale_body()]))
    row = checkout.price_sales(accepted).collect()[0]
    assert (row.subtotal, row.discount, row.tax, row.net_amount, row.points) == (
        D("421.00"), D("42.100000"), D("67.360000"), D("446.260000"), 4
    )
    discounted = checkout.price_sales(accepted, tax_base="discounted").collect()[0]
    assert discounted.tax == D("60.624000")


def test_checkout_rejections_in_order(spark):
    bodies = [
        '{"cart": [{"id": 1, "quantity": 1, "total": 5}',  # made-up truncated body for the test
        {"cart": "not a list"},
        {"cart": [{"id": 1, "quantity": "2", "total": 5}]},
        {"cart": []},
        {"cart": [{"id": 1, "quantity": 1, "total": 5}], "payment_method": "MPESA", "customer_phone": " \t"},
        {"cart": [{"id": 1, "quantity": 1, "total": 5}], "payment_method": "mpesa"},
    ]
    out = checkout.parse_checkouts(events(spark, "checkout", bodies)).orderBy("seq").collect()
    assert [r.reject_reason for r in out] == [
        "bad_json", "bad_json", "bad_json", "empty_cart", "mpesa_without_phone", None
    ]
    assert out[5].customer_name == "" and out[5].payment_method == "mpesa" and out[5].subtotal == D("5.00")
    assert out[0].customer_name is None and out[0].username == "till1"


def test_till_receipt_prints_tax_on_the_discounted_subtotal(spark):
    inv = table(spark, "invoices", [{
        "id": 1, "invoice_no": "INV-20240105-0001", "customer_name": "", "customer_phone": None,
        "total_amount": D("421.00"), "discount": D("42.10"), "tax": D("67.36"), "net_amount": D("446.26"),
        "payment_method": "Cash", "cashier": "Till", "sale_date": ts("2024-01-05T10:00:00"),
    }])
    lines = table(spark, "invoice_lines", [
        {"id": 2, "invoice_no": "INV-20240105-0001", "product_id": 9, "product_name": "Jam", "quantity": 3,
         "unit_price": D("60.00"), "total": D("180.00")},
        {"id": 1, "invoice_no": "INV-20240105-0001", "product_id": 3, "product_name": "Tea", "quantity": 2,
         "unit_price": D("120.50"), "total": D("241.00")},
    ])
    till = invoices.till_receipts(inv, lines, header="H", footer="F").collect()[0].receipt.split("\n")
    assert till == [
        "H", "Invoice: INV-20240105-0001", "Cashier: Till", "Customer: Walk-in (—)", "Payment: Cash",
        "Tea x2 @ Ksh 120.50 = Ksh 241.00", "Jam x3 @ Ksh 60.00 = Ksh 180.00",
        "Subtotal: Ksh 421.00", "Discount: -Ksh 42.10", "Tax (16%): Ksh 60.62", "TOTAL: Ksh 446.26", "F",
    ]
    reprint = invoices.reprint_receipts(inv, lines, header="H", footer="F").collect()[0].receipt.split("\n")
    assert reprint[2] == "Customer:  (None)"
    assert reprint[3] == "Date: 2024-01-05 10:00:00"
    assert reprint[6] == "Tea x2 @ Ksh 120.5 = Ksh 241.0"
    assert reprint[-6:-2] == ["Subtotal: Ksh 421.0", "Discount: Ksh 42.1", "Tax: Ksh 67.36", "Total: Ksh 446.26"]


def test_new_and_known_members(spark):
    members = table(spark, "members", [{"customer_phone": "0700000001", "customer_name": "Old", "points": 10,
                                        "tier": "Bronze", "total_spent": D("50"), "joined_date": ts("2023-01-01T00:00:00")}])
    one = {"cart": [{"id": 1, "quantity": 1, "total": 199.00}], "customer_phone": "0799999999"}
    named = dict(one, customer_name="Later")
    known = {"cart": [{"id": 1, "quantity": 1, "total": 100.00}], "customer_phone": "0700000001",
             "customer_name": "Other"}
    accepted = checkout.accepted_checkouts(events(spark, "checkout", [one, named, known]))
    out = {r.customer_phone: r for r in checkout.accrue_loyalty(members, checkout.with_prices(accepted)).collect()}
    new = out["0799999999"]
    assert (new.customer_name, new.points, new.total_spent, new.is_new) == ("Guest", 2, D("230.840000"), True)
    old = out["0700000001"]
    assert (old.customer_name, old.points, old.total_spent, old.is_new) == ("Old", 11, D("166.000000"), False)


def test_cart_checks_each_add_alone(spark):
    products = table(spark, "products", [{"id": 1, "name": "Tea", "selling_price": D("1"), "quantity": 5}])
    bodies = [{"cart_id": 1, "action": "add", "product_id": 1, "price": 2.5, "qty": q} for q in (3, 3, 6, 0)]
    bodies += [{"cart_id": 2, "action": "add", "product_id": 1, "price": 2.5, "qty": 1},
               {"cart_id": 2, "action": "remove", "product_id": 1}]
    carts = checkout.cart_events(events(spark, "cart", bodies))
    out = checkout.build_carts(carts, products).collect()
    assert [(r.cart_id, r.quantity, r.total, r.first_seq) for r in out] == [(1, 6, D("15.00"), 1)]


def test_invoice_numbers_continue_and_are_never_cut(spark):
    inv = table(spark, "invoices", [{"id": 4, "invoice_no": "INV-20240105-9999", "sale_date": ts("2024-01-05T09:00:00")}])
    sale = {"cart": [{"id": 1, "quantity": 1, "total": 1}]}
    reqs = events(spark, "checkout", [sale, sale], times=["2024-01-05T10:00:00", "2024-01-06T10:00:00"])
    out = checkout.number_invoices(checkout.accepted_checkouts(reqs), inv).orderBy("seq").collect()
    assert [r.invoice_no for r in out] == ["INV-20240105-10000", "INV-20240106-0001"]
    ids = checkout.append_rows(checkout.accepted_checkouts(reqs), inv).orderBy("seq").collect()
    assert [r.id for r in ids] == [5, 6]


def test_invoice_numbers_follow_the_greatest_stored_one(spark):
    stored = [("INV-20240105-0007", "2024-01-04T22:30:00"), ("INV-20240105-0003", "2024-01-05T09:00:00"), (None, None),
              ("INV-20240105-9x", "2024-01-05T09:00:00"), ("INV-20240106-0002", "2024-01-05T22:00:00")]
    inv = table(spark, "invoices", [{"id": i, "invoice_no": no, "sale_date": when and ts(when)} for i, (no, when) in enumerate(stored)])
    sale = {"cart": [{"id": 1, "quantity": 1, "total": 1}]}
    reqs = events(spark, "checkout", [sale] * 3, times=["2024-01-05T10:00:00", "2024-01-05T11:00:00", "2024-01-06T10:00:00"])
    out = checkout.number_invoices(checkout.accepted_checkouts(reqs), inv).orderBy("seq").collect()
    assert [r.invoice_no for r in out] == ["INV-20240105-0008", "INV-20240105-0009", "INV-20240106-0003"]


def test_invoice_search_uses_like_wildcards(spark):
    inv = table(spark, "invoices", [{"id": i, "invoice_no": f"X{i}", "customer_name": n}
                                    for i, n in enumerate(["Ann", "AMN", "An", None])])
    assert sorted(r.customer_name for r in invoices.search_invoices(inv, "a_n").collect()) == ["AMN", "Ann"]
    assert invoices.search_invoices(inv, "").count() == 4


def test_product_validation_order(spark):
    out = intake.validate_products(events(spark, "product_add", [
        {"name": "A", "selling_price": "5", "buying_price": "-1", "quantity": "x"},
        {"name": "B", "selling_price": "5", "buying_price": ""},
        {"name": "C", "selling_price": " 1e1 ", "buying_price": "-0", "quantity": "+3"},
        {"selling_price": "5"},
    ])).orderBy("seq").collect()
    assert [r.reject_reason for r in out] == ["buying_price_negative", "invalid_number", None, "missing_field"]
    c = out[2]
    assert (c.selling_price, c.buying_price, c.quantity, c.min_stock, c.unit, c.category) == (
        D("10.00"), D("0.00"), 3, 5, "pcs", ""
    )


def test_empty_store_dashboard(spark):
    empty = {n: table(spark, n, []) for n in ("products", "invoices", "invoice_lines", "expenses")}
    ret = spark.createDataFrame([], "seq bigint, ts timestamp, invoice string")
    row = reports.dashboard(empty["products"], empty["invoices"], empty["invoice_lines"], empty["expenses"], ret,
                            dt.date(2024, 1, 5)).collect()
    assert len(row) == 1
    r = row[0]
    assert (r.total_products, r.low_stock, r.today_sales, r.today_transactions, r.total_revenue, r.month_expenses,
            r.returns_today, r.top_product, r.top_qty) == (0, 0, D("0"), 0, D("0"), D("0"), 0, "None", 0)


def test_delivery_reassignment_resets_status(spark):
    dels = table(spark, "deliveries", [{"id": 4, "invoice_no": "INV-9", "status": "delivered", "delivery_address": "x"}])
    reqs = deliveries.assignment_requests(events(spark, "delivery_assign", [
        {"invoice_no": "INV-9", "address": "New", "delivery_date": "2024-02-30"},
        {"invoice_no": "INV-10", "address": "Other"},
    ]))
    out = {r.invoice_no: r for r in deliveries.assign_deliveries(dels, reqs).collect()}
    assert (out["INV-9"].id, out["INV-9"].status, out["INV-9"].delivery_date, out["INV-9"].driver_name) == (
        4, "pending", None, ""
    )
    assert (out["INV-10"].id, out["INV-10"].delivery_date) == (5, dt.date(2024, 1, 5))


def test_customer_spend_keeps_pairs(spark):
    inv = table(spark, "invoices", [
        {"id": 1, "customer_name": "Ann", "customer_phone": "1", "net_amount": D("5")},
        {"id": 2, "customer_name": "Ann", "customer_phone": "2", "net_amount": D("7")},
        {"id": 3, "customer_name": "", "customer_phone": "2", "net_amount": D("9")},
    ])
    out = reports.customer_spend(inv).collect()
    assert [(r.customer_phone, r.visits) for r in out] == [("2", 1), ("1", 1)]


def test_search_products_is_literal(spark):
    products = table(spark, "products", [
        {"id": 1, "name": "50% Juice", "selling_price": D("18.20"), "quantity": 1},
        {"id": 2, "name": "Jam", "selling_price": D("100.00"), "quantity": 0},
    ])
    assert [r.id for r in catalog.search_products(products, "0%").collect()] == [1]
    labels = {r.id: r.label for r in catalog.search_products(products, "", on="label").collect()}
    assert labels == {1: "50% Juice - Ksh 18.2", 2: "Jam - Ksh 100.0"}


def test_key_checks_keep_one_holder_per_key(spark):
    from tallyhouse.sources.maintenance import key_status

    products = table(spark, "products", [
        {"id": 1, "barcode": "A", "name": "x", "selling_price": D("1")},
        {"id": 1, "barcode": "A", "name": "x", "selling_price": D("1")},   # identical copy
        {"id": 2, "barcode": "A", "name": "y", "selling_price": D("1")},   # loses the barcode to id 1
        {"id": 3, "barcode": None, "name": "z", "selling_price": D("1")},
        {"id": 4, "barcode": "B", "name": "p", "selling_price": D("1")},
        {"id": 4, "barcode": "C", "name": "q", "selling_price": D("1")},   # same id, different row
        {"id": None, "barcode": "D", "name": "r", "selling_price": D("1")},
    ])
    got = sorted(((r.id, r.barcode, r.key_status) for r in key_status(products, "products").collect()), key=repr)
    assert got == sorted([
        (1, "A", "clean"), (1, "A", "duplicate_key"), (2, "A", "duplicate_key"), (3, None, "clean"),
        (4, "B", "duplicate_key"), (4, "C", "duplicate_key"), (None, "D", "null_key"),
    ], key=repr)
    ev = events(spark, "scan", [{"barcode": "A"}, {"barcode": "B"}])
    copies = ev.unionByName(ev.filter("seq = 1"))
    statuses = sorted((r.seq, r.key_status) for r in key_status(copies, "store_events").collect())
    assert statuses == [(1, "clean"), (1, "repeat"), (2, "clean")]


def test_staff_without_a_role_sell_as_cashiers(spark):
    staff = table(spark, "staff", [{"id": 7, "username": "n", "role": None, "full_name": "No Role"}])
    shifts_table = table(spark, "shifts", [{"id": 3, "user_id": 7, "cashier_name": "Till 3",
                                            "start_time": ts("2024-01-05T08:00:00"), "end_time": None}])
    sale = {"cart": [{"id": 1, "quantity": 1, "total": 1}]}
    reqs = events(spark, "checkout", [sale, sale], user_id=7, times=["2024-01-05T07:00:00", "2024-01-05T09:00:00"])
    reqs = reqs.unionByName(events(spark, "checkout", [sale], start_seq=5, user_id=99))
    out = checkout.attribute_shifts(checkout.accepted_checkouts(reqs), staff, shifts_table).orderBy("seq").collect()
    assert [(r.shift_id, r.cashier, r.reject_reason) for r in out] == [
        (None, None, "no_shift"), (3, "Till 3", None), (None, None, "unknown_user")
    ]
