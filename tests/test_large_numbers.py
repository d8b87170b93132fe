"""One unusable request is refused with a reason and the others go through.

All bodies here are made up for the tests, the malformed ones included.
"""

from decimal import Decimal

from tallyhouse.operators import checkout, expenses, intake
from tests.frames import events, table


def _cart(quantity="1", total="5", price="5", rest=""):
    return f'{{"cart": [{{"id": 1, "quantity": {quantity}, "price": {price}, "total": {total}}}]{rest}}}'


def test_checkouts(spark):
    cases = [
        (_cart(), None),
        (_cart() + " xyz", "bad_json"),
        (_cart() + "] x", "bad_json"),
        (_cart(quantity='"NaN"'), "bad_json"),
        (_cart(total='"Infinity"'), "bad_json"),
        (_cart(total="1e17"), "out_of_range"),
        (_cart(total="1e40"), "out_of_range"),
        (_cart(quantity="1e30"), "out_of_range"),
        (_cart(price="1e30"), "out_of_range"),
        (_cart(rest=', "discount": 1e13'), "out_of_range"),
        (_cart(rest=', "discount": 1e40'), "out_of_range"),
        (_cart(price='"NaN"'), None),
        (_cart(total="1e12"), "out_of_range"),
        (_cart(quantity="9223372036854775808"), "out_of_range"),
    ]
    requests = events(spark, "checkout", [body for body, _ in cases])
    got = checkout.parse_checkouts(requests).orderBy("seq").collect()
    assert [r.reject_reason for r in got] == [reason for _, reason in cases]
    accepted = checkout.accepted_checkouts(requests)
    assert [r.subtotal for r in checkout.price_sales(accepted).collect()] == [Decimal("5.00")] * 2
    assert [r.total for r in checkout.checkout_lines(accepted).collect()] == [Decimal("5.00")] * 2


def test_large_sales_that_fit_their_columns(spark):
    bodies = [_cart(total="200000000000.00", price="200000000000.00"), _cart(quantity="900000000000000001"), _cart(quantity="9000000000000000000")]
    requests = events(spark, "checkout", bodies)
    sales = checkout.with_prices(checkout.accepted_checkouts(requests)).orderBy("seq").collect()
    assert [r.net_amount for r in sales] == [Decimal("232000000000"), Decimal("5.8"), Decimal("5.8")]
    assert [r["items"][0].quantity for r in sales] == [1, 900000000000000001, 9000000000000000000]
    stock = table(spark, "products", [{"id": 1, "name": "Tea", "quantity": 4}])
    assert checkout.deduct_stock(requests.where("seq < 3"), stock).collect()[0].sold == 900000000000000002
    # together they pass what the column can hold
    assert checkout.deduct_stock(requests, stock).collect()[0].quantity is None


def test_expenses(spark):
    cases = [("1e3", None), ("1e17", "out_of_range"), ("1e40", "out_of_range"), ("-1e40", "negative_amount"),
             ("nan", "invalid_amount"), ("-0", None), ("999999999999999.994", None)]
    got = expenses.expense_requests(events(spark, "expense", [{"amount": a} for a, _ in cases])).orderBy("seq").collect()
    assert [r.reject_reason for r in got] == [reason for _, reason in cases]
    assert [r.amount for r in got if r.amount is not None] == [Decimal("1000"), 0, Decimal("999999999999999.99")]


def test_new_products(spark):
    cases = [("1e17", "out_of_range"), ("-1e50", "selling_price_negative"), ("inf", "invalid_number"), ("2.345", None)]
    bodies = [{"name": "Tea", "selling_price": price} for price, _ in cases]
    got = intake.validate_products(events(spark, "product_add", bodies)).orderBy("seq").collect()
    assert [r.reject_reason for r in got] == [reason for _, reason in cases]
    assert got[-1].selling_price == Decimal("2.35")
