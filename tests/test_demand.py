"""Forecasts, purchase orders, baskets, retention and repeated sales on hand-made tables."""

import pytest

from tallyhouse.operators import books, demand
from tallyhouse.plans import demand as jobs
from tests.conftest import data_root
from tests.frames import money, table, ts


def _sale(i: int, when: str | None, **more) -> dict:
    return {"id": i, "invoice_no": f"INV-{i}", "sale_date": ts(when) if when else None, **more}


def _line(i: int, sale: int, product: int | None, quantity: int | None = 1, total: str = "10") -> dict:
    return {"id": i, "invoice_no": f"INV-{sale}", "product_id": product, "quantity": quantity, "total": money(total)}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_period(spark, folder):
    missed = jobs.forecast_error(spark, data_root(folder)).first()
    assert missed.forecast_missed <= 0.9 * missed.previous_missed


def test_forecast_uses_no_later_sales(spark):
    products = table(spark, "products", [{"id": i} for i in (1, 2, 3)])
    past = [_sale(1, "2026-01-05T00:00:00"), _sale(2, "2026-01-31T23:59:59"), _sale(3, None)]
    later = [_sale(4, "2026-02-01T00:00:00"), _sale(5, "2026-02-28T23:59:59"), _sale(6, "2026-03-01T00:00:00")]
    lines = table(spark, "invoice_lines", [
        _line(1, 1, 1, 4), _line(2, 2, 1, None), _line(3, 3, 1, 9), _line(4, 4, 1, 5), _line(5, 5, 2, 7), _line(6, 6, 1, 100),
    ])

    def forecast(sales):
        found = demand.forecast_demand(table(spark, "invoices", sales), lines, products, "2026-01-31")
        return {r.product_id: (r.forecast, r.actual, r.previous) for r in found.collect()}

    with_later, without = forecast(past + later), forecast(past)
    assert with_later == {1: (4.0, 5, 4), 2: (0.0, 7, 0), 3: (0.0, 0, 0)}
    assert {k: v[0] for k, v in without.items()} == {k: v[0] for k, v in with_later.items()}


def test_orders_cover_minimum_and_sales(spark):
    products = table(spark, "products", [
        {"id": 1, "quantity": -2, "min_stock": 5, "supplier": " fresh FOODS\t", "buying_price": money("1.50")},
        {"id": 2, "quantity": 9, "min_stock": 4, "supplier": "Fresh Foods"},
        {"id": 3, "quantity": None, "min_stock": 1, "supplier": " "},
    ])
    suppliers = table(spark, "suppliers", [{"id": 8, "name": "Fresh Foods"}, {"id": 7, "name": "FRESH foods "}, {"id": 1, "name": ""}])
    sales = table(spark, "invoices", [_sale(1, "2026-06-30T23:00:00"), _sale(2, "2026-06-02T23:00:00")])
    lines = table(spark, "invoice_lines", [_line(1, 1, 1, 3), _line(2, 1, 2, 5), _line(3, 2, 2, 50)])
    orders = demand.purchase_orders(products, suppliers, sales, lines, "2026-06-30").cache()
    assert sorted(tuple(r) for r in orders.collect()) == [(1, 7, 3, 10, money("15.00")), (3, None, 0, 1, None)]
    assert [tuple(r) for r in demand.order_totals(orders).collect()] == [(7, 1, 10, money("15.00"), 0)]


def test_pairs_of_a_basket_count_once(spark):
    products = table(spark, "products", [{"id": i} for i in (1, 2, 3)])
    lines = table(spark, "invoice_lines", [
        _line(1, 1, 2), _line(2, 1, 1), _line(3, 1, 1), _line(4, 1, 99), _line(5, 2, 1), _line(6, 3, 3), _line(7, 4, 99), _line(8, 4, None),
        {"id": 9, "product_id": 3}, {"id": 10, "product_id": 1},
    ])
    found = [tuple(r) for r in demand.bought_together(lines, products).collect()]
    assert found == [(1, 2, 1, 1 / 3, 0.5, 1.0, 0.5 / (1 / 3))]
    assert demand.bought_together(lines, products, "0.34").count() == 0


def test_a_third_equal_sale_names_the_second(spark):
    sales = table(spark, "invoices", [
        _sale(1, "2026-01-01T10:00:00"), _sale(2, "2026-01-01T10:08:00"), _sale(3, "2026-01-01T10:16:00"),
        _sale(4, "2026-01-01T10:26:01"), _sale(5, "2026-01-01T10:17:00"), _sale(6, "2026-01-01T10:17:00"),
    ])
    goods = [(i, p) for i in (1, 2, 3, 4) for p in (1, None, 1)] + [(5, 1), (5, None)]
    lines = table(spark, "invoice_lines", [_line(k, i, p) for k, (i, p) in enumerate(goods)])
    assert sorted(tuple(r) for r in books.double_sales(sales, lines).collect()) == [(2, 1, 480, None), (3, 2, 480, None)]
