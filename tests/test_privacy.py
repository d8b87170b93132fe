"""Copies without customers: tokens, blanked names, and request bodies."""

import hashlib
import hmac
import json

import pytest

from tallyhouse.operators import privacy
from tallyhouse.plans.privacy import CUSTOMER_TABLES, pseudonymize_customers
from tallyhouse.session import run_folder
from tallyhouse.sources.tables import scan_table
from tests.conftest import data_root
from tests.frames import events, table


def _token(phone: str, secret: str) -> str:
    return hmac.new(secret.encode(), phone.encode(), hashlib.sha256).hexdigest()


@pytest.mark.parametrize("secret", ["s", "é" * 50])
def test_tokens_are_keyed_and_exact(spark, secret):
    # Made-up phones.
    phones = ["0700000001", " 0700000001", "07é", "", None]
    rows = table(spark, "invoices", [{"id": i, "customer_phone": phone} for i, phone in enumerate(phones)])
    found = [r.customer_phone for r in privacy.pseudonymize("invoices", rows, secret).orderBy("id").collect()]
    assert found == [*[_token(phone, secret) for phone in phones[:3]], "", None]


def test_bodies_keep_all_else(spark):
    # Made-up requests.
    cart = [{"id": "7", "name": "Milk \"customer_phone\"", "price": 1.25, "quantity": 2}]

    def hidden(kind, *bodies):
        found = privacy.pseudonymize("store_events", events(spark, kind, list(bodies)), "s").orderBy("seq").collect()
        return [json.loads(r.body) if r.body else r.body for r in found]

    sale = {"cart": cart, "customer_name": "Ann", "customer_phone": "07", "discount": 3}
    assert hidden("checkout", sale, '{"customer_phone": "07', {"cart": [], "customer_phone": 7, "customer_name": None}) == [
        sale | {"customer_name": "", "customer_phone": _token("07", "s")}, "",
        {"cart": [], "customer_phone": _token("7", "s"), "customer_name": None},
    ]
    assert hidden("register", {"name": "Ann", "phone": "07"}) == [{"name": "", "phone": _token("07", "s")}]
    supplier = {"id": 1, "name": "Mills", "phone": "07", "address": "Road 1"}
    assert hidden("supplier_edit", supplier) == [supplier]
    assert hidden("delivery_assign", {"invoice_no": "I", "address": "Road 1"}) == [{"invoice_no": "I", "address": ""}]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_no_phone_is_left_in_any_copy(spark, folder):
    root, out = data_root(folder), run_folder(spark, "copies")
    found = {r.id: r for r in pseudonymize_customers(spark, root, "s", out).collect()}
    members = {r[0] for r in scan_table(spark, root, "members").select("customer_phone").collect()}
    sales = scan_table(spark, root, "invoices").select("id", "customer_phone").collect()
    assert len(found) == len({r.id for r in sales})
    for sale in sales:
        phone = sale.customer_phone
        assert (found[sale.id].customer, found[sale.id].member) == ((_token(phone, "s"), phone in members) if phone else (None, False))
    phones = {phone for phone in members | {r.customer_phone for r in sales} if phone and phone.strip()}
    for name in CUSTOMER_TABLES:
        copy = scan_table(spark, out, name)
        assert copy.count() == scan_table(spark, root, name).count()
        rows = copy.where("kind <> 'supplier_edit'") if name == "store_events" else copy
        words = {word for row in rows.collect() for value in row if isinstance(value, str) for word in value.replace('"', " ").split()}
        assert not words & phones
