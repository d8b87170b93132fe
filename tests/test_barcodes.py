"""New products never share a barcode, whether it was sent or made from the id."""

import random

import pytest

from tallyhouse.operators import intake
from tests.frames import events, table


def _made(number: int) -> str:
    return f"890{number:010d}"


def _one_by_one(stored: list[str], sent: list[str | None], last_id: int) -> list[tuple]:
    """Adds each submission in turn, as a shop assistant would."""
    taken, out = set(stored), []
    for seq, barcode in enumerate(sent, 1):
        barcode = barcode or _made(last_id + 1)
        if barcode in taken:
            out.append((seq, None, "duplicate_barcode"))
        else:
            taken.add(barcode)
            last_id += 1
            out.append((seq, last_id, None))
    return out


CASES = [
    ([], [None, _made(2), None]),  # sent after it was made
    ([], [_made(3), None, None, "A", None]),  # made after it was sent
    ([_made(2)], [None, "", "A", None, "A"]),  # made, but in the catalogue
]


@pytest.mark.parametrize("stored,sent", CASES)
def test_made_barcodes_count_as_taken(spark, stored, sent):
    products = table(spark, "products", [{"id": 1, "barcode": stored[0] if stored else "first"}])
    bodies = [{"name": "Tea", "selling_price": "2", **({} if b is None else {"barcode": b})} for b in sent]
    out = intake.add_products(products, intake.validate_products(events(spark, "product_add", bodies)))
    found = sorted((r["seq"], r["id"], r["reject_reason"]) for r in out.collect())
    assert found == _one_by_one(stored, sent, 1)
