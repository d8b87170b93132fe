"""Jobs that write next table versions: they run and keep row counts whole.

Inputs built here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from tallyhouse.plans import apply
from tallyhouse.sources.tables import scan_table
from tests.conftest import data_root
from tests.frames import table

JOBS = [n for n in dir(apply) if n.startswith("apply_")]


@pytest.mark.parametrize("name", JOBS)
def test_apply_job_keeps_rewritten_tables_whole(spark, name):
    root = data_root("sf0.001")
    written = {r.table_name: r for r in getattr(apply, name)(spark, root).collect()}
    assert written
    for table_name in ("products", "members", "shifts", "suppliers"):
        row = written.get(table_name)
        if row is not None and row.change == "rewritten" and name != "apply_deletes":
            stored = scan_table(spark, root, table_name).count()
            # registrations may add members; nothing else adds or drops rows
            assert row.rows >= stored if table_name == "members" else row.rows == stored
