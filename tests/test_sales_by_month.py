"""Reports over sales stored by month read the months they need and give the same rows."""

import re

import pytest

from tallyhouse.operators import reports
from tallyhouse.session import run_folder
from tallyhouse.sources import sales_by_month
from tallyhouse.sources.tables import scan_table
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_report_reads_its_months_only(spark, folder):
    root = data_root(folder)
    invoices, lines, products = (scan_table(spark, root, name) for name in ("invoices", "invoice_lines", "products"))
    out = run_folder(spark, "by-month")
    counted = sales_by_month.partition_sales(invoices, lines, out).groupBy("table_name").sum("rows").collect()
    assert {row[0]: row[1] for row in counted} == {"invoices": invoices.count(), "invoice_lines": lines.count()}
    for days in (("2026-05-03", "2026-05-31"), ("2025-11-20", "2026-01-02")):
        some_invoices, some_lines = sales_by_month.sales_in_range(spark, out, *days)
        found = reports.top_products_in_range(some_lines, some_invoices, products, *days).collect()
        assert found == reports.top_products_in_range(lines, invoices, products, *days).collect()
        assert reports.daily_sales(some_invoices, *days).collect() == reports.daily_sales(invoices, *days).collect()
        plan = some_lines._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"PartitionFilters: \[[^]]*month#\d+ >= " + days[0][:7], plan)
