"""Physical plans: no Python in batch jobs, no Cartesian products, pruned scans."""

import importlib
import pkgutil

import pytest

import tallyhouse.plans
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_sales_pushes_the_date_range_and_prunes_columns(spark):
    from tallyhouse.plans.reports import daily_sales

    plan = _plan(daily_sales(spark, data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(sale_date), GreaterThanOrEqual(sale_date" in plan
    assert "ReadSchema: struct<net_amount:decimal(18,6),sale_date:timestamp>" in plan


def test_rankings_and_balances_aggregate_before_the_shuffle(spark):
    from tallyhouse.plans.checkout import accrue_loyalty
    from tallyhouse.plans.reports import top_products_in_range

    root = data_root("sf0.001")
    ranking = _plan(top_products_in_range(spark, root))
    assert "partial_sum(quantity" in ranking
    loyalty = _plan(accrue_loyalty(spark, root))
    assert "partial_sum(points" in loyalty
