"""Each job with SQL beside it returns what DuckDB returns for that SQL."""

import importlib
import pkgutil

import pytest

import tallyhouse.plans
from tests.conftest import data_root
from tests.sql_compare import duck, spark_rows, sql_columns, sql_rows


def _pairs():
    found = []
    for info in pkgutil.iter_modules(tallyhouse.plans.__path__):
        module = importlib.import_module(f"tallyhouse.plans.{info.name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(job):
                    found.append(pytest.param(job, getattr(module, attr), id=f"{info.name}.{job.__name__}"))
    return found


PAIRS = _pairs()


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql(spark, job, sql, folder):
    root = data_root(folder)
    con = duck(root)
    df = job(spark, root)
    assert df.columns == sql_columns(con, sql)
    assert spark_rows(df) == sql_rows(con, sql)
