"""Streams over tables stored as folders of several files give what one file gives."""

import os

import pytest

from tallyhouse.plans import streams
from tallyhouse.sources.schemas import SCHEMAS


@pytest.mark.parametrize("job", ["stream_daily_sales", "stream_stock_alerts", "stream_checkouts"])
def test_folder_table_equals_single_file(spark, sf001, tmp_path, job):
    for name in SCHEMAS:
        source = os.path.join(sf001, f"{name}.parquet")
        if name in ("invoices", "store_events"):
            spark.read.parquet(source).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
        elif name == "stock_events":  # in no order of seq
            spark.read.parquet(source).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
        else:
            os.symlink(source, tmp_path / f"{name}.parquet")
    run = getattr(streams, job)
    one, many = (sorted(map(str, run(spark, root).collect())) for root in (sf001, str(tmp_path)))
    assert one and one == many
