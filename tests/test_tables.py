"""Loading with key checks and snapshots write readable, whole copies."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tallyhouse.sources.maintenance import backup_name, key_status, load_store_tables, snapshot_tables, split_by_shared_keys
from tallyhouse.sources.schemas import SCHEMAS, STORE_TABLES
from tallyhouse.sources.tables import scan_table
from tests.conftest import data_root
from tests.frames import table


def test_load_writes_clean_and_quarantined_rows(spark):
    root = data_root("odd")
    out = os.path.join(tempfile.mkdtemp(prefix="tallyhouse-load-"), "tables")
    counts = {(r.table_name, r.status): r.rows for r in load_store_tables(spark, root, out).collect()}
    for name in STORE_TABLES:
        total = sum(n for (t, _), n in counts.items() if t == name)
        assert total == scan_table(spark, root, name).count()
        clean = spark.read.schema(SCHEMAS[name]).parquet(os.path.join(out, name, "key_status=clean"))
        key = SCHEMAS[name].fields[0].name
        assert clean.count() == counts.get((name, "clean"), 0)
        assert clean.filter(F.col(key).isNull()).count() == 0
        assert clean.select(key).distinct().count() == clean.count()


def test_load_moves_only_rows_that_share_a_key(spark, tmp_path):
    made_up = [(1, "a"), (2, "b"), (3, "b"), (4, None), (5, None), (6, "c"), (6, "c"), (7, "d"), (7, "e"), (None, "f"), (None, "b"), (8, "g")]
    rows = table(spark, "products", [{"id": i, "barcode": barcode} for i, barcode in made_up])
    single, sharing = split_by_shared_keys(rows, "products", str(tmp_path / "shared"))
    assert sorted(single.select("id", "barcode").collect(), key=repr) == sorted([(1, "a"), (4, None), (5, None), (8, "g"), (None, "f")], key=repr)
    assert "hashpartitioning" not in single._jdf.queryExecution().executedPlan().toString()

    def found(df):
        return sorted(df.select("id", "barcode", "key_status").collect(), key=repr)

    assert [r for r in found(key_status(rows, "products")) if (r.id, r.barcode) not in [(1, "a"), (4, None), (5, None), (8, "g"), (None, "f")]] == found(key_status(sharing, "products"))
    for name in STORE_TABLES:
        (rows if name == "products" else table(spark, name, [])).write.parquet(f"{tmp_path}/in/{name}.parquet")
    load_store_tables(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert found(spark.read.parquet(f"{tmp_path}/out/products")) == found(key_status(rows, "products"))


def test_snapshot_copies_every_row(spark):
    root = data_root("sf0.001")
    dest = tempfile.mkdtemp(prefix="tallyhouse-snap-")
    at = dt.datetime(2026, 6, 30, 23, 59, 59)
    rows = {r.table_name: (r.backup, r.rows) for r in snapshot_tables(spark, root, dest, at).collect()}
    assert set(rows) == set(STORE_TABLES)
    for name, (backup, n) in rows.items():
        assert backup == backup_name(at) == "backup_20260630_235959"
        assert n == spark.read.parquet(os.path.join(root, f"{name}.parquet")).count()
        assert spark.read.parquet(os.path.join(dest, backup, name)).count() == n
