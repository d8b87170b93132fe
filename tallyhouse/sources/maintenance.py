"""Table-level jobs: key checks with quarantine, snapshots, schema evolution."""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.session import run_folder
from tallyhouse.sources.schemas import EVENT_TABLES, SCHEMAS, STORE_TABLES, UNIQUE_COLUMNS, key_column
from tallyhouse.sources.tables import scan_table


def key_status(df: DataFrame, table: str) -> DataFrame:
    """Add ``key_status``: ``null_key``, ``duplicate_key``, ``repeat`` or ``clean``.

    For each unique column, among rows sharing a value the row with the
    lowest key keeps it.  Rows that tie on the key as well keep it only if
    they are identical copies, and then only one copy does; in event tables
    the other copies are ``repeat``.  Nulls never collide.

    Identical rows are first folded into one row with a copy count (a
    map-side combined aggregate, so a row repeated very often never lands
    whole in one task); the verdicts are taken on distinct rows and each is
    expanded back to its copies at the end.
    """
    key = key_column(table)
    cols = df.columns
    rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    keeps_all = F.lit(True)
    for i, col in enumerate((key, *UNIQUE_COLUMNS.get(table, ()))):
        valued = rows.filter(F.col(col).isNotNull()).select(col, key)
        low = valued.groupBy(col).agg(F.min(key).alias(f"_low{i}"))
        # distinct rows holding the lowest key for the value: one means a plain keeper
        at_low = valued.join(low, col).filter(F.col(key) == F.col(f"_low{i}"))
        variants = at_low.groupBy(col).agg(F.min(key).alias(f"_low{i}"), F.count(F.lit(1)).alias(f"_variants{i}"))
        rows = rows.join(variants, col, "left")
        keeps = F.col(col).isNull() | ((F.col(key) == F.col(f"_low{i}")) & (F.col(f"_variants{i}") == 1))
        keeps_all = keeps_all & F.coalesce(keeps, F.lit(False))
    copy_status = "repeat" if table in EVENT_TABLES else "duplicate_key"
    statuses = (
        F.when(F.col(key).isNull(), F.array_repeat(F.lit("null_key"), F.col("_copies").cast("int")))
        .when(
            keeps_all,
            F.concat(F.array(F.lit("clean")), F.array_repeat(F.lit(copy_status), (F.col("_copies") - 1).cast("int"))),
        )
        .otherwise(F.array_repeat(F.lit("duplicate_key"), F.col("_copies").cast("int")))
    )
    return rows.select(*cols, F.explode(statuses).alias("key_status"))


def split_by_shared_keys(df: DataFrame, table: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Rows that share no unique key with another row, and all others.

    A row keeps or loses a key against the rows that share it, so only the
    second part needs ``key_status``.  The values that occur twice are found in
    their columns alone and written under ``folder`` first, so that the few of
    them are known to be few and no other row is moved.
    """
    spark, marks = df.sparkSession, []
    for i, col in enumerate((key_column(table), *UNIQUE_COLUMNS.get(table, ()))):
        shared = df.where(F.col(col).isNotNull()).groupBy(col).count().where("count > 1").select(col, F.lit(True).alias(f"_shared{i}"))
        path = os.path.join(folder, f"{table}-{col}")
        shared.write.parquet(path)
        marks.append((col, spark.read.schema(shared.schema).parquet(path)))
    marked = df
    for col, shared in marks:
        marked = marked.join(shared, col, "left")
    among = F.coalesce(*[F.col(f"_shared{i}") for i in range(len(marks))], F.lit(False))
    return marked.where(~among).select(*df.columns), marked.where(among).select(*df.columns)


def load_store_tables(
    spark: SparkSession, root: str, out: str, tables: Sequence[str] = STORE_TABLES
) -> DataFrame:
    """Read each table with its declared schema, check keys and write it out.

    Every row is written under ``out/<table>/key_status=<status>``: the
    clean copy is ``key_status=clean`` and quarantined rows sit beside it
    with their status.  Returns row counts per (table, status), read back from what was
    written, so per table they sum to its row count.
    """
    counts, shared_keys = [], run_folder(spark, "shared-keys")
    for name in tables:
        single, sharing = split_by_shared_keys(scan_table(spark, root, name), name, shared_keys)
        filled = F.col(key_column(name)).isNotNull()
        path = os.path.join(out, name)
        judged = key_status(sharing, name).unionByName(single.where(~filled).withColumn("key_status", F.lit("null_key")))
        judged.write.mode("errorifexists").partitionBy("key_status").parquet(path)
        # written to their folder directly: dealing rows to folders by status would sort them all
        single.where(filled).write.mode("append").parquet(os.path.join(path, "key_status=clean"))
        schema = T.StructType([*SCHEMAS[name].fields, T.StructField("key_status", T.StringType())])
        written = spark.read.schema(schema).parquet(path)
        counts.append(
            written.groupBy("key_status").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.col("key_status").alias("status"), "rows"
            )
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def backup_name(at: _dt.datetime) -> str:
    """Folder name of a snapshot taken at ``at``: ``backup_yyyyMMdd_HHmmss``."""
    return "backup_" + at.strftime("%Y%m%d_%H%M%S")


def snapshot_tables(
    spark: SparkSession, root: str, dest: str, at: _dt.datetime, tables: Sequence[str] = STORE_TABLES
) -> DataFrame:
    """Copy every table in full under ``dest/backup_<at>`` and count the copies."""
    folder = os.path.join(dest, backup_name(at))
    counts = []
    for name in tables:
        path = os.path.join(folder, name)
        scan_table(spark, root, name).write.mode("errorifexists").parquet(path)
        copy = spark.read.schema(SCHEMAS[name]).parquet(path)
        counts.append(copy.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result.select("table_name", F.lit(backup_name(at)).alias("backup"), "rows")


def read_invoice_history(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Invoices written before and after ``shift_id`` existed, read as one table.

    All file sets are read with the declared schema, so rows from files
    without the column get a null ``shift_id``.
    """
    df = spark.read.schema(SCHEMAS["invoices"]).parquet(*paths)
    return df.select("id", "invoice_no", "sale_date", "net_amount", "shift_id")
