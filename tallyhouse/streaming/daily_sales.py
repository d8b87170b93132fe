"""Live net sales and transactions per UTC day from the invoice stream.

Each invoice number counts once, however much later it comes again (rows without
a number each count).  The numbers counted so far are kept beside the totals.
They begin with their day, so a micro-batch looks only at the stored ones within
its own range, which Parquet statistics find.

Every micro-batch writes what it adds to the days under its batch id.  A replayed
batch overwrites its own output, so a restart from the checkpoint never counts a
row twice.  No row is dropped for being late.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.sources.schemas import SCHEMAS

ADDED = "batch_id bigint, day date, transactions bigint, net_total decimal(38,6)"
NUMBERS = "batch_id bigint, invoice_no string"


def count_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Add a micro-batch to the day totals under ``out``; invoices counted by earlier batches are left out."""
    spark, row = batch.sparkSession, F.struct("sale_date", "net_amount")
    numbered = batch.where("invoice_no is not null").groupBy("invoice_no").agg(F.min_by(row, "id").alias("row"))
    if batch_id > 0:
        low, high = batch.agg(F.min("invoice_no"), F.max("invoice_no")).first()
        earlier = spark.read.schema(NUMBERS).parquet(os.path.join(out, "numbers")).where(F.col("batch_id") < batch_id)
        numbered = numbered.join(earlier.where(F.col("invoice_no").between(low, high)), "invoice_no", "left_anti")
    numbers = os.path.join(out, "numbers", f"batch_id={batch_id}")
    numbered.write.mode("overwrite").parquet(numbers)
    counted = spark.read.schema(numbered.schema).parquet(numbers).select("row")
    rows = counted.union(batch.where("invoice_no is null").select(row)).select("row.*")
    rows.groupBy(utc_date("sale_date").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("net_amount").cast("decimal(38,6)").alias("net_total")
    ).write.mode("overwrite").parquet(os.path.join(out, "days", f"batch_id={batch_id}"))


def run_daily_sales(spark: SparkSession, source: DataFrame, out: str, checkpoint: str) -> None:
    """Run the stream over everything available now, then stop.

    Restarting with the same ``out`` and ``checkpoint`` continues where the
    last run stopped.
    """
    query = (
        source.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: count_batch(batch, batch_id, out))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_totals(spark: SparkSession, out: str) -> DataFrame:
    """The current result: what all batches added to each day."""
    added = spark.read.schema(ADDED).parquet(os.path.join(out, "days"))
    return added.groupBy("day").agg(
        F.sum("transactions").alias("transactions"), F.sum("net_total").cast("decimal(38,6)").alias("net_total")
    )


def invoice_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None):
    """Invoices arriving as Parquet files in ``folder``, read with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS["invoices"]).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
