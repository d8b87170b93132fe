"""Live stock balance per product from the stock event stream, with alerts.

Balances follow the stock ledger: copies of an event count once, null
quantities and negative counts are skipped, the balance starts at 0, counts
overwrite, sales subtract and returns add, in ``seq`` order.

Events may arrive in any order.  Every micro-batch adds to three tables, in a
folder of its own that a repeated batch replaces:

- ``events``: the events that arrived;
- ``chunks``: a summary of each product and chunk of ``seq`` that they touch,
  made anew from all events known of it;
- ``balances``: the stock of each touched product, from its summaries.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.ranking import seq_chunk
from tallyhouse.operators.inventory import applied_events, stock_levels, stock_summaries
from tallyhouse.sources.schemas import SCHEMAS

COLUMNS = {
    "events": "seq long, product_id long, kind string, quantity long, chunk long",
    "chunks": "product_id long, chunk long, change long, resets boolean, last_seq long",
    "balances": "product_id long, balance long, min_stock long, low boolean, last_seq long",
}


def _written(spark: SparkSession, out: str, name: str) -> DataFrame:
    """One of the tables, with the ``batch_id`` that wrote each row."""
    return spark.read.schema(f"{COLUMNS[name]}, batch_id long").parquet(os.path.join(out, name))


def _writer(out: str, products: DataFrame):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def save(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(os.path.join(out, name, f"batch_id={batch_id}"))

        save(applied_events(batch).withColumn("chunk", seq_chunk("seq")), "events")
        events = _written(spark, out, "events")
        touched = events.where(F.col("batch_id") == batch_id).select("product_id", "chunk").distinct()
        # files hold few chunks each, so this range lets the scan skip most of the older events
        first, last = touched.agg(F.min("chunk"), F.max("chunk")).first()
        known = events.where(F.col("chunk").between(first, last)).join(touched, ["product_id", "chunk"], "left_semi")
        save(stock_summaries(known), "chunks")

        summary = F.max_by(F.struct("change", "resets", "last_seq"), "batch_id").alias("summary")
        chunks = (
            _written(spark, out, "chunks")
            .join(touched.select("product_id").distinct(), "product_id", "left_semi")
            .groupBy("product_id", "chunk")
            .agg(summary)
            .select("product_id", "chunk", "summary.*")
        )
        save(stock_levels(chunks, products), "balances")

    return write


def run_stock_alerts(spark: SparkSession, source: DataFrame, products: DataFrame, out: str, checkpoint: str) -> None:
    """Run the stream over everything available now, then stop."""
    query = (
        source.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_writer(out, products))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_balances(spark: SparkSession, out: str) -> DataFrame:
    """The current result: each product's last emitted balance."""
    row = F.max_by(F.struct("balance", "min_stock", "low", "last_seq"), "batch_id").alias("row")
    return _written(spark, out, "balances").groupBy("product_id").agg(row).select("product_id", "row.*")


def stock_event_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None):
    """Stock events arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS["stock_events"]).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
