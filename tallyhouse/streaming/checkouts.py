"""Posting checkouts from the request stream as they arrive.

Each micro-batch of ``store_events`` is posted against the current version
of the store tables: new invoices, lines and audit rows are appended under
the batch id, and the next products, members and shifts tables are written
in full under it.  A batch counts once it has written its commit marker;
readers and the next batch use the latest committed versions.  Replaying a
batch after a failure rewrites the same folder from the same inputs, and
checkouts whose ``seq`` an earlier batch already posted or refused are
skipped, so copies arriving in later files never post twice.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.checkout import checkout_requests
from tallyhouse.operators.posting import accepted, attribute_sellers, number_sales, post_sales, refused
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.tables import scan_table

COMMITTED = "_COMMITTED"
APPENDED = ("invoices", "invoice_lines", "audit", "decided")
REWRITTEN = ("products", "members", "shifts")


def committed_batches(spark: SparkSession, out: str) -> list[int]:
    """Batch ids under ``out`` that finished writing, in order.

    Lists the folder through Hadoop's file system API, so any storage the
    cluster can read works.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        m = re.fullmatch(r"batch=(\d+)", name)
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMITTED)):
            ids.append(int(m.group(1)))
    return sorted(ids)


def current_tables(spark: SparkSession, base: str, out: str, before: int | None = None) -> dict[str, DataFrame]:
    """The store tables as of the last committed batch (before ``before``)."""
    done = [b for b in committed_batches(spark, out) if before is None or b < before]
    tables: dict[str, DataFrame] = {}
    for name in ("invoices", "invoice_lines"):
        paths = [os.path.join(out, f"batch={b}", name) for b in done]
        stored = scan_table(spark, base, name)
        if paths:
            stored = stored.unionByName(spark.read.schema(SCHEMAS[name]).parquet(*paths))
        tables[name] = stored
    for name in REWRITTEN:
        if done:
            tables[name] = spark.read.schema(SCHEMAS[name]).parquet(os.path.join(out, f"batch={done[-1]}", name))
        else:
            tables[name] = scan_table(spark, base, name)
    tables["staff"] = scan_table(spark, base, "staff")
    decided = [os.path.join(out, f"batch={b}", "decided") for b in done]
    tables["decided"] = (
        spark.read.schema("seq bigint").parquet(*decided) if decided else spark.createDataFrame([], "seq bigint")
    )
    return tables


def post_batch(spark: SparkSession, events: DataFrame, base: str, out: str, batch_id: int) -> None:
    """Post one micro-batch of requests and commit it."""
    tables = current_tables(spark, base, out, before=batch_id)
    checkouts = events.filter(F.col("kind") == "checkout").distinct()
    lo_hi = checkouts.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    # only decisions within this batch's seq range can be copies of its rows;
    # the range bounds are scalar subqueries, so no join is needed to apply them
    earlier = tables["decided"].filter(F.col("seq").between(lo_hi.select("lo").scalar(), lo_hi.select("hi").scalar()))
    fresh = checkouts.join(earlier, "seq", "left_anti")
    requests = checkout_requests(fresh).persist()
    decided = attribute_sellers(requests, tables["staff"], tables["shifts"]).persist()
    verdicts = number_sales(decided, tables["invoices"]).checkpoint()
    decided.unpersist()
    requests.unpersist()
    posting = post_sales(
        accepted(verdicts), tables["invoices"], tables["invoice_lines"], tables["products"], tables["members"],
        tables["shifts"],
    )
    folder = os.path.join(out, f"batch={batch_id}")
    for name in ("invoices", "invoice_lines", "audit", *REWRITTEN):
        getattr(posting, name).write.mode("overwrite").parquet(os.path.join(folder, name))
    verdicts.select("seq").write.mode("overwrite").parquet(os.path.join(folder, "decided"))
    refused(verdicts).write.mode("overwrite").parquet(os.path.join(folder, "refused"))
    spark.createDataFrame([(batch_id,)], "batch_id bigint").coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, COMMITTED)
    )


def run_checkout_stream(spark: SparkSession, source: DataFrame, base: str, out: str, checkpoint: str) -> None:
    """Post every request file available now, then stop; restartable."""
    query = (
        source.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: post_batch(spark, batch, base, out, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def request_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None):
    """Store requests arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS["store_events"]).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def posted_invoices(spark: SparkSession, out: str) -> DataFrame:
    """Invoices posted by the committed batches under ``out``."""
    paths = [os.path.join(out, f"batch={b}", "invoices") for b in committed_batches(spark, out)]
    if not paths:
        return spark.createDataFrame([], SCHEMAS["invoices"])
    return spark.read.schema(SCHEMAS["invoices"]).parquet(*paths)
