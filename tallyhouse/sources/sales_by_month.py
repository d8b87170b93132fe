"""Invoices and their lines stored by month of sale.

A report over a range of dates then reads the months it asks for, not every
sale ever made.  The month is the first day of the UTC month of ``sale_date``;
lines take that of their invoice.  Rows without one are kept under a null month.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.dates import as_date, utc_date
from tallyhouse.functions.joins import look_up
from tallyhouse.sources.schemas import SCHEMAS

SALES_TABLES = ("invoices", "invoice_lines")
# Where a number is used by invoices of several months, the lines lie in one of them.
LINE_MONTHS = "month date, line_month date"


def month_of_sale() -> Column:
    return F.trunc(utc_date("sale_date"), "month")


def scan_by_month(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table with its column ``month``; filters on it choose the folders that are read."""
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField("month", T.DateType())])
    return spark.read.schema(schema).parquet(os.path.join(folder, name))


def partition_sales(invoices: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Write both tables under ``folder``, divided by month, and count the copies.

    Returns table_name, month, rows and amount (net amounts, or line totals).
    """
    spark = invoices.sparkSession
    dated = invoices.withColumn("month", month_of_sale())
    first = dated.where("invoice_no is not null").groupBy("invoice_no").agg(F.min_by("month", "id").alias("month"))
    placed = look_up(lines, first, "invoice_no", F.col("invoice_no").isNotNull(), "id")
    for name, rows in zip(SALES_TABLES, (dated, placed), strict=True):
        # Ranges of (month, id) give a month one task or several, as its size asks for, and few files each.
        ordered = rows.select(*SCHEMAS[name].fieldNames(), "month").repartitionByRange("month", "id")
        ordered.write.partitionBy("month").parquet(os.path.join(folder, name))
    elsewhere = dated.join(first.withColumnRenamed("month", "line_month"), "invoice_no").where("month <> line_month")
    elsewhere.select("month", "line_month").distinct().write.parquet(os.path.join(folder, "line_months"))

    counted = []
    for name, amount in zip(SALES_TABLES, ("net_amount", "total"), strict=True):
        total = F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,6)").alias("amount")
        stored = scan_by_month(spark, folder, name).groupBy("month").agg(F.count("*").alias("rows"), total)
        counted.append(stored.select(F.lit(name).alias("table_name"), "month", "rows", "amount"))
    return counted[0].union(counted[1])


def sales_in_range(spark: SparkSession, folder: str, from_date, to_date) -> tuple[DataFrame, DataFrame]:
    """The invoices and lines that a report from ``from_date`` to ``to_date`` can need, from the months they lie in."""
    first, last = as_date(from_date).replace(day=1), as_date(to_date)
    asked = F.col("month").between(F.lit(first), F.lit(last))
    # One row at most for each pair of months.
    elsewhere = spark.read.schema(LINE_MONTHS).parquet(os.path.join(folder, "line_months")).where(asked)
    others = [row.line_month for row in elsewhere.select("line_month").distinct().collect()]
    invoices = scan_by_month(spark, folder, "invoices").where(asked)
    lines = scan_by_month(spark, folder, "invoice_lines").where(asked | F.col("month").isin(others) if others else asked)
    return invoices.drop("month"), lines.drop("month")
