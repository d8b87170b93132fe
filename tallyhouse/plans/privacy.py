"""Jobs that prepare the store's tables for people outside it."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import privacy as ops
from tallyhouse.session import run_folder
from tallyhouse.sources.tables import scan_table, table_path

CUSTOMER_TABLES = ("members", "invoices", "quotations", "deliveries", "store_events")


def pseudonymize_customers(spark: SparkSession, root: str, secret: str | None = None, out: str | None = None) -> DataFrame:
    """Write copies of all tables that name customers, with tokens in their place; returns each invoice's token.

    The same ``secret`` gives the same tokens.  Without one, each run draws its own and forgets it.
    """
    secret = secret or secrets.token_hex(32)
    out = out or run_folder(spark, "pseudonymized")
    for name in CUSTOMER_TABLES:
        ops.pseudonymize(name, scan_table(spark, root, name), secret).write.parquet(table_path(out, name))
    return ops.invoice_customers(scan_table(spark, out, "invoices"), scan_table(spark, out, "members"))
