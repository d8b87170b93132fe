"""Scans of the store tables under one root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: a Parquet file or folder."""
    return os.path.join(root, f"{name}.parquet")


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a store table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def scan_events(spark: SparkSession, root: str, name: str, kinds=None) -> DataFrame:
    """Read an event table, keep the given kinds and count each ``seq`` once.

    Copies of an event share its ``seq`` and are equal in every column, so
    removing whole-row duplicates keeps one copy per ``seq``.  That runs as a
    hash aggregate with map-side combining (a ``seq``-only de-duplication
    would need a sort-based aggregate to carry the text columns).  Filtering
    by kind first keeps the shuffle small; ``seq`` is close to unique, so it
    does not skew.
    """
    df = scan_table(spark, root, name)
    if kinds is not None:
        kinds = [kinds] if isinstance(kinds, str) else list(kinds)
        df = df.filter(F.col("kind").isin(kinds))
    return df.distinct()


def stream_path(root: str, name: str) -> str:
    """A table as a stream source, be it one file or a folder of files.

    A file stream takes a single file only through a path with a wildcard, so
    the last letter is written as one.
    """
    return f"{root}/{name}.parque[t]"
