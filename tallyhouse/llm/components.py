"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``component``, the smallest id that edges lead to, for every id in ``edges`` (``a``, ``b``).

    Every turn links each node's larger neighbours to its smallest, then each
    node to the smallest of its smaller ones, until nothing changes.  Turns
    grow with the logarithm of a component's size.  Each is written to
    ``folder``, which all executors share, so no turn depends on the one
    before it being still in memory.
    """
    spark = edges.sparkSession
    kind = "a long, b long"
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    turn, before = 0, None
    while True:
        now.write.parquet(f"{folder}/edges-{turn}")
        now = spark.read.schema(kind).parquet(f"{folder}/edges-{turn}")
        # The state of the graph: equal sums twice in a row mean that nothing moved.
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before, turn = state, turn + 1
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = small.union(smallest.select("a", F.col("least").alias("b"))).where("a <> b").distinct()
