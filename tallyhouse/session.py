"""Where jobs may write intermediate and output data.

Jobs that must materialise data write under the folder the cluster names
in ``spark.checkpoint.dir`` (or the one set with ``setCheckpointDir``), or, where
none is named, in the session's warehouse.  Every executor can reach both.
Each run takes a fresh sub-folder.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UNION_PARTITIONING = "spark.sql.unionOutputPartitioning"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; sets one in the warehouse if none is configured."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        named = spark.conf.get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(named or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
        folder = spark.sparkContext.getCheckpointDir()
    return folder


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return os.path.join(shared_folder(spark), f"{label}-{uuid.uuid4().hex}")


@contextmanager
def plain_unions(spark: SparkSession) -> Iterator[None]:
    """Lets no join rely on how the parts of a union are partitioned, until the block ends.

    Spark 4.1 may plan a join on a union of shuffled parts without a shuffle of
    its own and then find the parts laid end to end, which stops the job with
    "Can't zip RDDs with unequal numbers of partitions".
    """
    before = spark.conf.get(UNION_PARTITIONING, "true")
    spark.conf.set(UNION_PARTITIONING, "false")
    try:
        yield
    finally:
        spark.conf.set(UNION_PARTITIONING, before)
