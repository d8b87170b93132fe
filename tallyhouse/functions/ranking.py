"""Distributed gapless numbering.

Invoice numbers, new ids and ranked lists need 1, 2, 3, ... positions in a
sort order, within a group or over a whole table.  A plain
``row_number().over(Window.partitionBy(group).orderBy(key))`` moves each group
(or, without a group, the whole table) into a single task.  Here rows are
first cut into chunks that are contiguous ranges of the sort order; each
chunk is numbered on its own and shifted by the row count of the chunks
before it.  Only the per-chunk counts, one row per chunk, are ever seen by a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.joins import null_safe_join, attach_scalars

# Number of order-key values per chunk for integer keys such as ``seq``.
DEFAULT_CHUNK_WIDTH = 1 << 18


def seq_chunk(key: str, width: int = DEFAULT_CHUNK_WIDTH) -> Column:
    """Chunk of an integer sort key: consecutive ranges of ``width`` values."""
    return F.floor(F.col(key) / F.lit(width)).cast("bigint")


def ordered_position(
    df: DataFrame,
    order: Sequence[Column],
    chunk: Sequence[tuple[Column, str]],
    name: str = "position",
    partition: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    ``chunk`` lists ``(expression, direction)`` pairs, direction being one of
    ``asc``, ``desc``, ``asc_nulls_last`` or ``desc_nulls_last``.  They must
    form a prefix of the sort order, coarse to fine, so that each chunk is a
    contiguous run of it.  ``partition`` restarts the numbering per group.
    ``order`` must be a total order within each group for the numbers to be
    repeatable.

    Rows are numbered within their finest chunk.  The offset of a chunk is
    the sum, level by level, of the rows in earlier chunks that share its
    coarser levels; each level's running sum is windowed within its parent
    chunk, so with a few levels no single task sees more than one parent's
    children.
    """
    names = [f"_chunk{i}" for i in range(len(chunk))]
    tagged = df.select("*", *[expr.alias(n) for (expr, _), n in zip(chunk, names)])
    keys = list(partition) + names

    within = Window.partitionBy(*keys).orderBy(*order)
    numbered = tagged.withColumn("_in_chunk", F.row_number().over(within))
    # counted from the numbered rows, so both branches share one shuffle of the input
    counts = numbered.groupBy(*keys).agg(F.max("_in_chunk").alias("_chunk_rows"))
    offsets = counts.select(*keys, F.lit(0).cast("bigint").alias("_chunk_offset"))
    for level, ((_, direction), n) in enumerate(zip(chunk, names)):
        parent = list(partition) + names[:level]
        here = parent + [n]
        level_rows = counts.groupBy(*here).agg(F.sum("_chunk_rows").alias("_level_rows"))
        before = Window.partitionBy(*parent).orderBy(getattr(F.col(n), direction)()).rowsBetween(
            Window.unboundedPreceding, -1
        )
        level_offsets = level_rows.select(
            *here, F.coalesce(F.sum("_level_rows").over(before), F.lit(0)).alias("_level_offset")
        )
        offsets = null_safe_join(offsets, level_offsets, here, "inner").select(
            *keys, (F.col("_chunk_offset") + F.col("_level_offset")).alias("_chunk_offset")
        )
    renamed = offsets.select(*[F.col(k).alias(f"_off_{k}") for k in keys], "_chunk_offset")
    # null-safe: a null group or chunk value is a group like any other
    cond = [numbered[k].eqNullSafe(renamed[f"_off_{k}"]) for k in keys]
    joined = numbered.join(renamed, on=cond, how="inner")
    return joined.withColumn(name, (F.col("_chunk_offset") + F.col("_in_chunk")).cast("bigint")).drop(
        "_in_chunk", "_chunk_offset", *names, *[f"_off_{k}" for k in keys]
    )


def next_in_group(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    value: str,
    name: str,
    width: int = DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same group in ``order``.

    ``order`` is an integer key such as ``seq``.  Rows are windowed per
    (group, chunk of ``order``), so a group with a very large share of the
    rows is still spread over many tasks; the last row of a chunk looks up
    the first row of the group's next chunk in a table of one row per
    (group, chunk).
    """
    chunked = df.withColumn("_nchunk", seq_chunk(order, width))
    w = Window.partitionBy(*group, "_nchunk").orderBy(order)
    local = (
        chunked.withColumn(name, F.lead(value).over(w))
        .withColumn("_nlast", F.lead(order).over(w).isNull())
        .withColumn("_nfirst_here", F.first(value).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    )
    firsts = local.groupBy(*group, "_nchunk").agg(F.first("_nfirst_here").alias("_nfirst"))
    by_chunk = Window.partitionBy(*group).orderBy("_nchunk")
    nexts = firsts.select(*group, "_nchunk", F.lead("_nfirst").over(by_chunk).alias("_nnext"))
    joined = null_safe_join(local, nexts, list(group) + ["_nchunk"], "left")
    return joined.withColumn(name, F.when(F.col("_nlast"), F.col("_nnext")).otherwise(F.col(name))).drop(
        "_nchunk", "_nlast", "_nnext", "_nfirst_here"
    )


def assign_ids(new_rows: DataFrame, stored: DataFrame, order: str | Sequence[str] = "seq", name: str = "id") -> DataFrame:
    """Gapless ids above the stored high-water mark, in ``order``.

    ``order`` is a column name or a list of names whose first is an integer
    key such as ``seq``.  The same input always gets the same ids, whatever
    the partitioning.
    """
    cols = [order] if isinstance(order, str) else list(order)
    high = stored.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_high"))
    ranked = ordered_position(new_rows, [F.col(c).asc() for c in cols], [(seq_chunk(cols[0]), "asc")], name="_rank")
    return attach_scalars(ranked, high).withColumn(name, (F.col("_high") + F.col("_rank")).cast("bigint")).drop(
        "_high", "_rank"
    )


def running_total(
    df: DataFrame,
    partition: Sequence[str],
    order: str,
    value: Column,
    name: str,
    width: int = DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """Add ``name``: the running sum of ``value`` per group in ``order`` (inclusive).

    ``order`` is an integer key such as ``seq`` and should be unique within
    a group.  Sums are taken per (group, chunk of ``order``) and carried
    across chunks through a table of one row per (group, chunk), so no group
    is ever summed in a single task.
    """
    chunked = df.withColumn("_rchunk", seq_chunk(order, width)).withColumn("_rval", value)
    upto = Window.partitionBy(*partition, "_rchunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = chunked.withColumn("_rlocal", F.sum("_rval").over(upto))
    totals = local.groupBy(*partition, "_rchunk").agg(F.max_by("_rlocal", order).alias("_rtotal"))
    before = Window.partitionBy(*partition).orderBy("_rchunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*partition, "_rchunk", F.coalesce(F.sum("_rtotal").over(before), F.lit(0)).alias("_rcarry"))
    joined = null_safe_join(local, carried, list(partition) + ["_rchunk"], "inner")
    return joined.withColumn(name, F.col("_rcarry") + F.col("_rlocal")).drop("_rchunk", "_rval", "_rlocal", "_rcarry")
