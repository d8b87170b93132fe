"""Exact nearest vectors by inner product.

All vectors are packed into shards, the query vectors into blocks, each a
matrix in one row.  Every block meets every shard once in a join on the shard
number; a matrix product scores that tile and only each query's best few
survive it.  The lists of all tiles are then merged per query, partly before
the shuffle.  A task holds one tile at a time, so memory does not depend on
the number of vectors.  The work is the product of both counts, as exact
search needs.

Defined results: vectors that are null or hold a null, infinite or NaN
component take no part; a query never finds rows of its own id; ties go to the
smaller id; repeated rows count as one; only vectors of one length are compared;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TILE = "dim int, shard int, part int, ids array<long>, matrix binary"


def whole_numbers(vectors: DataFrame, key: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down."""
    vector = F.col(vector_col).cast("array<double>")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        vectors.where(F.col(key).isNotNull() & F.col(vector_col).isNotNull())
        .where(~odd)
        .select(F.col(key).alias("vec_id"), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"))
        .dropDuplicates(["vec_id"])
    )


def _tiles(vectors: DataFrame, parts: int) -> DataFrame:
    """Vectors packed into ``parts`` matrices of about equal size."""

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        matrix = np.stack(rows["vector"]).astype(np.int64) if key[0] else np.zeros((len(rows), 0), np.int64)
        return pd.DataFrame(
            {"dim": [key[0]], "shard": [0], "part": [key[1]], "ids": [rows["vec_id"].to_numpy()], "matrix": [matrix.tobytes()]}
        )

    dealt = vectors.select(
        F.size("vector").alias("dim"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), "*"
    )
    return dealt.groupBy("dim", "part").applyInPandas(pack, TILE)


def best_of_tile(
    queries: np.ndarray, query_ids: np.ndarray, shard: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and score of each query's ``k`` best in a shard whose ids ascend."""
    dim, n = shard.shape[1], len(ids)
    bound = (int(np.abs(queries).max(initial=0)) * int(np.abs(shard).max(initial=0)) * dim + 1) * (n + 1)
    kind = np.float64 if bound < 2**53 else np.int64 if bound < 2**62 else object
    scores = (queries.astype(kind) @ shard.astype(kind).T) if dim else np.zeros((len(queries), n))
    # One number orders by score, then by the smaller id: no two are equal.
    order = scores * n + np.arange(n - 1, -1, -1)
    at = np.searchsorted(ids, query_ids)
    own = np.flatnonzero((at < n) & (ids[np.minimum(at, n - 1)] == query_ids))
    order[own, at[own]] = -(2**62) if kind is not object else -(1 << 400)
    top = min(k + 1, n)
    if kind is object:
        found = np.argsort(-order, axis=1)[:, :top]
    else:
        found = np.argpartition(order, n - top, axis=1)[:, n - top :]
    row = np.repeat(np.arange(len(queries)), top)
    found = found.ravel()
    other = ids[found] != query_ids[row]
    row, found = row[other], found[other]
    return query_ids[row], ids[found], scores[row, found].astype(np.int64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 32_768, block_rows: int = 256) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector``, a list of whole numbers.
    """
    slots = vectors.sparkSession.sparkContext.defaultParallelism
    n_vectors, n_queries = vectors.count(), queries.count()
    shards = max(1, -(-n_vectors // shard_rows), min(2 * slots, n_vectors // 2048))
    shelves = _tiles(vectors, shards).withColumn("shard", F.col("part"))
    blocks = (
        _tiles(queries, max(1, -(-n_queries // block_rows)))
        .select("dim", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "ids", "matrix")
        .withColumnsRenamed({"ids": "query_ids", "matrix": "query_matrix"})
    )

    def product(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tile in batch.itertuples():
                a = np.frombuffer(tile.query_matrix, np.int64).reshape(len(tile.query_ids), tile.dim)
                b = np.frombuffer(tile.matrix, np.int64).reshape(len(tile.ids), tile.dim)
                for start in range(0, len(a), 256):
                    some = slice(start, start + 256)
                    found = best_of_tile(a[some], np.asarray(tile.query_ids)[some], b, np.asarray(tile.ids), k)
                    yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    scored = shelves.join(blocks, ["dim", "shard"]).select("dim", "query_ids", "query_matrix", "ids", "matrix")
    lists = scored.mapInPandas(product, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
