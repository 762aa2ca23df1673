"""Exact nearest vectors by inner product."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

BLOCK = "dim int, ids binary, vectors binary, block long"


def _tile_top(queries: np.ndarray, query_ids: np.ndarray, others: np.ndarray, other_ids: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best others in one tile, ties to the smaller id."""
    bound = np.abs(queries).max() * np.abs(others).max() * queries.shape[1]
    if bound >= 2**53:  # beyond what doubles hold exactly
        queries, others = queries.astype(np.int64), others.astype(np.int64)
    scores = queries @ others.T
    own = query_ids[:, None] == other_ids
    lowest = np.iinfo(np.int64).min if scores.dtype == np.int64 else -np.inf
    scores[own] = lowest
    least = np.partition(scores, -k, axis=1)[:, -k, None] if k < len(other_ids) else lowest
    row, column = np.nonzero((scores >= least) & ~own)
    order = np.lexsort((other_ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, np.arange(len(query_ids)))
    best = np.arange(len(row)) - first[row] < k
    row, column = row[best], column[best]
    return query_ids[row], other_ids[column], scores[row, column].astype(np.int64)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
          scale: float = 64, block_rows: int = 4096, shards: int = 32) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row.

    Components become ``floor(scale * x)``; scores are exact integers, ties go
    to the smaller id.  ``is_query`` marks the query rows; every row is a
    candidate for all of them except those with the query's own id.  Vectors
    that are NULL, empty or hold a NULL or non-finite component take no part,
    and vectors of another length than the query's are no candidates for it.

    Rows are packed into matrices of ``block_rows``.  Every block of queries
    meets every block of candidates once, as one matrix product (a tile) of
    which only the ``k`` best per query leave the task.  The lists of a query
    are merged within each shard of candidates, then over all shards.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``.
    """
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, same in batch.groupby("dim"):
                for at in range(0, len(same), block_rows):
                    part = same.iloc[at:at + block_rows]
                    yield pd.DataFrame([(dim, part["id"].to_numpy(np.int64).tobytes(), np.stack(part["vector"]).astype(np.float64).tobytes(), int(part["id"].iloc[0]))], columns=["dim", "ids", "vectors", "block"])

    def tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for t in batch.itertuples():
                matrix = lambda data: np.frombuffer(data).reshape(-1, t.dim)
                query, other, score = _tile_top(matrix(t.query_vectors), np.frombuffer(t.query_ids, np.int64),
                                                matrix(t.vectors), np.frombuffer(t.ids, np.int64), k)
                yield pd.DataFrame({"query_id": query, "id": other, "score": score, "shard": t.shard})

    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.filter(finite & (F.size(vector) > 0) & F.col(key).isNotNull())
              .select(F.col(key).cast("long").alias("id"), is_query.alias("query"), F.size(vector).alias("dim"),
                      F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))
    candidates = usable.drop("query").mapInPandas(blocks, BLOCK).withColumn("shard", F.pmod(F.xxhash64("block"), F.lit(shards)))
    queries = (usable.filter("query").drop("query").mapInPandas(blocks, BLOCK)
               .select("dim", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard")))
    best = candidates.join(queries, ["dim", "shard"]).mapInPandas(tiles, "query_id long, id long, score long, shard long")
    for group in (["query_id", "shard"], ["query_id"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(key), "score")
