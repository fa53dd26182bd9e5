"""Vector tables for searches: usable rows, blocks of bounded size, and merged results."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rdfloom.context import staged

#: Vectors searched by one task, and queries that it answers at once.
BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096


def finite(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and holds finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def matrix(vectors: pd.Series, dtype=np.float64) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(dtype) if len(vectors) else np.zeros((0, 1), dtype)


def search_blocks(vectors: DataFrame, queries: DataFrame, k: int, search: Callable, score_type: str) -> DataFrame:
    """The ``k`` best ``(query_id, rank, vec_id, score)`` of every query over all vectors.

    Both tables have columns ``id`` and ``v``.  Vectors are dealt into blocks and queries into
    batches by their ids' hashes, so that a task holds about ``BLOCK_ROWS`` vectors and
    ``QUERY_ROWS`` queries, however large the tables are.  ``search(ids, matrix, query_ids,
    query_matrix, k)`` gives arrays ``(query_id, id, score)`` with up to ``k`` rows per query,
    its own id left out, ties to smaller ids.

    Query rows that repeat an id and its vector are one query.  An id with different vectors gets
    the ``k`` best results of all of them together, where a ``vec_id`` may stand once for each.
    """
    vectors, queries = staged(vectors, "vectors"), staged(queries.dropDuplicates(["id", "v"]), "queries")
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    batches = max(1, -(-queries.count() // QUERY_ROWS))

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id", "v"), F.lit(parts)).cast("int")
        return df.select("id", "v", part.alias(own), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    def answer(block: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(batch):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        block, batch = block.sort_values("id", kind="stable"), batch.sort_values("id", kind="stable")
        query, found, score = search(block["id"].to_numpy(np.int64), matrix(block["v"]),
                                     batch["id"].to_numpy(np.int64), matrix(batch["v"]), k)
        return pd.DataFrame({"query_id": query, "vec_id": found, "score": score})

    data = dealt(vectors, "block", blocks, "batch", batches).groupBy("block", "batch")
    asked = dealt(queries, "batch", batches, "block", blocks).groupBy("block", "batch")
    found = data.cogroup(asked).applyInPandas(answer, f"query_id long, vec_id long, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to smaller ids."""
    if len(ids) > 4 * k:
        bound = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= bound)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]
