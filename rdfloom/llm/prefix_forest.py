"""Approximate nearest neighbours with a forest of sorted hash strings.

Each tree gives every vector a long string of bits, the sides of random planes it lies on,
and keeps the strings sorted.  A query finds the longest prefix that it shares with any
string of each tree.  From the longest of these depths it goes up in all trees at once,
bit by bit, until the vectors under its prefixes are enough; their inner products decide.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfloom.llm.vectors import best_of, finite, search_blocks

TREES = 24
BITS = 32
#: Vectors to look at per query, repeats over the trees counted, as a multiple of the block's
#: vectors.  At 1.0 a search of 64-dimensional vectors without structure still finds about 96%.
EFFORT = 1.0
#: Least number of vectors to look at, for each vector asked for.
LEAST = 50


class PrefixForest:
    """Sorted hash strings of unit or other vectors, which are taken relative to their mean."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 11):
        self.bits = bits
        self.centre = vectors.mean(axis=0)
        self.longest = float(np.sqrt((vectors ** 2).sum(axis=1).max()))
        self.planes = np.random.default_rng(seed).normal(size=(trees, vectors.shape[1], bits))
        self.orders, self.strings = [], []
        for tree in range(trees):
            codes = self.hash(vectors, tree)
            order = np.argsort(codes, kind="stable")
            self.orders.append(order)
            self.strings.append(codes[order])

    def hash(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        sides = (vectors - self.centre) @ self.planes[tree] > 0
        return sides @ (np.int64(1) << np.arange(self.bits - 1, -1, -1, dtype=np.int64))

    def ranges(self, queries: np.ndarray, enough: float) -> tuple[np.ndarray, np.ndarray]:
        """For each query and tree, the stretch of sorted strings under the common depth."""
        codes = np.stack([self.hash(queries, tree) for tree in range(len(self.orders))], axis=1)
        low, high = np.zeros_like(codes), np.zeros_like(codes)
        open_rows = np.arange(len(queries))
        for depth in range(self.bits, -1, -1):  # all trees go up together
            prefix = codes[open_rows] >> (self.bits - depth)
            for tree, strings in enumerate(self.strings):
                first = prefix[:, tree] << (self.bits - depth)
                low[open_rows, tree] = np.searchsorted(strings, first)
                high[open_rows, tree] = np.searchsorted(strings, first + (np.int64(1) << (self.bits - depth)))
            open_rows = open_rows[(high[open_rows] - low[open_rows]).sum(axis=1) < enough]
            if not len(open_rows):
                break
        return low, high


def search(ids, vectors, query_ids, queries, k, effort=EFFORT):
    """Up to ``k`` of the best ``(query, id, inner product)`` for each query within one block."""
    forest = PrefixForest(vectors)
    low, high = forest.ranges(queries, max(effort * len(vectors), LEAST * k))
    rough, rough_queries = vectors.astype(np.float32), queries.astype(np.float32)
    out = [[], [], []]
    for row in range(len(queries)):
        seen = np.zeros(len(vectors), bool)
        for tree, order in enumerate(forest.orders):
            seen[order[low[row, tree]:high[row, tree]]] = True
        near = np.flatnonzero(seen & (ids != query_ids[row]))
        if len(near) > k:  # single precision leaves out what is clearly too low
            products = rough[near] @ rough_queries[row]
            lowest = np.partition(products, len(near) - k)[len(near) - k]
            size = np.linalg.norm(queries[row]) * forest.longest
            near = near[products >= lowest - 1e-5 * size]
        # Row sums add in one order for every row, so equal vectors get equal products.
        products = (vectors[near] * queries[row]).sum(axis=1)
        best = best_of(ids[near], products, k)
        for part, values in zip(out, (np.full(len(best), query_ids[row]), ids[near][best], products[best]), strict=True):
            part.append(values)
    return tuple(map(np.concatenate, out))


def nearest(vectors: DataFrame, is_query, k: int, *, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors by inner product found for every row where ``is_query`` holds.

    Gives ``(query_id, rank, vec_id, score)``.  Rows with a null key, and vectors that are null,
    empty, zero or hold null or non-finite numbers, take no part.  All vectors need one length.
    Rows that repeat a key take part once each, but never answer a query of their own key.
    """
    usable = (vectors.where(F.col(key).isNotNull() & finite(F.col(vector)))
              .where(F.exists(vector, lambda x: x != 0)))
    columns = F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")
    return search_blocks(usable.select(*columns), usable.where(is_query).select(*columns), k, search, "double")
