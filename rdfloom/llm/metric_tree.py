"""Exact top-k search by inner product with a paged metric tree.

The largest inner product is a nearest neighbour search after adding one coordinate: with
``w = sqrt(L - |x|^2)``, where L is the largest squared length, every (x, w) is equally long,
and its distance from (q, 0) falls as the product of x and q rises.  The tree's pages hold a
centre, the covering radius of what is below, and distances from the parent's centre.  The
search opens pages best first and skips those that the triangle inequality rules out, often
from the stored parent distance alone.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rdfloom.llm.vectors import best_of, finite, search_blocks

#: Vectors in a leaf page and children of an inner page.
PAGE = 2048
FAN_OUT = 16
#: Distances are rounded numbers; bounds give way by this much.
SLACK = 1e-7


class Page:
    """A node over the points ``start .. stop - 1``.

    A leaf holds each point's distance from the node's centre; an inner page holds its
    children's centres, radii and distances from its own centre.
    """

    __slots__ = ("start", "stop", "centre", "radius", "apart", "children", "centres", "radii")

    def __init__(self, points: np.ndarray, order: np.ndarray, start: int, stop: int, rng):
        """Build the page and those below; ``order[start:stop]`` is arranged page by page."""
        self.start, self.stop = start, stop
        own = points[order[start:stop]]
        self.centre = own.mean(axis=0)
        self.apart = np.sqrt(((own - self.centre) ** 2).sum(axis=1))
        self.radius, self.children = float(self.apart.max()), None
        if len(own) <= PAGE or self.radius == 0:
            return
        seeds = own[rng.choice(len(own), FAN_OUT, replace=False)]
        part = np.argmin((seeds ** 2).sum(axis=1) - 2 * own @ seeds.T, axis=1)
        if part.min() == part.max():  # seeds that coincide: halve by distance from the centre
            part = (np.argsort(np.argsort(self.apart, kind="stable")) >= len(own) // 2).astype(int)
        arranged = np.argsort(part, kind="stable")
        order[start:stop] = order[start:stop][arranged]
        cuts = start + np.flatnonzero(np.diff(part[arranged], prepend=-1, append=FAN_OUT))
        self.children = [Page(points, order, a, b, rng) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
        self.centres = np.stack([c.centre for c in self.children])
        self.radii = np.array([c.radius for c in self.children])
        self.apart = np.sqrt(((self.centres - self.centre) ** 2).sum(axis=1))


def search(ids, vectors, query_ids, queries, k):
    """The ``k`` best ``(query, id, inner product)`` for each query within one block of whole numbers."""
    lengths = (vectors ** 2).sum(axis=1)
    points = np.hstack([vectors, np.sqrt(lengths.max() - lengths)[:, None]])
    order = np.arange(len(ids))
    root = Page(points, order, 0, len(ids), np.random.default_rng(5))
    ids, vectors = ids[order], vectors[order]
    out = [[], [], []]
    for query_id, query in zip(query_ids, queries, strict=True):
        goal = np.append(query, 0.0)
        # Squared distance = |q|^2 + L - 2 * product, so a product bounds a distance and back.
        constant = float(query @ query + lengths.max())
        found_ids, found = np.zeros(0, np.int64), np.zeros(0)
        worst, reach = -np.inf, np.inf
        start = float(np.sqrt(((root.centre - goal) ** 2).sum()))
        heap, count = [(max(0.0, start - root.radius), 0, start, root)], 1
        while heap:
            bound, _, distance, page = heapq.heappop(heap)
            if bound > reach:
                break
            # By the triangle inequality nothing is nearer than the difference of two known distances.
            least = np.abs(distance - page.apart)
            if page.children is None:
                near = page.start + np.flatnonzero(least <= reach)
                rows = slice(page.start, page.stop) if len(near) == page.stop - page.start else near
                products = vectors[rows] @ query
                better = products >= worst
                if not better.any():
                    continue
                near, products = near[better], products[better]
                other = ids[near] != query_id
                found = np.concatenate([found, products[other]])
                found_ids = np.concatenate([found_ids, ids[near[other]]])
                best = best_of(found_ids, found, k)
                found, found_ids = found[best], found_ids[best]
                if len(found) == k:
                    worst = found[-1]
                    reach = float(np.sqrt(max(0.0, constant - 2 * worst)))
                    reach += SLACK * (1 + reach)
            else:
                for i in np.flatnonzero(least - page.radii <= reach):
                    away = float(np.sqrt(((page.centres[i] - goal) ** 2).sum()))
                    if (bound := max(0.0, away - page.radii[i])) <= reach:
                        heapq.heappush(heap, (bound, count, away, page.children[i]))
                        count += 1
        for part, values in zip(out, (np.full(len(found), query_id), found_ids, found), strict=True):
            part.append(values)
    query, found, score = map(np.concatenate, out)
    return query, found, score.astype(np.int64)


def top_products(vectors: DataFrame, is_query, k: int, *, levels: int = 256, key: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """The exact ``k`` highest inner products of quantised vectors for every row where ``is_query`` holds.

    A component x becomes ``floor(levels * x)``, so products are whole numbers, exact while below
    2**53.  Gives ``(query_id, rank, vec_id, score)``, ties to smaller ids.  Rows with a null key, and
    vectors that are null, empty or hold null or non-finite numbers, take no part; zero vectors do.
    All vectors need one length.  Rows that repeat a key never answer a query of their own key.
    """
    usable = vectors.where(F.col(key).isNotNull() & finite(F.col(vector)))
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * levels).cast("double"))
    columns = F.col(key).cast("long").alias("id"), whole.alias("v")
    return search_blocks(usable.select(*columns), usable.where(is_query).select(*columns), k, search, "long")
