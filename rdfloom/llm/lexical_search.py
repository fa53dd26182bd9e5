"""Ranked lexical search of many items at once by a dual-tree search.

Items and documents are vectors over the items' terms: an item holds its terms' weights, a
document what each of its terms is worth there.  Both are put into trees whose nodes hold the
maxima of their vectors' coordinates.  The product of two nodes' maxima bounds the score of
every item in one with every document in the other, so a pair of nodes whose bound is below
the weakest k-th score of its items is left out as a whole.  The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rdfloom.llm.words import words_of

#: ASCII bytes that are neither letters nor digits; they part terms.
PARTING = tuple(b for b in range(128) if not chr(b).isalnum())
#: Bytes of items searched in one pass over the documents.
ITEM_BYTES = 128 << 10
#: Numbers in the document vectors that a task holds at once.
VECTOR_CELLS = 1 << 22
#: Items and documents in a leaf.
LEAF = 16
#: Weights and worths are whole numbers; up to this sum, doubles hold them exactly.
_EXACT = 1 << 53


@dataclass
class Node:
    """Vectors with the maxima of their coordinates; ``terms`` are those above 0."""

    rows: np.ndarray
    maxima: np.ndarray
    terms: np.ndarray
    children: list[Node] = field(default_factory=list)


def tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Halves rows by which of two unlike rows they resemble more, down to leaves."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    maxima = own.max(axis=0)
    node = Node(rows, maxima, np.flatnonzero(maxima))
    if len(rows) > LEAF:
        shared = (own > 0)[:, node.terms].astype(np.float32)
        size = np.sqrt(np.maximum(shared.sum(axis=1), 1))
        first = np.argmin(shared @ shared[0] / size)
        nearness = shared @ shared[first] / size
        second = np.argmin(nearness)
        order = np.argsort(nearness - shared @ shared[second] / size, kind="stable")
        half = len(rows) // 2
        node.children = [tree(vectors, rows[order[:half]]), tree(vectors, rows[order[half:]])]
    return node


class Best:
    """The ``k`` highest scores of each item so far, equal scores by document id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.weakest = np.ones(items, np.int64)  # a score of 0 is no result
        self.scores = [np.zeros(0, np.int64)] * items
        self.ids = [np.zeros(0, np.int64)] * items

    def offer(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        near = scores >= self.weakest[item]
        if near.any():
            scores, ids = np.append(self.scores[item], scores[near]), np.append(self.ids[item], ids[near])
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores[item], self.ids[item] = scores[order], ids[order]
            if len(order) == self.k:
                self.weakest[item] = scores[order[-1]]


def search(items: np.ndarray, item_tree: Node, documents: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Offer ``best`` every document that can be among an item's highest."""
    open_pairs = [(item_tree, tree(documents))]
    while open_pairs:
        asked, found = open_pairs.pop()
        if asked.maxima[asked.terms] @ found.maxima[asked.terms] < best.weakest[asked.rows].min():
            continue
        if asked.children and (len(asked.rows) >= len(found.rows) or not found.children):
            open_pairs += [(child, found) for child in asked.children]
        elif found.children:  # the more promising half is searched first and raises the bar for the other
            bounds = [asked.maxima[asked.terms] @ child.maxima[asked.terms] for child in found.children]
            open_pairs += [(asked, found.children[i]) for i in np.argsort(bounds, kind="stable")]
        else:
            scores = items[np.ix_(asked.rows, asked.terms)] @ documents[np.ix_(found.rows, asked.terms)].T
            for item, row in zip(asked.rows.tolist(), scores.astype(np.int64), strict=True):
                best.offer(item, row, ids[found.rows])


def term_counts(texts: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple]:
    """``(first, lengths, text, term, count)`` for runs of texts: all terms of each text by number, and
    how often each text holds each term of the sorted ``vocabulary``."""
    for words in words_of(texts, lower=True, parting=PARTING):
        at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
        text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
        known = vocabulary[at] == words.hashes
        cells, counts = np.unique(text[known] * len(vocabulary) + at[known], return_counts=True)
        yield words.first, np.diff(words.bounds), cells // len(vocabulary), cells % len(vocabulary), counts


def _statistics(texts: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Number of texts with terms, number of all terms, and of texts that hold each known term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for _, lengths, _, terms, _ in term_counts(batch.column(0), vocabulary):
                held[:2] += (lengths > 0).sum(), lengths.sum()
                held[2:] += np.bincount(terms, minlength=len(vocabulary))
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["place", "n"])

    total = np.zeros(len(vocabulary) + 2, np.int64)
    for row in texts.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        total[row["place"]] = row["n"]
    return int(total[0]), int(total[1]), total[2:]


def _top_documents(documents: DataFrame, texts: list[str], k: int) -> DataFrame:
    """``(item, id, score)``: the best documents of each of ``texts`` in every partition."""
    wanted = pa.array(texts, pa.string())
    terms = [words.hashes for words in words_of(wanted, lower=True, parting=PARTING)]
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *terms]))  # never empty
    n_texts, n_terms, frequency = _statistics(documents.select("text"), vocabulary)
    weight = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * f + 1))) for f in frequency.tolist()])
    items = np.zeros((len(texts), len(vocabulary)))
    for first, _, text, term, count in term_counts(wanted, vocabulary):
        items[first + text, term] = count * weight[term]
    exact = float if items.sum(axis=1).max() * 10**6 < _EXACT else np.int64
    items = items.astype(exact)
    item_tree = tree(items)
    at_once = max(LEAF, VECTOR_CELLS // len(vocabulary))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(texts), k)
        vectors, ids = np.zeros((at_once, len(vocabulary)), exact), np.zeros(at_once, np.int64)
        filled = 0
        for batch in batches:
            own_ids = batch.column("id").to_numpy(zero_copy_only=False)
            for first, lengths, text, term, count in term_counts(batch.column("text"), vocabulary):
                # Python's whole numbers don't overflow in large corpora.
                damping = np.array([75 + 25 * n * n_texts // max(1, n_terms) for n in lengths.tolist()], np.int64)
                worth = 10**9 * count // (1000 * count + 12 * damping[text])
                for begin in range(0, len(lengths), at_once):
                    end = min(begin + at_once, len(lengths))
                    if filled + end - begin > at_once:
                        search(items, item_tree, vectors[:filled], ids[:filled], best)
                        vectors[:filled], filled = 0, 0
                    own = slice(*np.searchsorted(text, [begin, end]))
                    vectors[filled + text[own] - begin, term[own]] = worth[own]
                    ids[filled:filled + end - begin] = own_ids[first + begin:first + end]
                    filled += end - begin
        if filled:
            search(items, item_tree, vectors[:filled], ids[:filled], best)
        columns = [np.repeat(np.arange(len(texts)), [len(i) for i in best.ids]), np.concatenate(best.ids),
                   np.concatenate(best.scores)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "id", "score"])

    return documents.where("id is not null").mapInArrow(rank, "item long, id long, score long")


def rank(documents: DataFrame, items: DataFrame, k: int = 20, *, text: str = "text", key: str = "doc_id",
         item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(item, rank, key, score)``: each item's ``k`` highest-scoring documents, equal scores by key.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z folded.  All
    documents count in the statistics; those without an integer key can't be named in a result.
    Rows that repeat a document are documents of their own.  An item whose id repeats with
    different texts is searched with all of them together.  Null and empty texts have no terms.
    Items are searched in passes of about ``ITEM_BYTES``, each with all documents.
    """
    asked = (items.where(F.col(item_text).isNotNull()).groupBy(F.col(item).alias("_item"))
             .agg(F.array_join(F.array_sort(F.collect_set(item_text)), "\n").alias("_text")))
    passes = -(-(asked.agg(F.sum(F.octet_length("_text"))).first()[0] or 0) // ITEM_BYTES)
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    found = []
    for number in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("_item"), F.lit(passes)) == number).orderBy("_item").collect()
        if rows:
            names = documents.sparkSession.createDataFrame([(i, r["_item"]) for i, r in enumerate(rows)],
                                                           f"item long, _item {items.schema[item].dataType.simpleString()}")
            found.append(_top_documents(texts, [r["_text"] for r in rows], k).join(F.broadcast(names), "item").drop("item"))
    if not found:
        return documents.sparkSession.createDataFrame([], f"{item} long, rank int, {key} long, score long")
    union = found[0]
    for more in found[1:]:
        union = union.union(more)
    best = Window.partitionBy("_item").orderBy(F.desc("score"), "id")
    return (union.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("_item").alias(item), "rank", F.col("id").alias(key), "score"))
