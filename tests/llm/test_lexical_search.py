import math
import re
from collections import Counter

import pytest

from rdfloom.llm import lexical_search
from rdfloom.llm.lexical_search import rank
from tests.llm.odd_rows import SCHEMA, odd_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = [(1, "w1 w2 W3 w3"), (2, "w17, w18; w19! w20 w21 w22 w23 w24"), (3, None), (4, "..."), (5, "é×ü ab one TWO"),
         (6, "ab"), (6, "ab"), (7, "w5 w6"), (7, "w7")]


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(rows, items, k):
    counted = [(r[0], Counter(terms(r[1]))) for r in rows]
    n = sum(bool(c) for _, c in counted)
    total = sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    texts = {}
    for i, text in sorted(set((i, t) for i, t in items if t is not None)):
        texts[i] = texts.get(i, "") + "\n" + text
    found = {}
    for i, text in texts.items():
        scores = []
        for key, c in counted:
            m = 75 + 25 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if c[t])
            if score and key is not None:
                scores.append((-score, key))
        found |= {(i, place): (key, -score) for place, (score, key) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("sizes", [{}, {"VECTOR_CELLS": 500, "LEAF": 2, "ITEM_BYTES": 30}])
def test_results_equal_scoring_every_pair(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(lexical_search, name, value)
    rows = odd_documents()
    documents = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("source", "score").repartition(3)
    found = rank(documents, spark.createDataFrame(ITEMS, "item_id int, text string"), 20)
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found.collect()} == brute_force(rows, ITEMS, 20)


def test_no_items_and_no_documents(spark):
    documents = spark.createDataFrame(odd_documents(), SCHEMA)
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert rank(documents.limit(0), items).count() == 0
    assert rank(documents, items.limit(0)).count() == 0
