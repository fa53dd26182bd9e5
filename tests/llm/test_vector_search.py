import numpy as np
from pyspark.sql import functions as F

from rdfloom.llm import metric_tree, prefix_forest, vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def table(n=1500, size=24, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, size)) + rng.normal(size=(8, size))[rng.integers(0, 8, n)]
    x /= np.linalg.norm(x, axis=1)[:, None]
    x[n // 2:n // 2 + 90] = x[3]  # one vector many times: ties
    rows = [(i, [float(v) for v in np.float32(row)], 0) for i, row in enumerate(x)]
    odd = [None, [], [0.0] * size, [float("nan")] * size, [1.0] * (size - 1) + [float("inf")], [1.0] * (size - 1) + [None]]
    return rows, rows + [(n + i, v, 0) for i, v in enumerate(odd)] + [(None, rows[0][1], 0)]


def brute_force(ids, x, every, k):
    found = {}
    for q in np.flatnonzero(ids % every == 0):
        products = (x * x[q]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -products)) if ids[i] != ids[q]][:k]
        found[int(ids[q])] = [(int(ids[i]), products[i]) for i in order]
    return found


def by_query(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


def test_exact_search_equals_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 400)
    monkeypatch.setattr(vectors, "QUERY_ROWS", 20)
    clean, rows = table()
    ids = np.array([r[0] for r in clean] + [len(clean) + 2])
    x = np.floor(256 * np.array([r[1] for r in clean] + [[0.0] * 24], float))
    found = by_query(metric_tree.top_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, 5))
    assert found == brute_force(ids, x, 50, 5)


def test_forest_finds_most_neighbours_with_true_scores(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 800)
    clean, rows = table(seed=1)
    ids, x = np.array([r[0] for r in clean]), np.array([r[1] for r in clean], float)
    found = by_query(prefix_forest.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, 20))
    expected = brute_force(ids, x, 20, 20)
    assert found.keys() == expected.keys()
    hits = [len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) / 20 for q in expected]
    assert np.mean(hits) >= 0.9
    assert all(abs(s - x[i] @ x[q]) < 1e-12 for q, near in found.items() for i, s in near)


def test_repeated_query_rows_find_all_their_neighbours(spark):
    rows = table(300)[0]
    once, thrice = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(rows + rows[:1] * 2, SCHEMA)
    for search in (metric_tree.top_products, prefix_forest.nearest):
        found = by_query(search(thrice, F.col("vec_id") == 0, 20))
        assert len({i for i, _ in found[0]}) == 20
        assert found == by_query(search(once, F.col("vec_id") == 0, 20))


def test_few_rows_give_all_candidates_and_none_give_none(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [0.5, 0.5], 0), (2, None, 0)], SCHEMA)
    for search in (metric_tree.top_products, prefix_forest.nearest):
        assert [(r.query_id, r.vec_id) for r in search(df, F.col("vec_id") == 0, 5).collect()] == [(0, 1)]
        assert search(df.limit(0), F.lit(True), 5).count() == 0
        assert search(df.where("vec_id = 0"), F.lit(True), 5).count() == 0
