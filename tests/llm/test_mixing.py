import random
import re

from rdfloom.llm import mixing
from tests.llm.odd_rows import SCHEMA, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    """Share out by weight again and again until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s])
    names += [None] if None in sizes else []
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        share = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        over = {s for s in names if s not in full and share[s] > most * sizes[s]}
        if not over:
            return share
        full |= over


def test_targets_and_takings(spark):
    rng = random.Random(5)
    rows = [(i, " ".join("w" for _ in range(rng.randrange(1, 90))), "en",
             rng.choice([None, "a", "b", "Z", "é", "tiny"] if i % 50 == 0 else [None, "a", "Z", "b"]), 0)
            for i in range(3000)]
    rows += [(i, "lots of words " * 40, "en", "hot", 0) for i in range(3000, 12_000)]
    sizes = {}
    for r in rows:
        sizes[r[3]] = sizes.get(r[3], 0) + len(WORD.findall(r[1]))
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    out = mixing.mix(df).collect()
    assert len(out) == len(rows)
    targets, taken = expected_targets(sizes), {}
    for r in out:
        assert abs(r.target - targets[r.source]) < 1e-6 * max(1, r.target)
        assert r.source_size == sizes[r.source] and r.taken == r.copies * r.size and 0 <= r.copies <= 3
        taken[r.source] = taken.get(r.source, 0) + r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 60
    again = {(r.doc_id, r.taken) for r in mixing.mix(df.repartition(3)).collect()}
    assert again == {(r.doc_id, r.taken) for r in out}


def test_preferred_documents_are_taken_more_often(spark):
    rows = [(i, "a b c d", "en", "big" if i % 10 else "small", i % 2) for i in range(4000)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "n_chars * 9.0 + 1 as liking")
    out = mixing.mix(df, preference="liking", weights=(1, 3)).where("source = 'big'").groupBy("n_chars")
    share = {r.n_chars: r.share for r in out.agg({"copies": "avg"}).toDF("n_chars", "share").collect()}
    assert share[1] > share[0] + 0.1


def test_odd_rows_and_clashing_columns(spark):
    df = spark.createDataFrame(odd_documents(), SCHEMA).selectExpr("*", "'old' as size", "1 as target")
    out = mixing.mix(df)
    assert out.count() == df.count() and out.columns.count("size") == 1
    assert out.where("text is null").selectExpr("max(taken)").first()[0] == 0
    assert mixing.mix(df.limit(0)).count() == 0
    assert mixing.mix(df.where("text is null")).selectExpr("sum(taken)").first()[0] == 0


def test_empty_texts_are_repeated_no_more_than_others(spark):
    rows = [(i, "a b c", "big") for i in range(30)] + [(100 + i, "" if i % 2 else "a b", "few") for i in range(6)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 5)).collect()
    assert max(r.copies for r in found) == 3
