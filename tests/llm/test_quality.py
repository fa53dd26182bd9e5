import random

import numpy as np
import pyarrow as pa

from rdfloom.llm import quality
from tests.llm.odd_rows import SCHEMA, odd_documents, sentence


def made_up(rng, good):
    """Made-up text: plain sentences are good; shouted, marked or stuttering ones are bad."""
    text = sentence(rng, rng.randrange(20, 200))
    if good:
        return text
    kind = rng.randrange(3)
    return text.upper().replace(" ", "!! ") if kind == 0 else text.replace(" ", "$$$ ") if kind == 1 else "buy " * 99


def test_unseen_documents_are_ranked(spark):
    rng = random.Random(1)
    labels = [(i, int(rng.random() < 0.8)) for i in range(600)]
    documents = [(i, made_up(rng, good), "en", "s", 0) for i, good in labels]
    df = spark.createDataFrame(documents, SCHEMA)
    seen = spark.createDataFrame([x for x in labels if x[0] % 3], "doc_id long, quality int")
    model = quality.train(df, seen)
    scores = {r[0]: r[1] for r in df.select("doc_id", quality.quality_score(model, df.text)).collect()}
    unseen = [(scores[i], good) for i, good in labels if i % 3 == 0]
    assert all(0 <= s <= 1 for s, _ in unseen)
    assert np.mean([(s >= quality.GOOD_SCORE) == good for s, good in unseen]) > 0.95
    again = quality.train(df.repartition(3), seen)
    assert np.allclose(again.weights, model.weights)


def test_small_blocks_rank_unseen_documents_too(spark):
    rng = random.Random(2)
    labels = [(i, int(rng.random() < 0.8)) for i in range(600)]
    df = spark.createDataFrame([(i, made_up(rng, good), "en", "s", 0) for i, good in labels], SCHEMA)
    model = quality.train(df, spark.createDataFrame([x for x in labels if x[0] % 3], "doc_id long, quality int"), block_rows=100)
    scores = {r[0]: r[1] for r in df.select("doc_id", quality.quality_score(model, df.text)).collect()}
    assert np.mean([(scores[i] >= quality.GOOD_SCORE) == good for i, good in labels if i % 3 == 0]) > 0.95


def test_every_labelled_document_counts(spark):
    df = spark.range(21_000).selectExpr("id as doc_id", "if(id % 7 = 0, 'z', 'ab') as text", "int(id % 5 > 0) as quality")
    shares = quality.train(df.drop("quality"), df.drop("text")).shares
    assert np.allclose(shares[[97, 98, 122]], np.array([18_000, 18_000, 3_000]) / 39_000, rtol=1e-4)


def test_odd_texts_get_scores(spark):
    df = spark.createDataFrame(odd_documents(), SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (3, None), (4, 7)],
                                   "doc_id long, quality int")
    model = quality.train(df, labels)
    rows = df.select("text", quality.quality_score(model, df.text).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in rows)
    assert len({r.s for r in rows if not r.text}) == 1


def test_without_two_labels_every_document_is_kept(spark):
    df = spark.createDataFrame(odd_documents(), SCHEMA)
    model = quality.train(df, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in df.select(quality.quality_score(model, df.text)).collect()} == {0.5}


def test_features_count_repetition():
    row = quality.text_features(pa.array(["a a b A", None, "b"]))
    assert row[0, 256:].tolist() == [7, 4, 2, 1] and row[1].sum() == 0 and row[2, 257] == 1
