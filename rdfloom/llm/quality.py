"""Document quality by Bradley-Terry ranking.

A document's strength is a weighted sum of features of its whole text.  The weights are
learnt from pairs of a good and a bad document: the chance that the good one wins is the
logistic function of the difference of their strengths.  Documents meet in blocks that one
task can hold, and the weights of all blocks are averaged.  The cut between good and bad is
the quantile of the training strengths at the share of bad documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rdfloom.context import staged
from rdfloom.llm.staging import small_side
from rdfloom.llm.words import text_slices, words_of

#: Labelled documents that meet in one task, about.
BLOCK_ROWS = 5_000
#: Scores from here on count as good; the cut lies here.
GOOD_SCORE = 0.3
#: Pseudo bytes of average text added to each document, so that short ones stay near the average.
PRIOR_BYTES = 50
PAIRS, STEPS, RATE, RIDGE = 20_000, 400, 0.02, 1e-4
#: Parts of a unit that strengths are counted by for the cut.
CUT_PARTS = 4096


def text_features(texts: pa.Array) -> np.ndarray:
    """Byte counts (256), bytes, words, distinct words and words equal to their predecessor."""
    out = np.zeros((len(texts), 260), np.float32)
    for first, data, at in text_slices(texts):
        n = len(at) - 1
        place = np.repeat(np.arange(0, n * 256, 256), np.diff(at)) + data
        out[first:first + n, :256] = np.bincount(place, minlength=n * 256).reshape(n, 256)
        out[first:first + n, 256] = np.diff(at)
    for words in words_of(texts, lower=True):
        n = len(words.bounds) - 1
        counts = np.diff(words.bounds)
        doc = np.repeat(np.arange(n), counts)
        # Distinct (text, word) pairs; the text's number stands in the upper bits.
        keys = np.sort((doc.astype(np.uint64) << np.uint64(40)) | (words.hashes >> np.uint64(24)))
        fresh = np.ones(len(keys), bool)
        fresh[1:] = keys[1:] != keys[:-1]
        again = np.zeros(len(keys), bool)
        again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (doc[1:] == doc[:-1])
        rows = slice(words.first, words.first + n)
        out[rows, 257] = counts
        out[rows, 258] = np.bincount((keys[fresh] >> np.uint64(40)).astype(np.int64), minlength=n)
        out[rows, 259] = np.bincount(doc[again], minlength=n)
    return out


@dataclass(frozen=True)
class QualityModel:
    """Byte shares of the training texts, feature weights, the cut and the strengths' spread."""

    shares: np.ndarray
    weights: np.ndarray
    cut: float
    spread: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the cut lies at ``GOOD_SCORE``."""
        strength = (inputs(features, self.shares) @ self.weights - self.cut) / self.spread
        odds = np.clip(strength + np.log(GOOD_SCORE / (1 - GOOD_SCORE)), -700, 700)
        return np.round(1 / (1 + np.exp(-odds)), 12)  # equal texts score alike in any batch


def inputs(features: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """What strengths are sums of: smoothed byte shares, repetition and a constant."""
    features = features.astype(np.float64)
    size, words = features[:, 256:257], features[:, 257:258]
    spectrum = np.sqrt((features[:, :256] + PRIOR_BYTES * shares) / (size + PRIOR_BYTES))
    repeated = (words - features[:, 258:259]) / (words + 10)
    stuttered = features[:, 259:260] / (words + 10)
    return np.hstack([spectrum, repeated, stuttered, np.sqrt(stuttered)])


def pair_weights(features: np.ndarray, good: np.ndarray, shares: np.ndarray, seed: int = 0) -> np.ndarray | None:
    """Weights learnt from pairs in which every document takes part; ``None`` with one label only."""
    winners, losers = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(winners) or not len(losers):
        return None
    x = inputs(features, shares)
    scale = x.std(axis=0) + 1e-3
    z, pick = (x / scale).astype(np.float32), np.random.default_rng(seed)
    pairs = max(PAIRS, len(good))
    ahead = z[pick.permutation(np.resize(winners, pairs))] - z[pick.permutation(np.resize(losers, pairs))]
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(STEPS):
        upset = 1 / (1 + np.exp(np.clip(ahead @ weights.astype(np.float32), -80, 80)))
        speed = 0.9 * speed + ahead.T @ upset / pairs - RIDGE * weights
        weights = weights + RATE * speed
    return weights / scale


def train(documents: DataFrame, labels: DataFrame, *, text: str = "text", key: str = "doc_id",
          label: str = "quality", block_rows: int = BLOCK_ROWS) -> QualityModel:
    """Fit a model on all labelled documents; with one label only, every score is 0.5.

    ``labels`` holds ``key`` and ``label`` (1 good, 0 bad; other values and null keys are not used).
    Documents are dealt into blocks of about ``block_rows`` by a hash of their key.  Only sums, each
    block's weights and counts of strengths reach the driver.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
             .groupBy(F.col(key).alias("_key")).agg(F.max(F.col(label)).alias("_good")))
    measured = F.arrow_udf(_feature_bytes, "binary")
    rows = staged(documents.join(small_side(known), F.col(key) == F.col("_key"))
                  .select("_key", F.coalesce(F.col(text), F.lit("")).alias("_text"), "_good")
                  .select("_key", measured("_text").alias("_features"), "_good"), "quality-features")

    sums = rows.select("_features").mapInArrow(_byte_totals, "total binary").toArrow()["total"].to_pylist()
    total = sum(map(np.frombuffer, sums), np.zeros(256)) + 1e-3
    shares = total / total.sum()
    n, bad = rows.agg(F.count(F.lit(1)), F.count_if(F.col("_good") == 0)).first()

    def block_weights(block: pa.Table) -> pa.Table:
        block = block.sort_by([("_key", "ascending"), ("_features", "ascending")])
        weights = pair_weights(_features(block["_features"]), block["_good"].to_numpy() == 1, shares)
        found = [] if weights is None else [(len(block), weights.tobytes())]
        return pa.table({"n": pa.array([f[0] for f in found], pa.int64()), "weights": pa.array([f[1] for f in found], pa.binary())})

    block = F.pmod(F.xxhash64("_key"), F.lit(max(1, -(-n // block_rows))))
    blocks = sorted(rows.groupBy(block.alias("_block")).applyInArrow(block_weights, "n long, weights binary").collect())
    if not blocks:
        none = inputs(np.zeros((1, 260), np.float32), shares).shape[1]
        return QualityModel(shares, np.zeros(none), float(np.log(GOOD_SCORE / (1 - GOOD_SCORE))), 1.0)
    weights = np.average([np.frombuffer(b["weights"]) for b in blocks], axis=0, weights=[b["n"] for b in blocks])

    def parts(features: pa.Array) -> pa.Array:
        return pa.array(np.round(inputs(_features(features), shares) @ weights * CUT_PARTS).astype(np.int64))

    counts = rows.select(F.arrow_udf(parts, "long")("_features").alias("part")).groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    cut, mean, square = counts.agg(F.percentile("part", F.lit(bad / n), F.col("n")), F.sum(F.col("n") * F.col("part")) / n,
                                   F.sum(F.col("n") * F.col("part") * F.col("part")) / n).first()
    return QualityModel(shares, weights, cut / CUT_PARTS, float(np.sqrt(max(square - mean * mean, 0))) / CUT_PARTS or 1.0)


def _features(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), np.float32).reshape(-1, 260)


def _byte_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte occurs in a partition's texts."""
    total = np.zeros(256)
    for batch in batches:
        total += _features(batch.column(0))[:, :256].sum(axis=0, dtype=np.float64)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])


def _feature_bytes(texts: pa.Array) -> pa.Array:
    return pa.array([row.tobytes() for row in text_features(texts)], pa.binary())


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score of a text from 0 to 1, higher if it is likelier good; null texts score as empty ones."""
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(text_features(texts)), pa.float64())

    return F.arrow_udf(scores, "double")(F.coalesce(text, F.lit("")))
