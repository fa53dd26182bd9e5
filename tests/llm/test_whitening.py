from math import floor, inf, nan

import numpy as np
import pytest

from rdfloom.llm import whitening
from rdfloom.llm.spectrum import Spectrum
from rdfloom.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int"


def vectors(n=900, size=12):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(n, size)) @ np.diag(np.linspace(1, 3, size)) @ rng.normal(size=(size, size)) / 9
    x[n // 2:] = x[0]  # half of all rows are copies
    return np.float32(x)


@pytest.mark.parametrize("repeated", [False, True])
def test_updates_give_the_decomposition_of_all_vectors(repeated):
    x = np.floor(vectors(200) * 1024).astype(np.int64)
    if repeated:
        x[:, 3], x[:, 4] = x[:, 2], 7
    one, other = Spectrum(12), Spectrum(12)
    one.add(x[:5])
    one.add(x[5:120])
    other.add(x[120:])
    one.merge(other)
    centred = x - x.mean(axis=0)
    scatter = centred.T @ centred
    assert one.n == 200 and (one.sums == x.sum(axis=0)).all()
    assert np.abs(one.vectors * one.values @ one.vectors.T - scatter).max() < 1e-12 * np.trace(scatter)
    assert np.abs(one.vectors.T @ one.vectors - np.eye(12)).max() < 1e-12


def test_whitened_vectors_equal_a_direct_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    x = vectors()
    rows = [(i, [float(v) for v in row], 1) for i, row in enumerate(x)]
    odd = [None, [], [1.0] * 3, [nan] * 12, [inf] + [0.0] * 11, [None] + [0.0] * 11]
    table = spark.createDataFrame(rows + [(5000 + i, v, 1) for i, v in enumerate(odd)], SCHEMA).repartition(5)
    found = whiten(table).collect()

    whole = np.array([[floor(1024 * float(v)) + 100_000 for v in row] for row in x])
    n, sums = len(whole), whole.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(whole.T, bias=True))
    expected = (whole - sums / n) @ components[:, ::-1] / np.sqrt(values[::-1])
    got = np.zeros((n, 8))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.identity_error < 1e-9
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12
    assert len(found) == 8 * n
    signs = np.sign((got * expected[:, :8]).sum(axis=0))
    assert np.abs(got * signs - expected[:, :8]).max() < 1e-9
    exact = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums, strict=True)) for row in whole]
    assert all(int(r.deviation) == exact[r.vec_id] for r in found)


def test_tables_without_variance(spark):
    row = (1, [0.5, 0.25], 0)
    for rows in ([], [row], [row] * 3, [(1, None, 0)]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    found = whiten(spark.createDataFrame([row, (2, [0.5, 0.75], 0)], SCHEMA)).collect()
    assert sorted((r.vec_id, r.component, abs(round(r.whitened, 9)), round(r.explained, 9)) for r in found) == [(1, 1, 1, 1), (2, 1, 1, 1)]


def test_deviations_beyond_64_bits_stay_exact(spark):
    rows = [(i, [float(i % 2 * 3_000_000)] * 4, 0) for i in range(10)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {int(r.deviation) for r in found} == {4 * (5 * 3_000_000 * 1024) ** 2}
