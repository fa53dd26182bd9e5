"""Eigenvalues and eigenvectors of a scatter matrix that grows by one vector at a time."""

from __future__ import annotations

import numpy as np

#: Couplings below this share of the largest eigenvalue change nothing and are left out.
DEFLATION = 8 * np.finfo(float).eps
#: Halvings that place a root between its neighbours.
HALVINGS = 54
#: Vectors that are reduced to as many directions as they have dimensions before they are applied.
BLOCK = 4096


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``roots[j] - poles[i]`` for the roots of ``1 + sum(weights / (poles - x)) = 0``.

    ``poles`` rise and ``weights`` are positive, so one root lies above each pole.  Roots are
    measured from their nearest pole, which keeps small distances exact.
    """
    n = len(poles)
    upper = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (upper - poles) / 2
    above_middle = 1 + (1 / (poles - (poles + middle)[:, None])) @ weights < 0
    near = np.arange(n) + (above_middle & (np.arange(n) < n - 1))
    from_near = poles - poles[near][:, None]
    low, high = poles - poles[near], upper - poles[near]
    low, high = np.where(above_middle, low + middle, low), np.where(above_middle, high, low + middle)
    terms = np.empty((n, n))
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(HALVINGS):
            x = (low + high) / 2
            np.subtract(from_near, x[:, None], out=terms)
            np.reciprocal(terms, out=terms)
            above = terms @ weights < -1
            low, high = np.where(above, x, low), np.where(above, high, x)
    return x - from_near.T


class Spectrum:
    """Count, exact sums, and the decomposed scatter around the mean of whole-number vectors."""

    def __init__(self, size: int):
        self.n = 0
        self.sums = np.zeros(size, np.int64)
        self.values = np.zeros(size)
        self.vectors = np.eye(size)

    def update(self, direction: np.ndarray) -> None:
        """Add the outer product of ``direction`` with itself."""
        z = self.vectors.T @ direction
        scale = max(self.values[-1], z @ z)
        if scale == 0:
            return
        values, vectors = self.values, self.vectors
        # Equal eigenvalues: turn their vectors so that only the last of them is touched.
        for i in np.flatnonzero(np.diff(values) <= DEFLATION * scale):
            length = np.hypot(z[i], z[i + 1])
            if length > 0:
                c, s = z[i + 1] / length, z[i] / length
                vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
                z[i], z[i + 1] = 0, length
        touched = np.flatnonzero(z * z > DEFLATION * scale)
        if len(touched):
            poles = values[touched]
            away = secular_roots(poles, z[touched] ** 2)
            # Weights for which the computed roots are exact give orthogonal vectors.
            gaps = poles[None, :] - poles[:, None]
            np.fill_diagonal(gaps, 1)
            ratio = away / gaps
            np.fill_diagonal(ratio, np.diagonal(away))
            turned = np.sqrt(np.abs(np.prod(ratio, axis=1)))[:, None] * np.sign(z[touched])[:, None] / away
            vectors[:, touched] = vectors[:, touched] @ (turned / np.linalg.norm(turned, axis=0))
            values[touched] = poles + np.diagonal(away)
        order = np.argsort(values, kind="stable")
        self.values, self.vectors = values[order], vectors[:, order]

    def _shift(self, n: int, sums: np.ndarray) -> None:
        """Take in the distance between the means of the vectors here and of ``n`` more."""
        if self.n and n:
            self.update((self.sums / self.n - sums / n) * np.sqrt(self.n * (n / (self.n + n))))
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, rows: np.ndarray) -> None:
        """Add vectors; many at once go through the few directions with the same scatter."""
        for begin in range(0, len(rows), BLOCK):
            block = rows[begin:begin + BLOCK]
            sums = block.sum(axis=0)
            centred = block - sums / len(block)
            for direction in np.linalg.qr(centred, mode="r") if len(block) > block.shape[1] else centred:
                self.update(direction)
            self._shift(len(block), sums)

    def merge(self, other: Spectrum) -> None:
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self.update(vector * np.sqrt(value))
        self._shift(other.n, other.sums)
