"""Whitening of vectors by an eigendecomposition that is grown in parts.

Every partition grows a spectrum of its own from centred rank-one updates.  Spectra are merged
by rank-one updates too, some per task and in turns.  Their common basis is then refined: the
covariance in that basis is summed over all vectors and solved once more (Rayleigh-Ritz), which
removes what the updates rounded off.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rdfloom.context import staged
from rdfloom.llm.spectrum import Spectrum
from rdfloom.llm.vectors import finite

#: Numbers become whole by this factor and offset, so that their sums are exact.
SCALE, OFFSET = 1024, 100_000
#: Partial results that one task merges.
FAN_IN = 32
#: Eigenvalues below this share of all variance are rounding, not directions.
NO_VARIANCE = 1e-13

_PART = "part long, state binary"


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """The rows of a list column as exact whole numbers."""
    size = len(vectors[0]) if len(vectors) else 0
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), size)
    return np.floor(SCALE * values).astype(np.int64) + OFFSET


def _gathered(vectors: DataFrame, start: Callable, add: Callable, merge: Callable):
    """One state of all ``vectors``: each partition adds to its own, and these are merged in turns.

    ``None`` if there are no vectors.  No task and not the driver holds more than ``FAN_IN`` states.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            if len(batch):
                rows = whole_numbers(batch.column(0))
                state = start(rows.shape[1]) if state is None else state
                state = add(state, rows)
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([pickle.dumps(state)])],
                                             names=["part", "state"])

    def merged(group: pa.Table) -> pa.Table:
        states = map(pickle.loads, group.sort_by("part")["state"].to_pylist())
        total = next(states)
        for state in states:
            total = merge(total, state)
        return pa.table({"part": [group["part"][0].as_py() // FAN_IN], "state": [pickle.dumps(total)]},
                        schema=pa.schema([("part", pa.int64()), ("state", pa.binary())]))

    states = staged(vectors.mapInArrow(gather, _PART), "vector-states")
    while states.count() > 1:
        states = staged(states.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(merged, _PART), "vector-states")
    last = states.first()
    return last and pickle.loads(last["state"])


def _added(spectrum: Spectrum, rows: np.ndarray) -> Spectrum:
    spectrum.add(rows)
    return spectrum


def _merged(one: Spectrum, other: Spectrum) -> Spectrum:
    one.merge(other)
    return one


def _scatter(vectors: DataFrame, project: Callable, size: int) -> np.ndarray:
    """Summed outer products of all projected vectors."""
    def add(total: np.ndarray, rows: np.ndarray) -> np.ndarray:
        projected = project(rows)
        return total + projected.T @ projected

    return _gathered(vectors, lambda _: np.zeros((size, size)), add, np.add)


def usable(table: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is finite throughout and as long as most are (of equally common lengths, the longest)."""
    table = table.where(finite(F.col(vector)))
    length = table.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return table.where(F.size(vector) == length["size"]) if length else table


class Whitening:
    """Mean and strongest components of a table's vectors, and how to apply them.

    ``n`` vectors have per-dimension sums ``sums``; ``components`` has a unit eigenvector of
    their covariance per column, with eigenvalues ``values``, largest first; ``trace`` is all
    variance.  ``identity_error`` says how far the covariance of the whitened vectors, summed over all of
    them, is from the identity at most.  Directions without variance can't be whitened and are left out.
    """

    def __init__(self, vectors: DataFrame, components: int):
        spectrum = _gathered(vectors, Spectrum, _added, _merged)
        self.n, self.identity_error = (spectrum.n if spectrum else 0), 0.0
        self.sums, self.trace = (spectrum.sums if spectrum else np.zeros(1, np.int64)), 0.0
        self.values, self.components = np.zeros(0), np.zeros((len(self.sums), 0))
        if not self.n:
            return
        mean, basis = self.sums / self.n, spectrum.vectors
        covariance = _scatter(vectors, lambda rows: (rows - mean) @ basis, len(mean)) / self.n
        values, turned = np.linalg.eigh(covariance)
        self.trace = float(np.trace(covariance))
        strongest = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > NO_VARIANCE * self.trace]
        self.values, self.components = values[strongest], basis @ turned[:, strongest]
        if strongest:
            again = _scatter(vectors, self._projection(), len(strongest)) / self.n
            self.identity_error = float(np.abs(again - np.eye(len(strongest))).max())

    def _projection(self) -> Callable:
        mean, directions = self.sums / self.n, self.components / np.sqrt(self.values)
        return lambda rows: (rows - mean) @ directions

    def whitened(self, vector: Column) -> Column:
        """A vector's whitened components, strongest first."""
        project = self._projection()
        return F.arrow_udf(lambda vectors: pa.array(list(project(whole_numbers(vectors))), pa.list_(pa.float64())),
                           "array<double>")(vector)

    def deviation(self, vector: Column) -> Column:
        """Squared distance from the mean times ``n`` squared, exact.

        A decimal, as it outgrows 64 bits from some hundred thousand vectors on.
        """
        n, sums = self.n, self.sums

        def deviations(vectors: pa.Array) -> pa.Array:
            away = n * whole_numbers(vectors) - sums
            if len(away) and float(np.abs(away).max()) ** 2 * away.shape[1] >= 1 << 63:
                away = away.astype(object)
            return pa.array([int(x) for x in (away * away).sum(axis=1)], pa.int64() if away.dtype != object else
                            pa.decimal128(38, 0)).cast(pa.decimal128(38, 0))

        return F.arrow_udf(deviations, "decimal(38,0)")(vector)


def whiten(table: DataFrame, *, vector: str = "embedding", components: int = 8) -> DataFrame:
    """Usable rows of ``table`` with ``n``, ``deviation``, ``identity_error`` and, for each component,
    ``component`` (from 1), ``whitened`` and ``explained``, its share of all variance.

    Vectors that are null, empty, not finite or of an unusual length are left out.  Equal rows
    count as often as they stand.  Existing columns of the added names are replaced.  Without
    usable vectors, or if all are equal, there are no rows.
    """
    added = ("n", "deviation", "component", "whitened", "explained", "identity_error")
    rows = usable(table, vector)
    fitted = Whitening(rows.select(vector), components)
    rows = rows.drop(*(c for c in added if c != vector))
    if not len(fitted.values):
        return rows.limit(0).selectExpr("*", "0L n", "cast(0 as decimal(38,0)) deviation", "0 component", "0D whitened",
                                        "0D explained", "0D identity_error")
    shares = F.array(*[F.lit(float(v / fitted.trace)) for v in fitted.values])
    return (rows.withColumns({"_whitened": fitted.whitened(F.col(vector)), "deviation": fitted.deviation(F.col(vector)),
                              "n": F.lit(fitted.n).cast("long"), "identity_error": F.lit(fitted.identity_error)})
            .select(*rows.columns, "n", "deviation", F.posexplode("_whitened").alias("_place", "whitened"), "identity_error")
            .select(*rows.columns, "n", "deviation", (F.col("_place") + 1).alias("component"), "whitened",
                    F.element_at(shares, F.col("_place") + 1).alias("explained"), "identity_error"))
