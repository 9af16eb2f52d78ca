"""Whitening of embedding vectors from an eigendecomposition that grows with the data.

Each partition keeps the spectrum of the vectors it has seen. A block of new vectors is centred on its own mean and
reduced to as many rows as there are dimensions; each row, and the shift between the two means, then changes
the spectrum by one rank-one update, whose new eigenvalues are the roots of a secular equation. Spectra
of partitions are joined by the same updates, in groups of bounded size. A last pass over all vectors projects them on the joined
eigenvectors and solves the small problem that is left (Rayleigh-Ritz), which takes away what rounding has added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import staged
from sluice.session import ship_package

# Vectors reduced at a time before their updates.
BLOCK_ROWS = 4096
# Spectra that one task joins.
GROUP = 16
_EPS = np.finfo(float).eps
_STATE = "part int, n long, mean array<double>, values array<double>, basis array<double>"


@dataclass(frozen=True)
class Whitening:
    """Mean, variances by falling size and their directions (one a row) of ``n`` vectors."""

    n: int
    mean: np.ndarray
    variances: np.ndarray
    directions: np.ndarray

    def scaled(self, components: int | None = None) -> np.ndarray:
        """Directions divided by their standard deviation; those without variance are left out."""
        some = self.variances > max(self.variances.max(initial=0), 0) * len(self.mean) * _EPS
        some[components:] = False
        return self.directions[some] / np.sqrt(self.variances[some])[:, None]


def _roots(d: np.ndarray, z2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(z2 / (d - x)) = 0 for ascending ``d``: the number of the nearest pole, and the way from there."""
    k = len(d)
    at = np.arange(k)
    above = np.append(d[1:], d[-1] + z2.sum())
    middle = (d + above) / 2
    right = (1 + (z2 / (d - middle[:, None])).sum(1) < 0) & (at < k - 1)
    near = at + right
    poles = d - d[near][:, None]
    low, high = np.where(right, middle - above, 0), np.where(right, 0, np.where(at < k - 1, middle - d, above - d))
    x = (low + high) / 2
    left = at <= at[:, None]
    own, after = poles[at, at], poles[at, np.minimum(at + 1, k - 1)]
    with np.errstate(all="ignore"):
        for _turn in range(80):
            part = z2 / (poles - x[:, None])
            slope = part / (poles - x[:, None])
            f = 1 + part.sum(1)
            if (np.abs(f) <= 4 * k * _EPS * (1 + np.abs(part).sum(1))).all():
                break
            low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
            # Each side of the sum is replaced by a constant and its nearest pole, which leaves a quadratic equation.
            a, b = own - x, after - x
            s, t = (slope * left).sum(1) * a * a, (slope * ~left).sum(1) * b * b
            c = f - s / a - np.where(at < k - 1, t / b, 0)
            p, q = c * (a + b) + s + t, a * b * f
            root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
            step = np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
            step[-1] = a[-1] + s[-1] / c[-1]
            new = x + step
            new = np.where((new >= low) & (new <= high) & (new != 0), new, (low + high) / 2)
            done, x = (np.abs(new - x) <= 2 * _EPS * np.abs(new)).all(), new
            if done:
                break
    return near, x


def rank_one(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending eigenvalues and eigenvectors (columns) of the given ones' matrix plus ``vector`` times itself."""
    z = vector @ basis
    size = max(abs(values[-1]), z @ z)
    if not size:
        return values, basis
    basis, tiny = basis.copy(), 8 * _EPS * size
    # Deflation: among equal eigenvalues one direction takes the whole update; the others stay.
    cuts = np.flatnonzero(np.diff(values) > tiny) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)]):
        if b - a > 1 and (length := np.linalg.norm(z[a:b])) > 0:
            mirror = z[a:b].copy()
            mirror[0] += np.copysign(length, mirror[0])
            basis[:, a:b] -= np.outer(basis[:, a:b] @ mirror, mirror) * (2 / (mirror @ mirror))
            z[a:b] = 0
            z[a] = -np.copysign(length, mirror[0])
    moved = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > tiny)
    if not len(moved):
        return values, basis
    d, values = values[moved], values.copy()
    near, x = _roots(d, z[moved] ** 2)
    # Distances of each old eigenvalue (row) to each new one, free of cancellation.
    gap = (d[:, None] - d[near]) - x
    others = d[:, None] - d
    np.fill_diagonal(others, -1)
    exact = np.sqrt(np.abs(np.prod(gap / others, axis=1)))
    turn = np.copysign(exact, z[moved])[:, None] / gap
    basis[:, moved] = basis[:, moved] @ (turn / np.linalg.norm(turn, axis=0))
    values[moved] = d[near] + x
    order = np.argsort(values, kind="stable")
    return values[order], basis[:, order]


class _Spectrum:
    """Number, mean and scatter of the vectors seen, the scatter as eigenvalues and eigenvectors."""

    def __init__(self, size: int):
        self.n, self.mean, self.values, self.basis = 0, np.zeros(size), np.zeros(size), np.eye(size)

    def add(self, n: int, mean: np.ndarray, rows: np.ndarray) -> None:
        """Take in ``n`` more vectors with this mean, whose scatter is that of ``rows`` around 0."""
        shift = mean - self.mean
        for row in [*rows, shift * np.sqrt(self.n / (self.n + n) * n)]:
            self.values, self.basis = rank_one(self.values, self.basis, row)
        self.n += n
        self.mean = self.mean + shift * (n / self.n)

    def table(self, part: int) -> pa.RecordBatch:
        return pa.record_batch([pa.array([part], pa.int32()), pa.array([self.n]), pa.array([self.mean]), pa.array([self.values]),
                                pa.array([self.basis.ravel()])], names=["part", "n", "mean", "values", "basis"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    lists = batch.column(0)
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def complete_vectors(vectors: DataFrame, column: str = "vector") -> DataFrame:
    """The rows whose vector has entries, all of them finite numbers."""
    entry_ok = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return vectors.where((F.size(column) > 0) & F.forall(F.col(column).cast("array<double>"), lambda c: F.coalesce(entry_ok(c), F.lit(False))))


def _spectrum(vectors: DataFrame, size: int) -> _Spectrum | None:
    """The joined spectrum of all partitions."""
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        seen, waiting = _Spectrum(size), []

        def reduce() -> None:
            block = np.concatenate(waiting)
            waiting.clear()
            mean = block.mean(0)
            seen.add(len(block), mean, np.linalg.qr(block - mean, mode="r") if len(block) > size else block - mean)

        for batch in batches:
            waiting.append(_matrix(batch))
            if sum(map(len, waiting)) >= BLOCK_ROWS:
                reduce()
        if sum(map(len, waiting)):
            reduce()
        if seen.n:
            yield seen.table(TaskContext.get().partitionId())

    def join(table: pa.Table) -> pa.Table:
        total = _Spectrum(size)
        for row in sorted(table.to_pylist(), key=lambda r: r["part"]):
            basis = np.array(row["basis"]).reshape(size, size)
            total.add(row["n"], np.array(row["mean"]), (basis * np.sqrt(np.maximum(row["values"], 0))).T)
        return pa.Table.from_batches([total.table(table["part"][0].as_py() // GROUP)])

    states = staged(vectors.mapInArrow(own, _STATE), "spectra")
    last = states.agg(F.max("part")).first()[0]
    while last:
        states = states.groupBy(F.floor(F.col("part") / GROUP)).applyInArrow(join, _STATE)
        last //= GROUP
    row = states.first()
    if row is None:
        return None
    found = _Spectrum(size)
    found.n, found.mean, found.basis = row.n, np.array(row["mean"]), np.array(row["basis"]).reshape(size, size)
    return found


def _moments(vectors: DataFrame, mean: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of all vectors less ``mean``, projected on ``directions``; sums are made in Spark."""
    k = len(directions)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            y = np.column_stack([(_matrix(batch) - mean) @ directions.T, np.ones(len(batch))])
            total += y.T @ y
        yield pa.record_batch([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], names=["entry", "total"])

    sums = vectors.mapInArrow(own, "entry int, total double").groupBy("entry").agg(F.sum("total")).collect()
    total = np.array([t for _entry, t in sorted(map(tuple, sums))]).reshape(k + 1, k + 1)
    n = total[-1, -1]
    return total[-1, :-1] / n, total[:-1, :-1] / n - np.outer(total[-1, :-1], total[-1, :-1]) / n / n


def fit(vectors: DataFrame, column: str = "vector") -> Whitening | None:
    """The whitening of all complete vectors; None if there are none.

    Vectors must have one length; those shorter than the longest are left out. Repeated rows count each time.
    Only the model itself, whose size doesn't depend on the number of rows, comes to the driver.
    """
    ship_package(vectors.sparkSession)
    vectors = complete_vectors(vectors.select(F.col(column).cast("array<double>").alias("vector")))
    size = vectors.agg(F.max(F.size("vector"))).first()[0]
    if size is None:
        return None
    vectors = vectors.where(F.size("vector") == size)
    found = _spectrum(vectors, size)
    shift, inner = _moments(vectors, found.mean, found.basis.T)
    variances, turn = np.linalg.eigh(inner)
    directions = (found.basis @ turn).T[::-1]
    # Either sign is right; the largest entry is made positive, so that reruns agree.
    largest = directions[np.arange(size), np.abs(directions).argmax(1)]
    return Whitening(found.n, found.mean + found.basis @ shift, np.maximum(variances[::-1], 0), directions * np.sign(largest)[:, None])


def whiten(vectors: DataFrame, model: Whitening, components: int | None = None, column: str = "vector") -> DataFrame:
    """``vectors`` with ``whitened``, the coordinates on the first ``components`` directions, each with variance 1.

    NULL where the vector isn't complete or has another length than the model. Directions without variance are left out.
    """
    ship_package(vectors.sparkSession)
    scaled, mean = model.scaled(components), model.mean

    @F.arrow_udf("array<double>")
    def project(lists: pa.Array) -> pa.Array:
        rows = [(np.array(v, float) - mean) @ scaled.T if v is not None and len(v) == len(mean) else None for v in lists.to_pylist()]
        return pa.array([None if r is None or not np.isfinite(r).all() else r for r in rows], pa.list_(pa.float64()))

    return vectors.withColumn("whitened", project(F.col(column).cast("array<double>")))


def identity_error(vectors: DataFrame, column: str = "whitened") -> float:
    """The largest entry, in size, of the covariance of whitened vectors less the identity."""
    vectors = vectors.where(F.size(column) > 0).select(column)
    size = vectors.agg(F.max(F.size(column))).first()[0]
    if size is None:
        return 0.0
    _mean, inner = _moments(vectors, np.zeros(size), np.eye(size))
    return float(np.abs(inner - np.eye(size)).max())
