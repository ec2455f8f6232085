"""Whitening of embeddings: principal components with unit variance.

Each partition keeps the eigenvalues and eigenvectors of its vectors' scatter up to date by
centred rank-one updates. The spectra are merged by the same updates, some at a time and on
the executors, and one last pass over the vectors refines the result (Rayleigh-Ritz).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aula.llm.storage import stored

#: Vectors are rounded down to steps of 1 / SCALE, and components of LIMIT or more count as infinite.
SCALE, LIMIT = 256, 2.0**44
#: Vectors that enter a spectrum together, and spectra merged by one task.
BLOCK_ROWS, MERGED = 2048, 16
_EPS = np.finfo(np.float64).eps


@dataclass
class Spectrum:
    """Count and mean of some vectors, and eigenvalues and eigenvectors (columns) of their scatter."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dims: int) -> Spectrum:
        return cls(0, np.zeros(dims), np.zeros(dims), np.eye(dims))

    def add(self, count: int, mean: np.ndarray, factor: np.ndarray) -> None:
        """Take in ``count`` vectors with this mean, whose scatter is ``factor.T @ factor``."""
        apart = mean - self.mean
        total = self.count + count
        for row in factor:
            self._update(row)
        self._update(apart * np.sqrt(self.count * count / total))
        self.mean = self.mean + apart * (count / total)
        self.count = total

    def add_block(self, x: np.ndarray) -> None:
        """Take in the rows of ``x``. Their triangular factor has the same scatter in at most dims rows."""
        mean = x.mean(axis=0)
        self.add(len(x), mean, np.linalg.qr(x - mean, mode="r") if len(x) > 1 else np.empty((0, len(mean))))

    def merge(self, other: Spectrum) -> None:
        roots = np.sqrt(np.maximum(other.values, 0))
        some = roots > 0
        self.add(other.count, other.mean, (other.vectors[:, some] * roots[some]).T)

    def _update(self, row: np.ndarray) -> None:
        """Add the outer product of ``row`` with itself to the scatter."""
        z = row @ self.vectors
        size = np.linalg.norm(z)
        if not size:
            return
        limit = 8 * _EPS * max(self.values[-1], size**2)
        # Deflation. Of equal eigenvalues, one vector can take all of the row's share; where
        # no share is left, the pair stays as it is.
        groups = np.flatnonzero(np.diff(self.values) > limit) + 1
        for a, b in zip(np.append(0, groups), np.append(groups, len(z)), strict=True):
            if b - a > 1 and (share := np.linalg.norm(z[a:b])) > 0:
                mirror = z[a:b].copy()
                mirror[-1] += np.copysign(share, mirror[-1])
                self.vectors[:, a:b] -= np.outer(self.vectors[:, a:b] @ mirror, mirror * (2 / (mirror @ mirror)))
                z[a : b - 1], z[b - 1] = 0, -np.copysign(share, z[b - 1])
        live = np.flatnonzero(np.abs(z) * size > limit)
        if len(live):
            self.values[live], turn = rank_one(self.values[live], z[live])
            self.vectors[:, live] = self.vectors[:, live] @ turn
            order = np.argsort(self.values, kind="stable")
            self.values, self.vectors = self.values[order], self.vectors[:, order]


def rank_one(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(d) + outer(z, z)``; d ascends, without ties, z has no zeros.

    The eigenvalues are the roots of the secular equation 1 + sum(z**2 / (d - x)) = 0, one
    between each two neighbours of d and one beyond. Each is sought as its distance from the
    nearer end of its interval, by steps that fit a pole to either side and halve the
    interval where that would leave it.
    """
    n, squares = len(d), z * z
    ends = np.append(d[1:], d[-1] + squares.sum())
    gap = ends - d
    away = d[None, :] - d[:, None]  # from each root's lower end to every pole
    middle = 1 + (squares / (away - gap[:, None] / 2)).sum(axis=1)
    upper = (middle < 0) & (np.arange(n) < n - 1)
    away[upper] = d[None, :] - ends[upper, None]
    low, high = np.where(upper, -gap / 2, 0), np.where(upper, 0, np.where(middle < 0, gap, gap / 2))
    low[-1], high[-1] = (gap[-1] / 2, gap[-1]) if middle[-1] < 0 else (0, gap[-1] / 2)
    x = (low + high) / 2
    below = np.tri(n, dtype=bool)
    left = np.diag(away)
    right = np.append(np.diag(away, 1), np.inf)
    for _ in range(60):
        terms = squares / (away - x[:, None])
        value = 1 + terms.sum(axis=1)
        done = np.abs(value) <= 4 * n * _EPS * (1 + np.abs(terms).sum(axis=1))
        if done.all():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        slopes = terms / (away - x[:, None])
        lower = np.where(below, slopes, 0).sum(axis=1)
        higher = slopes.sum(axis=1) - lower
        # A pole at either end with the slopes found: c + p / (left - y) + q / (right - y) = 0.
        a, b = left - x, right - x
        near = np.where(np.isinf(b), 0, b)  # the last interval has no upper pole
        p, q = lower * a * a, higher * near * near
        c = value - lower * a - higher * near
        with np.errstate(all="ignore"):
            # In terms of the step s = y - x: c (a - s)(b - s) + p (b - s) + q (a - s) = 0.
            half, rest = (c * (a + b) + p + q) / 2, c * a * b + p * b + q * a
            root = np.sqrt(np.maximum(half * half - c * rest, 0))
            step = np.where(half > 0, rest / (half + root), (half - root) / c)
            step = np.where(np.isinf(b), a + p / c, step)
            after = x + step
        x = np.where(done, x, np.where((after > low) & (after < high), after, (low + high) / 2))
    apart = away - x[:, None]  # pole minus root, without cancellation
    # The row that has exactly these roots: with it, the vectors are orthogonal whatever the roots' errors.
    ratio = -apart / np.where(np.eye(n, dtype=bool), 1, (d[None, :] - d[:, None]))
    exact = np.copysign(np.sqrt(np.abs(np.prod(ratio, axis=0))), z)
    turn = exact[:, None] / apart.T
    return np.where(upper, ends, d) + x, turn / np.linalg.norm(turn, axis=0)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _gathered(fit: DataFrame, summed: Callable[[Iterator[np.ndarray]], object], merge: Callable[[object, object], object]) -> object:
    """Sum up the vectors of every partition, and merge the sums MERGED at a time on the executors."""

    def per_partition(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = summed(_matrix(batch.column("x")) for batch in source if batch.num_rows)
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([pickle.dumps(found)])], ["place", "part"])

    def merged(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("place")
        states = map(pickle.loads, parts.column("part").to_pylist())
        total = next(states)
        for state in states:
            total = merge(total, state)
        return pa.table({"place": [parts.column("place")[0].as_py() // MERGED], "part": [pickle.dumps(total)]})

    kinds = "place long, part binary"
    parts = stored(fit.mapInArrow(per_partition, kinds), "partition-sums")
    places = 1 + parts.agg(F.max("place")).first()[0]
    while places > 1:
        parts = parts.groupBy(F.expr(f"place div {MERGED}")).applyInArrow(merged, kinds)
        places = -(-places // MERGED)
    return pickle.loads(parts.first().part)


def _spectrum(blocks: Iterator[np.ndarray]) -> tuple[np.ndarray, Spectrum] | None:
    sums, found = 0, None
    for x in blocks:
        found = found or Spectrum.empty(x.shape[1])
        for start in range(0, len(x), BLOCK_ROWS):
            found.add_block(x[start : start + BLOCK_ROWS].astype(np.float64))
        sums = sums + x.sum(axis=0).astype(object)  # exact, however many there are
    return None if found is None else (sums, found)


def _merged_spectra(a: tuple, b: tuple) -> tuple:
    a[1].merge(b[1])
    return a[0] + b[0], a[1]


def _products(mean: np.ndarray, axes: np.ndarray) -> Callable[[Iterator[np.ndarray]], np.ndarray | None]:
    """Sums of the products of the vectors' coordinates on the axes, from their mean."""

    def summed(blocks: Iterator[np.ndarray]) -> np.ndarray | None:
        found = [y.T @ y for y in ((x - mean) @ axes for x in blocks)]
        return sum(found) if found else None

    return summed


def whole_steps(vector: Column) -> Column:
    """The components in steps of 1 / SCALE, rounded down; null if one is null or not finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LIMIT))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE)))


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Coordinates of every row of ``vectors`` (vec_id, embedding) on the first principal components.

    The components are fitted on the distinct rounded vectors x (see ``whole_steps``), so
    copies do not weigh more. Returns for each row and component (from 1, by falling
    variance): vec_id, component, n (vectors fitted on), deviation (squared distance of x from
    their mean, times n squared; null where a long cannot hold it), whitened (the coordinate,
    in units of its standard deviation), explained (share of all variance) and identity_error
    (how far the covariance of the whitened vectors is from the identity, at most).

    Rows without a vector, with an empty one, with null or infinite components, or of another
    length than most take no part. Directions without variance give no component, so a table
    with fewer than two distinct vectors gives no rows.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole_steps(F.col("embedding")).alias("x")).filter("size(x) > 0")
    kinds = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], kinds)
    rows = rows.filter(F.size("x") == lengths.dims)
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    sums, spectrum = _gathered(fit, _spectrum, _merged_spectra)
    n = spectrum.count
    mean = np.array([s / n for s in sums])
    # The whole space is refined, so errors of the updates do not remain, and the eigenvalues
    # of a matrix that is diagonal but for those errors are found to full precision.
    products = _gathered(fit, _products(mean, spectrum.vectors), np.add) / n
    values, turn = np.linalg.eigh(products)
    order = np.argsort(-values)[:components]
    order = order[values[order] > len(values) * _EPS * values[-1]]
    if not len(order):
        return vectors.sparkSession.createDataFrame([], kinds)
    axes = spectrum.vectors @ turn[:, order] / np.sqrt(values[order])
    explained = values[order] / np.trace(products)
    error = float(np.abs(_gathered(fit, _products(mean, axes), np.add) / n - np.eye(len(order))).max())
    # Sums wrap like the products below, so a deviation that fits a long is exact.
    total = np.array([s % (1 << 64) for s in sums], np.uint64).view(np.int64)

    def projected(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(order)
        for batch in source:
            x = _matrix(batch.column("x")) if batch.num_rows else np.empty((0, len(mean)), np.int64)
            apart = n * x - total
            fits = ((n * (x - mean)) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array(np.repeat((apart * apart).sum(axis=1), k), mask=np.repeat(~fits, k))
            columns = [
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(k * len(x), n)),
                deviation,
                pa.array(((x - mean) @ axes).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(k * len(x), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [kind.split()[0] for kind in kinds.split(", ")])

    return rows.mapInArrow(projected, kinds)
