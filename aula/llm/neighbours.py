"""Nearest vectors through learned partitions.

A neighbour graph of a bounded sample is cut into balanced parts, and a small network learns
which parts hold the neighbours of a vector. Every vector is then stored in its likeliest
part; a query goes to its several likeliest parts, where all vectors are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aula.llm.storage import stored

#: Rows that the graph and the network are fitted on, at most; everything else covers all rows.
SAMPLE_ROWS = 8192
#: Sample rows behind each part; parts at most.
ROWS_PER_PART, MOST_PARTS = 256, 32
#: Share of the sample's true neighbours that the parts visited must hold.
ROUTED_RECALL = 0.95
#: Vectors and queries that one task compares at a time. A vector is copied only where its part
#: has more queries than that.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 50_000


def _nearest(x: np.ndarray, k: int) -> np.ndarray:
    """Indices of each row's k nearest other rows."""
    squares = (x**2).sum(axis=1)
    found = []
    for at in range(0, len(x), 512):
        part = squares - 2 * x[at : at + 512] @ x.T
        part[np.arange(len(part)), np.arange(at, at + len(part))] = np.inf
        found.append(np.argpartition(part, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(neighbours: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Cut the graph in halves of equal size along its slowest-mixing direction, again and again."""
    label = np.zeros(len(neighbours), np.int64)
    for level in range(parts.bit_length() - 1):
        after = np.empty_like(label)
        for part in range(1 << level):
            own = np.flatnonzero(label == part)
            place = np.full(len(neighbours), -1)
            place[own] = np.arange(len(own))
            to = place[neighbours[own]]
            a, b = np.repeat(np.arange(len(own)), to.shape[1])[to.ravel() >= 0], to.ravel()[to.ravel() >= 0]
            degree = np.bincount(np.concatenate((a, b)), minlength=len(own)) + 1.0
            x = rng.normal(size=len(own))
            for _ in range(60):
                x -= (x * degree).sum() / degree.sum()
                x = (x + np.bincount(a, x[b], len(own)) + np.bincount(b, x[a], len(own))) / degree
                x /= np.abs(x).max() or 1.0
            after[own[np.argsort(x, kind="stable")]] = 2 * part + (np.arange(len(own)) >= len(own) // 2)
        label = after
    return label


@dataclass
class Router:
    """A network with one hidden layer that gives the probability of each part."""

    mean: np.ndarray
    scale: float
    weights: list[np.ndarray]
    visits: int = 1

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        out = np.maximum((x - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)


def fit_router(x: np.ndarray, hidden: int = 128, steps: int = 1500, k: int = 10) -> Router:
    """Fit parts and network on the sample ``x``, and set how many parts a query must visit."""
    rng = np.random.default_rng(11)
    parts = 1 << max(0, min(MOST_PARTS, len(x) // ROWS_PER_PART).bit_length() - 1)
    mean, scale = x.mean(axis=0) if len(x) else 0.0, float(x.std()) or 1.0 if len(x) else 1.0
    dims = x.shape[1]
    weights = [rng.normal(size=(dims, hidden)) * np.sqrt(2 / dims), np.zeros(hidden), rng.normal(size=(hidden, parts)) * 0.01, np.zeros(parts)]
    router = Router(mean, scale, weights)
    if parts == 1:
        return router
    near = _nearest(x, k)
    label = balanced_parts(near, parts, rng)
    wanted = np.eye(parts)[label] * 0.5 + np.stack([(label[near] == p).mean(axis=1) for p in range(parts)], axis=1) * 0.5
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    inputs = (x - mean) / scale
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(x), 256)
        hid = np.maximum(inputs[rows] @ weights[0] + weights[1], 0)
        error = (router.probabilities(x[rows]) - wanted[rows]) / len(rows)
        back = (error @ weights[2].T) * (hid > 0)
        for w, (m, v), g in zip(weights, moments, (inputs[rows].T @ back, back.sum(axis=0), hid.T @ error, error.sum(axis=0)), strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    order = np.argsort(-router.probabilities(x), axis=1)
    position = np.argsort(order, axis=1)  # of each part in a row's order of visits
    visited = position[np.arange(len(x))[:, None], order[:, 0][near]]
    shares = np.cumsum(np.bincount(visited.ravel(), minlength=parts)) / visited.size
    router.visits = int(np.searchsorted(shares, ROUTED_RECALL)) + 1
    return router


def usable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k nearest rows of ``vectors`` (vec_id, embedding) for each row for which ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double
    precision; ties go to the smaller vec_id. Null ids and vectors that are null, zero, not
    finite or of another length than most take no part. Rows that repeat a vec_id count
    once, and a query never finds its own id.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.filter(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(SAMPLE_ROWS).toArrow().column(0).to_pylist()
    lengths = [len(v) for v in sample]
    dims = max(set(lengths), key=lengths.count, default=1)
    router = fit_router(np.array([v for v in sample if len(v) == dims], np.float64).reshape(-1, dims))

    def routed(source):
        for batch in source:
            x = _matrix(batch.column("vector"), dims)
            parts = np.argsort(-router.probabilities(x), axis=1)[:, : router.visits].astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(parts), pa.list_(pa.int32()))], [*batch.schema.names, "parts"])

    placed = rows.filter(F.size("vector") == dims).mapInArrow(routed, "vec_id long, vector array<double>, asks boolean, parts array<int>")
    rows = stored(placed, "routed-vectors")
    # One row per part: how many blocks of vectors and of queries it needs.
    sizes = rows.select(F.posexplode("parts").alias("place", "part"), "asks").groupBy("part").agg(
        F.greatest(F.ceil(F.count_if(F.col("place") == 0) / BLOCK_VECTORS), F.lit(1)).alias("vector_blocks"),
        F.greatest(F.ceil(F.count_if("asks") / BLOCK_QUERIES), F.lit(1)).alias("query_blocks"),
    )
    sizes = F.broadcast(sizes)  # at most MOST_PARTS rows
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).alias(n[:-1])
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)).alias(n[:-1])
    keys = ["part", "vector_block", "query_block"]
    stored_rows = rows.select("vec_id", "vector", F.col("parts")[0].alias("part")).join(sizes, "part")
    asked = rows.filter("asks").select("vec_id", "vector", F.explode("parts").alias("part")).join(sizes, "part")
    stored_rows = stored_rows.select("vec_id", "vector", "part", block("vector_blocks"), every("query_blocks"))
    asked = asked.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"), "part", every("vector_blocks"), block("query_blocks"))

    def compared(queries: pa.Table, others: pa.Table) -> pa.Table:
        return _compared(queries, others, dims, k)

    found = asked.groupBy(*keys).cogroup(stored_rows.groupBy(*keys)).applyInArrow(compared, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _compared(queries: pa.Table, others: pa.Table, dims: int, k: int) -> pa.Table:
    ids, first = np.unique(others.column("vec_id").to_numpy(), return_index=True)
    asked, once = np.unique(queries.column("query_id").to_numpy(), return_index=True)
    x, q = _matrix(others.column("vector"), dims)[first], _matrix(queries.column("asked"), dims)[once]
    squares = (x**2).sum(axis=1)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for at in range(0, len(q) if len(x) else 0, 64):
        rough = squares - 2 * q[at : at + 64] @ x.T + (q[at : at + 64] ** 2).sum(axis=1)[:, None]
        for row, query_id, vector in zip(rough, asked[at : at + 64], q[at : at + 64], strict=True):
            # Rounding may reorder near ties, so all within its reach are measured exactly.
            limit = np.partition(row, k)[k] if len(row) > k else np.inf
            close = np.flatnonzero(row <= limit + 1e-9 * (squares.max() + vector @ vector))
            close = close[ids[close] != query_id]
            score = np.sqrt(((x[close] - vector) ** 2).sum(axis=1))
            best = np.lexsort((ids[close], score))[:k]
            out.append((np.full(len(best), query_id), ids[close][best], score[best]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.empty(0)] * 3
    return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)})
