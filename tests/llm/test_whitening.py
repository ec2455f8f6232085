import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from aula.llm.whitening import Spectrum, rank_one, whiten


def test_rank_one_update_gives_the_spectrum():
    rng = np.random.default_rng(1)
    for n in (1, 2, 5, 40):
        for _ in range(40):
            d, z = np.sort(rng.random(n) * 10 ** rng.uniform(-3, 6)), rng.normal(size=n) * 10 ** rng.uniform(-2, 2, n)
            values, vectors = rank_one(d, z)
            whole = np.diag(d) + np.outer(z, z)
            assert np.allclose(values, np.linalg.eigvalsh(whole), rtol=0, atol=1e-12 * values[-1])
            assert np.allclose(vectors.T @ vectors, np.eye(n), atol=1e-12)
            assert np.allclose(whole @ vectors, vectors * values, rtol=0, atol=1e-12 * values[-1])


def test_spectra_of_parts_merge_to_that_of_all():
    rng = np.random.default_rng(2)
    x = np.floor(40 * rng.normal(size=(700, 12)))
    x[:200], x[:, 3], x[:, 7] = x[0], x[:, 4], 5  # copies, equal and constant components
    parts = [Spectrum.empty(12) for _ in range(3)]
    for part, rows, size in zip(parts, (x[:1], x[1:250], x[250:]), (1, 1, 64), strict=True):
        for start in range(0, len(rows), size):
            part.add_block(rows[start : start + size])
    for part in parts[1:]:
        parts[0].merge(part)
    scatter = len(x) * np.cov(x.T, bias=True)
    found = parts[0]
    assert found.count == len(x) and np.allclose(found.mean, x.mean(axis=0))
    assert np.allclose(found.vectors @ np.diag(found.values) @ found.vectors.T, scatter, atol=1e-10 * found.values[-1])


def brute_force(vectors, components):
    """Through the plain covariance matrix of the distinct rounded vectors."""
    x = np.array(sorted({tuple(math.floor(256 * c) for c in v) for v in vectors}))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:components]
    return x, values[order], axes[:, order], values.sum()


def test_equals_plain_covariance(spark):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(900, 6)) * [3, 2, 1.2, 0.7, 0.4, 0.1] @ np.linalg.qr(rng.normal(size=(6, 6)))[0]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(5000 + i, data[0].tolist()) for i in range(600)] + [(3, data[3].tolist()), (None, data[9].tolist())]
    odd = [(9000, None), (9001, []), (9002, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (9003, [math.nan] * 6), (9004, [math.inf] * 6), (9005, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("n", F.lit("mine")).repartition(40)
    got = whiten(frame).collect()
    assert Counter((r.vec_id, r.component) for r in got) == Counter((i, c) for i, _ in rows for c in range(1, 5))
    x, values, axes, total = brute_force([v for _, v in rows], 4)
    given = {i: np.array([math.floor(256 * c) for c in v]) for i, v in rows}
    signs = {}
    for r in got:
        at, c = given[r.vec_id], r.component - 1
        assert r.n == len(x) and r.deviation == int(((len(x) * at - x.sum(axis=0)) ** 2).sum())
        want = (at - x.mean(axis=0)) @ axes[:, c] / math.sqrt(values[c])
        assert math.isclose(r.whitened, signs.setdefault(c, math.copysign(1, r.whitened * want)) * want, rel_tol=1e-8, abs_tol=1e-9)
        assert math.isclose(r.explained, values[c] / total, rel_tol=1e-10) and r.identity_error < 1e-10


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    two = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0]), (3, [1e300, 1.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, abs(round(r.whitened, 9)), round(r.explained, 9)) for r in two) == [(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0)]
