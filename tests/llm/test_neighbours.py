import math

import numpy as np
from pyspark.sql import functions as F

from aula.llm.neighbours import nearest


def brute_force(rows, asks, k=10):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float64)
    for i in np.flatnonzero([asks(r[0]) for r in rows]):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, d)) if j != i][:k]
        yield from ((int(ids[i]), rank, int(ids[j]), d[j]) for rank, j in enumerate(order, 1))


def test_few_rows_are_exact_and_odd_ones_left_out(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=5).astype("float32").tolist()) for i in range(60)]
    rows += [(100 + i, rows[20][1]) for i in range(30)]
    odd = [(70, None), (80, [0.0] * 5), (90, [1.0, None, 1.0, 1.0, 1.0]), (95, [math.nan] * 5), (98, [math.inf] * 5), (200, [1.0]), (210, []), (None, [1.0] * 5), rows[20]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("rank", F.lit(1))
    got = nearest(frame, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    want = sorted(brute_force(rows, lambda i: i % 10 == 0))
    assert [tuple(r)[:3] for r in got] == [w[:3] for w in want]
    assert np.allclose([r.score for r in got], [w[3] for w in want], rtol=1e-14)
    assert nearest(frame.limit(0), F.lit(True)).count() == 0


def test_recall_over_many_parts(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16)) * 2
    rows = [(i, (centres[rng.integers(60)] + rng.normal(size=16)).tolist()) for i in range(6000)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in nearest(frame, F.col("vec_id") % 100 == 0).collect()}
    want = {(a, c) for a, _, c, _ in brute_force(rows, lambda i: i % 100 == 0)}
    assert len(got) == 600 and len(got & want) >= 0.95 * len(want)
