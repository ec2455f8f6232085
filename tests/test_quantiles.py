"""Exact quantiles by repeated counts equal Spark's own percentile."""

import random

from pyspark.sql import functions as F

from aula.operators.quantiles import exact_quantiles


def test_equals_percentile_for_every_group(spark):
    rnd = random.Random(5)
    rows = [(g, "x", rnd.choice([rnd.randrange(-5, 5), rnd.randrange(-(10**12), 10**12)])) for g in range(4) for _ in range(rnd.randrange(1, 400))]
    rows += [(9, "one", 7), (10, "hot", 3), *[(10, "hot", 3)] * 500, (10, "hot", 1 << 61), (11, "none", None), (None, "x", 4)]
    df = spark.createDataFrame(rows, "a int, b string, v long")
    shares = [0.0, 0.25, 0.5, 0.99, 1.0]
    got = {(r.a, r.share): r.lower + r.fraction * (r.upper - r.lower) for r in exact_quantiles(df, ["a", "b"], "v", shares).collect()}
    want = df.dropna().groupBy("a").agg(F.percentile("v", F.array(*[F.lit(s) for s in shares])).alias("q")).collect()
    assert len(got) == len(want) * len(shares)
    for row in want:
        for share, value in zip(shares, row.q, strict=True):
            assert abs(got[row.a, share] - value) <= 1e-9 * abs(value)
    assert exact_quantiles(df.limit(0), ["a"], "v", shares).count() == 0
