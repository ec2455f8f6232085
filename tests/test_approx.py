"""Approximate reports stay within their stated error of the exact answer."""

import math

import pytest
from pyspark.sql import functions as F

from aula import jobs
from aula.plans.star import Star
from aula.sources.extracts import Extracts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_school_size_quantiles_are_within_one_percent_of_rank(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    star = Star(Extracts(spark, source))
    sizes = star.fact_alunni.groupBy("ordine_scuola", "codice_scuola").agg(F.sum("numero_alunni").alias("s"))
    exact = {}
    for r in sizes.collect():
        exact.setdefault(r.ordine_scuola, []).append(r.s)
    for row in jobs.approx_school_size_quantiles(spark, source).collect():
        values = sorted(exact[row.ordine_scuola])
        n = len(values)
        assert row.scuole == n
        for p, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} is not a school size of {row.ordine_scuola}"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_schools_per_province_are_close(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    star = Star(Extracts(spark, source))
    joined = star.fact_alunni.join(star.dim_scuole.select("codice_scuola", "provincia"), "codice_scuola")
    exact = {r.provincia: (r.n, r.a) for r in joined.groupBy("provincia").agg(
        F.count_distinct("codice_scuola").alias("n"), F.sum("numero_alunni").alias("a")).collect()}
    got = {r.provincia: (r.scuole, r.alunni) for r in jobs.approx_distinct_schools_by_province(spark, source).collect()}
    assert set(got) == set(exact)
    close = 0
    for province, (n, pupils) in exact.items():
        estimate, alunni = got[province]
        assert alunni == pupils
        assert abs(estimate - n) <= 0.10 * n
        close += abs(estimate - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)
