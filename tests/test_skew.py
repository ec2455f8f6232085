"""A school holding a third of all enrolment rows gives the same answers as brute force."""

import random
from collections import defaultdict

from aula.plans import registry as reg_plans
from aula.plans import views
from aula.plans.star import Star
from tests.builders import cost_items, enrolment, projects, registry, staff


class _Raw:
    def __init__(self, spark, enrol_rows, registry_rows):
        self.personale = staff(spark, [(202324, "P1", "L", "NORMALE", "OLTRE 54", 1, 2)])
        self.iscrizioni = enrolment(spark, enrol_rows)
        self.anagrafe_scuole = registry(spark, registry_rows)
        self.progetti_eu = projects(spark, [])
        self.importi_fesr = cost_items(spark, [])
        self.importi_fse = cost_items(spark, [])


def _rows():
    # Made-up enrolment: HOT holds a third of the rows; some codes are missing from the
    # registry, some counts and years are NULL.
    rng = random.Random(5)
    codes = [f"S{i:04d}" for i in range(300)]
    rows = []
    for i in range(9000):
        code = "HOT" if i % 3 == 0 else rng.choice(codes)
        year = None if i % 997 == 0 else rng.choice([202223, 202324])
        pupils = None if i % 501 == 0 else rng.randint(-2, 40)
        rows.append((year, code, rng.choice(["PRIMARIA", "INFANZIA"]), 1, "6 ANNI", pupils))
    known = ["HOT"] + codes[:250]
    reg = [{"riga": n + 1, "codicescuola": c, "provincia": f"P{n % 7}", "regione": "LAZIO"} for n, c in enumerate(known)]
    return rows, reg, set(known)


def test_hot_school_gives_exact_results(spark):
    rows, reg, known = _rows()
    raw = _Raw(spark, rows, reg)
    star = Star(raw)
    got = {(r.codice_scuola, r.anno_scolastico): r.totale_alunni
           for r in views.view_alunni_per_scuola(star.fact_alunni, star.dim_scuole).collect()}
    want = defaultdict(int)
    for year, code, _level, _grade, _band, pupils in rows:
        if year is not None and pupils is not None:
            want[(code, year)] += pupils
    assert got == dict(want)
    impact = reg_plans.orphan_impact(raw.iscrizioni, raw.anagrafe_scuole).first()
    lost = sum(p for _, c, *_x, p in rows if p is not None and c not in known)
    assert impact.alunni_persi == lost
    assert impact.alunni_totali == sum(p for *_x, p in rows if p is not None)


def test_skew_join_handling_is_on(spark):
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
