"""Broken keys are counted, and missing codes find their candidates (rows made up for the tests)."""

from aula.plans.constraints import constraint_audit
from aula.plans.registry import orphan_code_candidates
from aula.schemas import WAREHOUSE_TABLES
from tests.builders import enrolment, projects, registry


def test_each_kind_of_constraint_is_checked(spark):
    tables = {spec.name: spark.createDataFrame([], spec.struct) for spec in WAREHOUSE_TABLES}
    assert {tuple(r)[3:] for r in constraint_audit(tables).collect()} == {(0, 0, 0)}

    def rows(name, *given):
        names = tables[name].columns
        tables[name] = spark.createDataFrame([tuple(r.get(c) for c in names) for r in given], tables[name].schema)

    rows("dim_tempo", {"anno_scolastico": 202324}, {"anno_scolastico": 202324}, {"anno_scolastico": 202223})
    rows("dim_scuole", {"codice_scuola": "A"}, {"codice_scuola": "a"})
    rows("fact_alunni", *[{"anno_scolastico": 202122, "codice_scuola": c} for c in ("A", "B", "B", None)])
    rows("fact_importi_fse", {"codice_istituto": "A "}, {"codice_istituto": None})
    broken = {(r.table_name, r.column_name): (r.tipo, r.righe, r.violazioni, r.chiavi) for r in constraint_audit(tables).collect()}
    assert len(broken) == 10
    assert broken["dim_tempo", "anno_scolastico"] == ("unique", 3, 1, 1)
    assert broken["dim_scuole", "codice_scuola"] == ("unique", 2, 0, 0)
    assert broken["fact_alunni", "anno_scolastico"] == ("foreign key", 4, 4, 1)
    assert broken["fact_alunni", "codice_scuola"] == ("foreign key", 4, 2, 1)
    assert broken["fact_importi_fse", "codice_istituto"] == ("foreign key", 2, 1, 1)
    assert broken["fact_personale", "provincia"] == ("foreign key", 0, 0, 0)


def test_candidates_of_missing_codes(spark):
    pupils = enrolment(spark, [(202324, c, "L", 1, "6 ANNI", n) for c, n in (("ab1 ", 5), ("ab1 ", None), ("OLD", None), ("GONE", 3), ("AB1", 9), (None, 1))])
    known = registry(spark, [{"codicescuola": c} for c in ("AB1", "AB1", "Ab1", "NEW", None)])
    moves = [("ab1 ", "AB1"), ("ab1 ", "NEW"), ("OLD", "NEW"), ("OLD", "NEW"), ("OLD", "LOST"), ("GONE", None), ("AB1", "NEW")]
    funded = projects(spark, [{"codiceistitutooriginario": a, "codiceistitutoattualizzato": b} for a, b in moves])
    got = {tuple(r) for r in orphan_code_candidates(pupils, known, funded).collect()}
    assert got == {
        ("ab1 ", "AB1", "grafia", 5),
        ("ab1 ", "Ab1", "grafia", 5),
        ("ab1 ", "NEW", "rinumerata", 5),
        ("OLD", "NEW", "rinumerata", 0),
        ("GONE", None, None, 3),
    }
