from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aula.plans import registry, views
from aula.plans.star import (
    Star,
    classify_enrolment,
    classify_registry,
    classify_staff,
    dim_province_rows,
    dim_scuole_rows,
    dim_tempo_rows,
    fact_alunni_rows,
    fact_personale_rows,
)
from tests.builders import (
    GOLDEN_ENROLMENT,
    GOLDEN_PROJECTS,
    GOLDEN_REGISTRY,
    GOLDEN_STAFF,
    Y,
    cost_items,
    decimalize,
    enrolment,
    projects,
    registry as registry_df,
    staff,
)


class _Raw:
    """Stand-in for the extract reader over hand-built frames."""

    def __init__(self, spark, staff_rows=GOLDEN_STAFF, registry_rows=GOLDEN_REGISTRY, enrolment_rows=GOLDEN_ENROLMENT):
        self.personale = staff(spark, staff_rows)
        self.anagrafe_scuole = registry_df(spark, registry_rows)
        self.iscrizioni = enrolment(spark, enrolment_rows)
        self.progetti_eu = projects(spark, decimalize(GOLDEN_PROJECTS))
        self.importi_fesr = cost_items(spark, [])
        self.importi_fse = cost_items(spark, [])


@pytest.fixture()
def star(spark):
    return Star(_Raw(spark))


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_key_coverage_and_orphan_impact(star):
    cov = registry.school_key_coverage(star.raw.iscrizioni, star.raw.anagrafe_scuole).first()
    assert (cov.codici_alunni, cov.codici_anagrafe, cov.in_comune, cov.mancanti) == (3, 3, 2, 1)
    assert cov.esempi_mancanti == ["XX99"]
    imp = registry.orphan_impact(star.raw.iscrizioni, star.raw.anagrafe_scuole).first()
    assert (imp.alunni_totali, imp.alunni_persi, imp.alunni_mantenuti) == (2000, 140, 1860)
    assert imp.perc_persi == pytest.approx(7.0) and imp.gravita == "high"


@pytest.mark.parametrize("lost,grade", [(5, "medium"), (1, "low"), (6, "high"), (2, "medium")])
def test_severity_boundaries(spark, lost, grade):
    rows = [(Y, "A", "P", 1, "6 ANNI", 100 - lost), (Y, "GONE", "P", 1, "6 ANNI", lost)]
    reg = registry_df(spark, [{"riga": 1, "codicescuola": "A"}])
    assert registry.orphan_impact(enrolment(spark, rows), reg).first().gravita == grade


def test_repaired_registry_and_school_dimension(star):
    repaired = star.repaired_registry
    assert repaired.count() == 5
    holder = repaired.filter(F.col("codicescuola") == "XX99").first()
    assert holder.scuola_attiva_2025 == "NO" and holder.riga is None
    assert holder.denominazionescuola == registry.PLACEHOLDER_NAME and holder.provincia == "NON DISPONIBILE"
    dim = _by(star.dim_scuole, "codice_scuola")
    assert set(dim) == {"MI01", "RM01", "NA01", "XX99"}
    assert dim["MI01"]["denominazione_scuola"] == "First"
    assert dim["RM01"]["cap"] == "00184"
    assert dim["XX99"]["scuola_attiva_2025"] == "NO"
    check = registry.verify_integrity(star.raw.iscrizioni, repaired).first()
    assert check.mancanti == 0 and check.esito == "PASS"


def test_a_bad_first_row_loses_the_code(spark):
    rows = [
        {"riga": 1, "codicescuola": "AB01", "indicazionesededirettivo": "TOOLONG"},
        {"riga": 2, "codicescuola": "AB01", "indicazionesededirettivo": "SI"},
        {"riga": 3, "codicescuola": None},
        {"riga": 4, "codicescuola": "ab01"},
    ]
    classified = classify_registry(registry_df(spark, rows).withColumn("scuola_attiva_2025", F.lit("SI")))
    reasons = {r.riga: r.reason for r in classified.collect()}
    assert reasons == {1: "too long", 2: "duplicate code", 3: "missing value", 4: None}
    assert [r.codice_scuola for r in dim_scuole_rows(classified).collect()] == ["ab01"]


def test_province_dimension(star):
    dim = _by(star.dim_province, "provincia")
    assert set(dim) == {"MILANO", "ROMA", "AOSTA"}
    assert (dim["MILANO"]["regione"], dim["MILANO"]["area_geografica"]) == ("LOMBARDIA", "Nord")
    assert (dim["ROMA"]["regione"], dim["ROMA"]["area_geografica"]) == ("Lazio", "Centro")
    assert (dim["AOSTA"]["regione"], dim["AOSTA"]["area_geografica"]) == ("Non specificata", "Non specificato")


def test_province_takes_the_first_region_even_when_null(spark):
    reg = registry_df(spark, [
        {"riga": 5, "codicescuola": "A", "provincia": "X", "regione": "LAZIO"},
        {"riga": 2, "codicescuola": "B", "provincia": "X", "regione": None},
    ])
    st = staff(spark, [(Y, "X", "P", "NORMALE", "OLTRE 54", 1, 1)])
    r = dim_province_rows(st, reg).first()
    assert (r.regione, r.area_geografica) == ("Non specificata", "Non specificato")


def test_years_dimension_skips_nulls(spark):
    st = staff(spark, [(None, "X", "P", "NORMALE", "OLTRE 54", 1, 1), (202223, "X", "P", "NORMALE", "OLTRE 54", 1, 1)])
    en = enrolment(spark, [(202324, "A", "P", 1, "6 ANNI", 3)])
    rows = sorted((r.anno_scolastico, r.anno_inizio, r.anno_fine) for r in dim_tempo_rows(st, en).collect())
    assert rows == [(202223, 2022, 2023), (202324, 2023, 2024)]


def test_staff_fact_rounds_and_rejects(spark):
    rows = [
        (Y, "A", "P", "NORMALE", "OLTRE 54", 19799, 201),
        (Y, "A", "P", "NORMALE", "OLTRE 54", 0, 0),
        (Y, "A", "P", "NORMALE", None, 1, 1),
        (Y, "A", "P" * 101, "NORMALE", "OLTRE 54", 1, 1),
    ]
    st = staff(spark, rows)
    classified = classify_staff(st, dim_tempo_rows(st, enrolment(spark, [])), dim_province_rows(st, registry_df(spark, [])))
    assert sorted([r.reason or "" for r in classified.collect()]) == ["", "", "missing value", "too long"]
    fact = fact_personale_rows(classified).orderBy("totale_docenti").collect()
    assert [r.perc_femmine for r in fact] == [0.0, 1.01]
    assert classified.filter("reason IS NOT NULL").count() == 2


def test_view_docenti_per_provincia(star):
    out = _by(views.view_docenti_per_provincia(star.fact_personale, star.dim_province), "provincia")
    assert (out["MILANO"]["totale_docenti"], out["MILANO"]["media_perc_femmine"]) == (110, 70.0)
    assert (out["ROMA"]["totale_docenti"], out["ROMA"]["media_perc_femmine"]) == (80, 37.5)
    assert (out["AOSTA"]["totale_docenti"], out["AOSTA"]["media_perc_femmine"]) == (10, 90.0)
    for r in out.values():
        assert r["totale_docenti"] == r["totale_femmine"] + r["totale_maschi"]


def test_view_fondi_eu_per_area(star):
    r = views.view_fondi_eu_per_area(star.fact_progetti_eu).first()
    assert (r.numero_progetti, r.numero_scuole) == (2, 2)
    assert (r.totale_autorizzato, r.totale_erogato, r.totale_certificato) == (
        Decimal("1300.00"), Decimal("510.00"), Decimal("350.00"))
    assert (r.media_perc_erogato, r.media_perc_certificato) == (25.0, 19.44)


def test_view_ratio_studenti_docenti(star):
    out = {r.provincia: r for r in views.view_ratio_studenti_docenti(star.fact_alunni, star.dim_scuole, star.fact_personale).collect()}
    assert (out["MILANO"].totale_studenti, out["MILANO"].totale_docenti, out["MILANO"].ratio_studenti_docenti) == (1100, 110, 10.0)
    assert (out["ROMA"].totale_studenti, out["ROMA"].totale_docenti, out["ROMA"].ratio_studenti_docenti) == (760, 80, 9.5)
    holder = out["NON DISPONIBILE"]
    assert (holder.totale_studenti, holder.totale_docenti, holder.ratio_studenti_docenti) == (140, None, None)


def test_top_areas_by_teachers(star):
    rows = views.top_areas_by_teachers(star.fact_personale, star.dim_province).orderBy("posizione").collect()
    assert [(r.area_geografica, r.totale_docenti) for r in rows] == [("Nord", 110), ("Centro", 80), ("Non specificato", 10)]


def test_province_under_two_region_labels_repeats_teachers(spark):
    reg = [
        {"riga": 1, "codicescuola": "A1", "provincia": "P", "regione": "LAZIO"},
        {"riga": 2, "codicescuola": "A2", "provincia": "P", "regione": "Lazio"},
    ]
    en = [(Y, "A1", "L", 1, "6 ANNI", 10), (Y, "A2", "L", 1, "6 ANNI", 20)]
    st = [(Y, "P", "L", "NORMALE", "OLTRE 54", 2, 3)]
    s = Star(_Raw(spark, st, reg, en))
    rows = views.view_ratio_studenti_docenti(s.fact_alunni, s.dim_scuole, s.fact_personale).collect()
    assert sorted((r.regione, r.totale_studenti, r.totale_docenti) for r in rows) == [("LAZIO", 10, 5), ("Lazio", 20, 5)]
    by_area = views.ratio_by_macro_area(s.fact_alunni, s.dim_scuole, s.fact_personale, s.dim_province).collect()
    assert [(r.area, r.totale_studenti, r.totale_docenti, r.ratio) for r in by_area] == [("Centro", 30, 5, 6.0)]


def test_registry_without_area_column_gets_derived_areas(spark):
    reg = registry_df(spark, [
        {"riga": 1, "codicescuola": "A1", "regione": " lombardia "},
        {"riga": 2, "codicescuola": "B2", "regione": None},
    ]).drop("areageografica")
    en = enrolment(spark, [(Y, "A1", "P", 1, "6 ANNI", 3), (Y, "ZZ9", "P", 1, "6 ANNI", 4)])
    repaired = {r.codicescuola: r.areageografica for r in registry.repair_registry(reg, en, derive_area=True).collect()}
    assert repaired == {"A1": "Nord", "B2": "Non specificato", "ZZ9": "NON DISPONIBILE"}
    kept = {r.codicescuola: r.areageografica for r in registry.repair_registry(reg, en).collect()}
    assert kept == {"A1": None, "B2": None, "ZZ9": "NON DISPONIBILE"}


def test_a_number_too_large_for_its_column_is_rejected(spark):
    schools = spark.createDataFrame([("A1",)], "codice_scuola string")
    rows = enrolment(spark, [(202324, "A1", "L", 1, "6 ANNI", 2147483647), (202324, "A1", "L", 1, "6 ANNI", 3000000000)])
    classified = classify_enrolment(rows, None, schools)
    assert {r.alunni: r.reason for r in classified.collect()} == {2147483647: None, 3000000000: "out of range"}
    assert [r.numero_alunni for r in fact_alunni_rows(classified).collect()] == [2147483647]
