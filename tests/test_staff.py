import pytest
from pyspark.sql import functions as F

from aula.plans import staff as plans
from tests.builders import GOLDEN_STAFF, Y, staff


@pytest.fixture()
def golden(spark):
    return staff(spark, GOLDEN_STAFF)


def _rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_national_totals(golden):
    r = plans.national_gender_totals(golden).first()
    assert (r.maschi, r.femmine, r.totale) == (36, 164, 200)
    assert r.perc_femm == pytest.approx(82.0)


def test_age_distribution_shares(golden):
    rows = _rows(plans.age_distribution(golden), "fasciaeta")
    assert rows["OLTRE 54"]["perc_sul_totale"] == pytest.approx(55.0)
    assert rows["TRA 45 E 54"]["perc_sul_totale"] == pytest.approx(40.0)
    assert rows["FINO A 34"]["perc_sul_totale"] == pytest.approx(5.0)
    assert rows["OLTRE 54"]["posizione"] == 1
    assert sum(r["perc_sul_totale"] for r in rows.values()) == pytest.approx(100.0)


def test_most_and_least_female_provinces(golden):
    most = plans.most_female_provinces(golden).orderBy("posizione").collect()
    assert [(r.provincia, round(r.perc_femm, 2)) for r in most] == [("AOSTA", 90.0), ("MILANO", 86.36)]
    least = plans.least_female_provinces(golden).collect()
    assert [(r.provincia, r.perc_femm) for r in least] == [("ROMA", 75.0)]


def test_thresholds_are_strict(spark):
    # 85 and 78 percent exactly are in neither list
    df = staff(spark, [(Y, "A", "P", "NORMALE", "OLTRE 54", 15, 85), (Y, "B", "P", "NORMALE", "OLTRE 54", 22, 78)])
    assert plans.most_female_provinces(df).count() == 0
    assert plans.least_female_provinces(df).count() == 0


def test_age_pyramid_has_four_bands_with_nulls_for_missing(golden):
    rows = plans.age_pyramid(golden).orderBy("posizione").collect()
    assert [r.fasciaeta for r in rows] == plans.STANDARD_AGE_BANDS
    assert rows[1].maschi_migliaia is None and rows[1].femmine_migliaia is None
    assert rows[3].maschi_migliaia == pytest.approx(-0.011) and rows[3].femmine_migliaia == pytest.approx(0.099)


def test_gender_by_level_carries_the_national_share_and_drops_null_keys(spark):
    # Null and negative counts, a null level and an exact repeat, made up for the test.
    rows = [
        (Y, "A", "INFANZIA", "NORMALE", "OLTRE 54", 1, 9),
        (Y, "A", "INFANZIA", "NORMALE", "OLTRE 54", 1, 9),
        (Y, "A", None, "NORMALE", "OLTRE 54", 10, 10),
        (Y, "A", "PRIMARIA", "NORMALE", "OLTRE 54", None, None),
        (Y, "A", "SECONDARIA", "NORMALE", "OLTRE 54", -2, 6),
    ]
    out = _rows(plans.gender_by_level(staff(spark, rows)), "ordinescuola")
    assert set(out) == {"INFANZIA", "PRIMARIA", "SECONDARIA"}
    assert out["PRIMARIA"]["maschi"] == 0 and out["PRIMARIA"]["perc_femm"] is None
    assert out["PRIMARIA"]["posizione"] == 3
    assert out["SECONDARIA"]["totale"] == 4 and out["SECONDARIA"]["perc_femm"] == pytest.approx(150.0)
    national = 100.0 * 34 / 44
    assert all(r["perc_nazionale"] == pytest.approx(national) for r in out.values())


def test_gender_ratio_by_age_is_null_without_men(spark):
    rows = [(Y, "A", "P", "NORMALE", "FINO A 34", 0, 5), (Y, "A", "P", "NORMALE", "N.D.", 2, 3)]
    out = _rows(plans.gender_ratio_by_age(staff(spark, rows)), "fasciaeta")
    assert out["FINO A 34"]["femmine_per_100_maschi"] is None and out["FINO A 34"]["posizione"] == 2
    assert out["N.D."]["femmine_per_100_maschi"] == pytest.approx(150.0)


def test_provinces_compare_exactly(spark):
    rows = [(Y, "ROMA", "P", "NORMALE", "OLTRE 54", 1, 1), (Y, "ROMA ", "P", "NORMALE", "OLTRE 54", 1, 1)]
    assert plans.gender_by_province(staff(spark, rows)).count() == 2


def test_staff_reports_sum_to_the_same_total(golden):
    df = plans.staff_reports(golden)
    totals = {r.report: r.t for r in df.groupBy("report").agg(F.sum("totale").alias("t")).collect()}
    assert totals == {"ordinescuola": 200, "fasciaeta": 200, "provincia": 200}


def test_over54_and_support_shares(golden):
    over = _rows(plans.over54_share_by_province(golden), "provincia")
    assert over["AOSTA"]["perc_oltre_54"] == pytest.approx(100.0)
    assert over["ROMA"]["oltre_54"] == 0
    support = _rows(plans.support_post_share_by_province(golden), "provincia")
    assert support["MILANO"]["sostegno"] == 10 and support["MILANO"]["perc_sostegno"] == pytest.approx(10 / 110 * 100)
