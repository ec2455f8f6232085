from decimal import Decimal

from pyspark.sql import functions as F

from aula.functions import (
    macro_area,
    normalize_label,
    percent,
    percent_or_zero,
    ratio_or_null,
    rounded_ratio,
    school_year_start,
    to_int,
)


def _one(spark, col, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_rounded_ratio_rounds_half_away_from_zero_exactly(spark):
    rows = [(1005, 1000), (-1005, 1000), (1004999, 1000000), (2, 3), (-2, 3), (1, 0), (None, 5), (5, None)]
    got = _one(spark, rounded_ratio("n", "d"), "n long, d long", rows)
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("1.00"), Decimal("0.67"), Decimal("-0.67"), None, None, None]


def test_rounded_ratio_on_decimals_near_a_tie(spark):
    # 100 * 1 / 3 = 33.333..., 100 * 0.01 / 0.08 = 12.5 exactly -> 12.50; 0.125 -> 0.13
    rows = [(Decimal("100.00"), Decimal("3.00")), (Decimal("1.00"), Decimal("0.08")), (Decimal("0.01"), Decimal("0.08"))]
    got = _one(spark, rounded_ratio("n", "d"), "n decimal(25,2), d decimal(25,2)", rows)
    assert got == [Decimal("33.33"), Decimal("12.50"), Decimal("0.13")]


def test_percent_or_zero_rules(spark):
    rows = [(201, 20000), (5, 0), (5, None), (None, 10), (5, -3), (-1, 3)]
    got = _one(spark, percent_or_zero("p", "w"), "p long, w long", rows)
    assert got == [Decimal("1.01"), Decimal("0"), Decimal("0"), None, Decimal("0"), Decimal("-33.33")]


def test_ratio_or_null_and_percent(spark):
    rows = [(1100, 110), (140, None), (3, 0), (7, -1)]
    assert _one(spark, ratio_or_null("a", "b"), "a long, b long", rows) == [Decimal("10.00"), None, None, None]
    got = _one(spark, percent("a", "b"), "a long, b long", rows)
    assert got[0] == 100.0 * 1100 / 110 and got[1] is None and got[2] is None


def test_to_int_truncates_and_tolerates_junk(spark):
    rows = [("3.0",), ("3.9",), ("-2.5",), ("x",), (None,), (" 12 ",), ("1e3",), ("99999999999999999999",)]
    got = _one(spark, to_int("s"), "s string", rows)
    assert got == [3, 3, -2, None, None, 12, 1000, None]


def test_school_year_start(spark):
    assert _one(spark, school_year_start("y"), "y long", [(202324,), (199900,), (None,)]) == [2023, 1999, None]


def test_macro_area_ignores_case_and_surrounding_blanks(spark):
    rows = [(" lombardia ",), ("Emilia-Romagna",), ("EMILIA ROMAGNA",), ("Lazio",), ("\tcampania\n",),
            ("SICILIA",), ("ESTERO",), (None,), ("VALLE D'AOSTA",), ("Valle daosta",)]
    got = _one(spark, macro_area("r"), "r string", rows)
    assert got == ["Nord", "Nord", "Nord", "Centro", "Sud", "Isole", "Non specificato", "Non specificato", "Nord", "Nord"]
    assert _one(spark, normalize_label("r"), "r string", [("  a b ",)]) == ["A B"]


def test_rounded_ratio_when_the_decimal_quotient_rounds_up_to_an_integer(spark):
    # 100 * 199999999 / 2000000000 = 9.99999995, rounded at six places it looks like 10
    rows = [(199999999, 2000000000), (-199999999, 2000000000), (2999999999999, 3000000000000)]
    got = _one(spark, rounded_ratio("n * 100", "d", 0), "n long, d long", rows)
    assert got == [Decimal("10"), Decimal("-10"), Decimal("100")]
    got = _one(spark, rounded_ratio("n", "d", 6), "n long, d long", [(2999999999999, 3000000000000)])
    assert got == [Decimal("1.000000")]


def test_rounding_agrees_with_python_decimal_on_many_ratios(spark):
    import random

    rng = random.Random(11)
    rows = [(rng.randint(-10**7, 10**7), rng.randint(1, 10**6)) for _ in range(3000)]
    rows += [(k * 5, 1000) for k in range(-50, 50)]  # exact ties in hundredths
    rows += [(10**15, 3), (-(10**15), 7), (1, 10**12)]
    from aula.functions.numeric import _exact_units_sql

    df = spark.createDataFrame(rows, "n long, d long")
    out = df.select(
        rounded_ratio("n", "d").alias("r"),
        (F.expr(_exact_units_sql("n", "d", 100)).cast("decimal(38,0)") / 100).cast("decimal(38,2)").alias("e"),
        "n", "d",
    ).collect()
    for r in out:
        want = (Decimal(r.n) / Decimal(r.d)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        assert r.r == want == r.e, (r.n, r.d, r.r, r.e, want)
