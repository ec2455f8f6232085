"""Workforce analyses on the raw staff extract (``personale``).

Every report sums the male and female tenured-teacher counts by a key and derives the
total and the female share. Grouping compares keys exactly (case and blanks matter)
and leaves out rows whose key is NULL; sums skip NULLs and an all-NULL sum is 0.
Where a report shows the national share beside each group, the group rows and the
national row come from one ``rollup`` aggregation, so the table is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aula.functions import percent
from aula.operators.relational import labelled_frame, rank_rows, reindex, top_k, with_total

MALE = "docentititolarimaschi"
FEMALE = "docentititolarifemmine"

# The four standard teacher age bands, youngest first.
STANDARD_AGE_BANDS = ["FINO A 34", "TRA 35 E 44", "TRA 45 E 54", "OLTRE 54"]
OVER_54 = "OLTRE 54"
SUPPORT_POST = "SOSTEGNO"


def _sums(male: Column | None = None, female: Column | None = None) -> list[Column]:
    m = F.col(MALE) if male is None else male
    f = F.col(FEMALE) if female is None else female
    return [
        F.coalesce(F.sum(m), F.lit(0)).alias("maschi"),
        F.coalesce(F.sum(f), F.lit(0)).alias("femmine"),
    ]


def _derive(df: DataFrame, share: str = "perc_femm") -> DataFrame:
    df = df.withColumn("totale", F.col("maschi") + F.col("femmine"))
    return df.withColumn(share, percent("femmine", "totale"))


def gender_totals(staff: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Male, female, total and female share per non-NULL key tuple."""
    grouped = staff.dropna(subset=list(keys)).groupBy(*keys).agg(*_sums())
    return _derive(grouped)


def national_gender_totals(staff: DataFrame) -> DataFrame:
    """One row over the whole extract: maschi, femmine, totale, perc_femm."""
    return _derive(staff.agg(*_sums())).select("maschi", "femmine", "totale", "perc_femm")


def _with_national_share(staff: DataFrame, key: str) -> DataFrame:
    """Group rows of ``key`` plus ``perc_nazionale``, the share over every row of the
    table (NULL keys included), in a single aggregation."""
    rolled = _derive(staff.rollup(key).agg(*_sums(), F.grouping(key).alias("_total_row")))
    national = F.max(F.when(F.col("_total_row") == 1, F.col("perc_femm"))).over(Window.partitionBy())
    return (
        rolled.withColumn("perc_nazionale", national)
        .filter((F.col("_total_row") == 0) & F.col(key).isNotNull())
        .drop("_total_row")
    )


def _ranked_by_share(staff: DataFrame, key: str) -> DataFrame:
    df = _with_national_share(staff, key)
    ranked = rank_rows(df, [F.desc_nulls_last("perc_femm"), F.asc(key)])
    return ranked.select("posizione", key, "maschi", "femmine", "totale", "perc_femm", "perc_nazionale")


def gender_by_level(staff: DataFrame) -> DataFrame:
    """Breakdown by school level, highest female share first, beside the national share."""
    return _ranked_by_share(staff, "ordinescuola")


def gender_by_post_type(staff: DataFrame) -> DataFrame:
    """Breakdown by post type (ordinary or support), highest female share first."""
    return _ranked_by_share(staff, "tipoposto")


def gender_ratio_by_age(staff: DataFrame) -> DataFrame:
    """Women per hundred men in each age band, ascending; NULL where there are no men."""
    df = gender_totals(staff, ["fasciaeta"]).withColumn(
        "femmine_per_100_maschi", percent("femmine", "maschi")
    )
    ranked = rank_rows(df, [F.asc_nulls_last("femmine_per_100_maschi"), F.asc("fasciaeta")])
    return ranked.select("posizione", "fasciaeta", "maschi", "femmine", "totale", "femmine_per_100_maschi")


def gender_by_province(staff: DataFrame) -> DataFrame:
    """Male and female teachers and the female share per province."""
    return gender_totals(staff, ["provincia"]).select("provincia", "maschi", "femmine", "totale", "perc_femm")


def smallest_provinces(staff: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` provinces with the fewest teachers."""
    df = gender_by_province(staff)
    out = top_k(df, [F.asc("totale"), F.asc("provincia")], k)
    return out.select("posizione", "provincia", "maschi", "femmine", "totale", "perc_femm")


def largest_provinces(staff: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` provinces with the most teachers, in thousands, beside the national share."""
    df = _with_national_share(staff, "provincia")
    out = top_k(df, [F.desc("totale"), F.asc("provincia")], k)
    return out.select(
        "posizione", "provincia", "totale",
        (F.col("totale") / F.lit(1000.0)).alias("totale_migliaia"),
        "perc_femm", "perc_nazionale",
    )


def age_distribution(staff: DataFrame) -> DataFrame:
    """Teachers per age band with the female share within the band and the band's share
    of all banded teachers, largest band first."""
    df = gender_totals(staff, ["fasciaeta"]).withColumnRenamed("perc_femm", "perc_femmine")
    df = with_total(df, "totale", "_all").withColumn("perc_sul_totale", percent("totale", "_all"))
    ranked = rank_rows(df, [F.desc("totale"), F.asc("fasciaeta")])
    return ranked.select(
        "posizione", "fasciaeta", "maschi", "femmine", "totale", "perc_femmine", "perc_sul_totale"
    )


def most_female_provinces(staff: DataFrame, above: float = 85.0, k: int = 10) -> DataFrame:
    """Up to ``k`` provinces whose female share is strictly above ``above``."""
    df = gender_by_province(staff).filter(F.col("perc_femm") > F.lit(above))
    out = top_k(df, [F.desc("perc_femm"), F.asc("provincia")], k)
    return out.select("posizione", "provincia", "maschi", "femmine", "totale", "perc_femm")


def least_female_provinces(staff: DataFrame, below: float = 78.0) -> DataFrame:
    """Every province whose female share is strictly below ``below``, highest share first."""
    df = gender_by_province(staff).filter(F.col("perc_femm") < F.lit(below))
    out = rank_rows(df, [F.desc("perc_femm"), F.asc("provincia")])
    return out.select("posizione", "provincia", "maschi", "femmine", "totale", "perc_femm")


def _standard_bands(staff: DataFrame) -> DataFrame:
    spark = staff.sparkSession
    banded = staff.filter(F.col("fasciaeta").isin(STANDARD_AGE_BANDS))
    sums = banded.groupBy("fasciaeta").agg(*_sums())
    return reindex(sums, "fasciaeta", labelled_frame(spark, STANDARD_AGE_BANDS, "fasciaeta"))


def age_pyramid(staff: DataFrame) -> DataFrame:
    """The four standard bands in order: men as negative thousands, women as positive."""
    df = _standard_bands(staff)
    return df.select(
        "posizione", "fasciaeta",
        ((-F.col("maschi")) / F.lit(1000.0)).alias("maschi_migliaia"),
        (F.col("femmine") / F.lit(1000.0)).alias("femmine_migliaia"),
    )


def age_band_shares(staff: DataFrame) -> DataFrame:
    """Each standard band's share of the teachers in the four standard bands."""
    df = _standard_bands(staff).withColumn("totale", F.col("maschi") + F.col("femmine"))
    df = with_total(df, "totale", "_all").withColumn("perc", percent("totale", "_all"))
    return df.select("posizione", "fasciaeta", "totale", "perc")


def over54_share_by_province(staff: DataFrame) -> DataFrame:
    """Share of teachers over 54 per province, oldest workforce first."""
    over = F.col("fasciaeta") == F.lit(OVER_54)
    grouped = staff.dropna(subset=["provincia"]).groupBy("provincia").agg(
        F.coalesce(F.sum(F.col(MALE)), F.lit(0)) + F.coalesce(F.sum(F.col(FEMALE)), F.lit(0)),
        F.coalesce(F.sum(F.when(over, F.col(MALE))), F.lit(0))
        + F.coalesce(F.sum(F.when(over, F.col(FEMALE))), F.lit(0)),
    ).toDF("provincia", "totale", "oltre_54")
    df = grouped.withColumn("perc_oltre_54", percent("oltre_54", "totale"))
    ranked = rank_rows(df, [F.desc_nulls_last("perc_oltre_54"), F.asc("provincia")])
    return ranked.select("posizione", "provincia", "totale", "oltre_54", "perc_oltre_54")


def support_post_share_by_province(staff: DataFrame) -> DataFrame:
    """Share of special-needs support posts per province and school year."""
    support = F.col("tipoposto") == F.lit(SUPPORT_POST)
    grouped = staff.dropna(subset=["provincia", "annoscolastico"]).groupBy("provincia", "annoscolastico").agg(
        F.coalesce(F.sum(F.col(MALE)), F.lit(0)) + F.coalesce(F.sum(F.col(FEMALE)), F.lit(0)),
        F.coalesce(F.sum(F.when(support, F.col(MALE))), F.lit(0))
        + F.coalesce(F.sum(F.when(support, F.col(FEMALE))), F.lit(0)),
    ).toDF("provincia", "annoscolastico", "totale", "sostegno")
    return grouped.withColumn("perc_sostegno", percent("sostegno", "totale"))


def clean_staff(staff: DataFrame) -> DataFrame:
    """Every staff row, unchanged, plus its teacher total and unrounded female share."""
    total = F.col(MALE) + F.col(FEMALE)
    return staff.select(
        "annoscolastico", "provincia", "ordinescuola", "tipoposto", "fasciaeta", MALE, FEMALE,
        total.alias("totale_docenti"),
        percent(F.col(FEMALE), total).alias("perc_femm"),
    )


REPORT_KEYS = ("ordinescuola", "fasciaeta", "provincia")


def staff_reports(staff: DataFrame) -> DataFrame:
    """The level, age-band and province reports in one frame (``report``, ``chiave``),
    computed by one grouping-sets aggregation over a single scan."""
    sets = [[k] for k in REPORT_KEYS]
    grouped = staff.groupingSets(sets, *REPORT_KEYS).agg(*_sums(), *[F.grouping(k).alias(f"_g_{k}") for k in REPORT_KEYS])
    report = F.coalesce(*[F.when(F.col(f"_g_{k}") == 0, F.lit(k)) for k in REPORT_KEYS])
    key = F.coalesce(*[F.when(F.col(f"_g_{k}") == 0, F.col(k)) for k in REPORT_KEYS])
    df = _derive(grouped.select(report.alias("report"), key.alias("chiave"), "maschi", "femmine"))
    return df.filter(F.col("chiave").isNotNull()).select("report", "chiave", "maschi", "femmine", "totale", "perc_femm")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their names) that
# state what the reports above return; the tests compare both.

_SUMS_SQL = (
    "COALESCE(SUM(docentititolarimaschi), 0) AS m, COALESCE(SUM(docentititolarifemmine), 0) AS f"
)


def _share_sql(part: str, whole: str) -> str:
    return f"CASE WHEN ({whole}) = 0 THEN NULL ELSE 100.0 * CAST({part} AS DOUBLE) / CAST({whole} AS DOUBLE) END"


def _by_key_sql(key: str) -> str:
    return f"SELECT {key}, {_SUMS_SQL} FROM personale WHERE {key} IS NOT NULL GROUP BY {key}"


NATIONAL_GENDER_TOTALS_SQL = f"""
SELECT CAST(m AS BIGINT) AS maschi, CAST(f AS BIGINT) AS femmine, CAST(m + f AS BIGINT) AS totale,
       {_share_sql('f', 'm + f')} AS perc_femm
FROM (SELECT {_SUMS_SQL} FROM personale)
"""


def _ranked_share_sql(key: str) -> str:
    return f"""
WITH g AS ({_by_key_sql(key)}),
     n AS (SELECT {_SUMS_SQL} FROM personale),
     r AS (SELECT {key}, m, f, {_share_sql('f', 'm + f')} AS p FROM g)
SELECT CAST(row_number() OVER (ORDER BY p DESC NULLS LAST, {key}) AS INTEGER) AS posizione, {key},
       CAST(m AS BIGINT) AS maschi, CAST(f AS BIGINT) AS femmine, CAST(m + f AS BIGINT) AS totale, p AS perc_femm,
       (SELECT {_share_sql('f', 'm + f')} FROM n) AS perc_nazionale
FROM r
"""


GENDER_BY_LEVEL_SQL = _ranked_share_sql("ordinescuola")
GENDER_BY_POST_TYPE_SQL = _ranked_share_sql("tipoposto")

GENDER_RATIO_BY_AGE_SQL = f"""
WITH g AS ({_by_key_sql('fasciaeta')}),
     r AS (SELECT fasciaeta, m, f, {_share_sql('f', 'm')} AS q FROM g)
SELECT CAST(row_number() OVER (ORDER BY q ASC NULLS LAST, fasciaeta) AS INTEGER) AS posizione, fasciaeta,
       CAST(m AS BIGINT) AS maschi, CAST(f AS BIGINT) AS femmine, CAST(m + f AS BIGINT) AS totale,
       q AS femmine_per_100_maschi
FROM r
"""

GENDER_BY_PROVINCE_SQL = f"""
SELECT provincia, CAST(m AS BIGINT) AS maschi, CAST(f AS BIGINT) AS femmine, CAST(m + f AS BIGINT) AS totale,
       {_share_sql('f', 'm + f')} AS perc_femm
FROM ({_by_key_sql('provincia')})
"""

SMALLEST_PROVINCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY totale, provincia) AS INTEGER) AS posizione, *
FROM ({GENDER_BY_PROVINCE_SQL}) ORDER BY totale, provincia LIMIT 10
"""

LARGEST_PROVINCES_SQL = f"""
WITH g AS ({GENDER_BY_PROVINCE_SQL}), n AS (SELECT {_SUMS_SQL} FROM personale)
SELECT CAST(row_number() OVER (ORDER BY totale DESC, provincia) AS INTEGER) AS posizione, provincia, totale,
       totale / 1000.0 AS totale_migliaia, perc_femm, (SELECT {_share_sql('f', 'm + f')} FROM n) AS perc_nazionale
FROM g ORDER BY totale DESC, provincia LIMIT 15
"""

AGE_DISTRIBUTION_SQL = f"""
WITH g AS ({_by_key_sql('fasciaeta')}), t AS (SELECT SUM(m + f) AS s FROM g)
SELECT CAST(row_number() OVER (ORDER BY m + f DESC, fasciaeta) AS INTEGER) AS posizione, fasciaeta,
       CAST(m AS BIGINT) AS maschi, CAST(f AS BIGINT) AS femmine, CAST(m + f AS BIGINT) AS totale,
       {_share_sql('f', 'm + f')} AS perc_femmine, {_share_sql('m + f', '(SELECT s FROM t)')} AS perc_sul_totale
FROM g
"""

MOST_FEMALE_PROVINCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY perc_femm DESC, provincia) AS INTEGER) AS posizione, *
FROM ({GENDER_BY_PROVINCE_SQL}) WHERE perc_femm > 85 ORDER BY perc_femm DESC, provincia LIMIT 10
"""

LEAST_FEMALE_PROVINCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY perc_femm DESC, provincia) AS INTEGER) AS posizione, *
FROM ({GENDER_BY_PROVINCE_SQL}) WHERE perc_femm < 78
"""

_BANDS_SQL = "(VALUES (1, 'FINO A 34'), (2, 'TRA 35 E 44'), (3, 'TRA 45 E 54'), (4, 'OLTRE 54')) AS b(posizione, fasciaeta)"

AGE_PYRAMID_SQL = f"""
SELECT CAST(b.posizione AS INTEGER) AS posizione, b.fasciaeta, -g.m / 1000.0 AS maschi_migliaia, g.f / 1000.0 AS femmine_migliaia
FROM {_BANDS_SQL} LEFT JOIN ({_by_key_sql('fasciaeta')}) g ON g.fasciaeta = b.fasciaeta
"""

AGE_BAND_SHARES_SQL = f"""
WITH g AS (SELECT b.posizione, b.fasciaeta, s.m + s.f AS t
           FROM {_BANDS_SQL} LEFT JOIN ({_by_key_sql('fasciaeta')}) s ON s.fasciaeta = b.fasciaeta)
SELECT CAST(posizione AS INTEGER) AS posizione, fasciaeta, CAST(t AS BIGINT) AS totale,
       {_share_sql('t', '(SELECT SUM(t) FROM g)')} AS perc
FROM g
"""

OVER54_SHARE_BY_PROVINCE_SQL = f"""
WITH g AS (
  SELECT provincia,
         COALESCE(SUM(docentititolarimaschi), 0) + COALESCE(SUM(docentititolarifemmine), 0) AS t,
         COALESCE(SUM(CASE WHEN fasciaeta = 'OLTRE 54' THEN docentititolarimaschi END), 0)
           + COALESCE(SUM(CASE WHEN fasciaeta = 'OLTRE 54' THEN docentititolarifemmine END), 0) AS o
  FROM personale WHERE provincia IS NOT NULL GROUP BY provincia)
SELECT CAST(row_number() OVER (ORDER BY {_share_sql('o', 't')} DESC NULLS LAST, provincia) AS INTEGER) AS posizione,
       provincia, CAST(t AS BIGINT) AS totale, CAST(o AS BIGINT) AS oltre_54, {_share_sql('o', 't')} AS perc_oltre_54
FROM g
"""

SUPPORT_POST_SHARE_BY_PROVINCE_SQL = f"""
WITH g AS (
  SELECT provincia, annoscolastico,
         COALESCE(SUM(docentititolarimaschi), 0) + COALESCE(SUM(docentititolarifemmine), 0) AS t,
         COALESCE(SUM(CASE WHEN tipoposto = 'SOSTEGNO' THEN docentititolarimaschi END), 0)
           + COALESCE(SUM(CASE WHEN tipoposto = 'SOSTEGNO' THEN docentititolarifemmine END), 0) AS s
  FROM personale WHERE provincia IS NOT NULL AND annoscolastico IS NOT NULL GROUP BY provincia, annoscolastico)
SELECT provincia, annoscolastico, CAST(t AS BIGINT) AS totale, CAST(s AS BIGINT) AS sostegno,
       {_share_sql('s', 't')} AS perc_sostegno
FROM g
"""

CLEAN_STAFF_SQL = f"""
SELECT annoscolastico, provincia, ordinescuola, tipoposto, fasciaeta, docentititolarimaschi, docentititolarifemmine,
       docentititolarimaschi + docentititolarifemmine AS totale_docenti,
       {_share_sql('docentititolarifemmine', 'docentititolarimaschi + docentititolarifemmine')} AS perc_femm
FROM personale
"""

STAFF_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{k}' AS report, {k} AS chiave, CAST(m AS BIGINT) AS maschi, CAST(f AS BIGINT) AS femmine, "
    f"CAST(m + f AS BIGINT) AS totale, {_share_sql('f', 'm + f')} AS perc_femm FROM ({_by_key_sql(k)})"
    for k in REPORT_KEYS
)


def over54_share_by_level(staff: DataFrame) -> DataFrame:
    """Share of teachers over 54 per school level and post type, oldest first: where
    retirements will open posts first."""
    over = F.col("fasciaeta") == F.lit(OVER_54)
    grouped = staff.dropna(subset=["ordinescuola", "tipoposto"]).groupBy("ordinescuola", "tipoposto").agg(
        F.coalesce(F.sum(F.col(MALE)), F.lit(0)) + F.coalesce(F.sum(F.col(FEMALE)), F.lit(0)),
        F.coalesce(F.sum(F.when(over, F.col(MALE))), F.lit(0))
        + F.coalesce(F.sum(F.when(over, F.col(FEMALE))), F.lit(0)),
    ).toDF("ordinescuola", "tipoposto", "totale", "oltre_54")
    df = grouped.withColumn("perc_oltre_54", percent("oltre_54", "totale"))
    ranked = rank_rows(df, [F.desc_nulls_last("perc_oltre_54"), F.asc("ordinescuola"), F.asc("tipoposto")])
    return ranked.select("posizione", "ordinescuola", "tipoposto", "totale", "oltre_54", "perc_oltre_54")


OVER54_SHARE_BY_LEVEL_SQL = f"""
WITH g AS (
  SELECT ordinescuola, tipoposto,
         COALESCE(SUM(docentititolarimaschi), 0) + COALESCE(SUM(docentititolarifemmine), 0) AS t,
         COALESCE(SUM(CASE WHEN fasciaeta = 'OLTRE 54' THEN docentititolarimaschi END), 0)
           + COALESCE(SUM(CASE WHEN fasciaeta = 'OLTRE 54' THEN docentititolarifemmine END), 0) AS o
  FROM personale WHERE ordinescuola IS NOT NULL AND tipoposto IS NOT NULL GROUP BY ordinescuola, tipoposto)
SELECT CAST(row_number() OVER (ORDER BY {_share_sql('o', 't')} DESC NULLS LAST, ordinescuola, tipoposto) AS INTEGER)
         AS posizione,
       ordinescuola, tipoposto, CAST(t AS BIGINT) AS totale, CAST(o AS BIGINT) AS oltre_54,
       {_share_sql('o', 't')} AS perc_oltre_54
FROM g
"""
