"""Analyses on the raw enrolment extract (``iscrizioni``), before any row is rejected.

Pupil sums skip NULLs (an all-NULL sum is 0) and count repeated rows and negative
counts as given. Keys are compared exactly and NULL keys are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aula.operators.relational import rank_rows, top_k


def _pupils_by(enrolment: DataFrame, key: str) -> DataFrame:
    return (
        enrolment.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.coalesce(F.sum("alunni"), F.lit(0)).cast("bigint").alias("totale_alunni"))
    )


def pupils_by_level(enrolment: DataFrame) -> DataFrame:
    """Pupils per school level, largest first."""
    ranked = rank_rows(_pupils_by(enrolment, "ordinescuola"), [F.desc("totale_alunni"), F.asc("ordinescuola")])
    return ranked.select("posizione", "ordinescuola", "totale_alunni")


def top_schools_by_pupils(enrolment: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` school codes with most pupils (per-code sums are combined map-side,
    then a top-k keeps ``k`` rows per partition)."""
    out = top_k(_pupils_by(enrolment, "codicescuola"), [F.desc("totale_alunni"), F.asc("codicescuola")], k)
    return out.select("posizione", "codicescuola", "totale_alunni")


def pupils_by_age_band(enrolment: DataFrame) -> DataFrame:
    """Pupils per age band, in binary key order."""
    ranked = rank_rows(_pupils_by(enrolment, "fasciaeta"), [F.asc("fasciaeta")])
    return ranked.select("posizione", "fasciaeta", "totale_alunni")


def grade_age_check(enrolment: DataFrame, grade: int = 1) -> DataFrame:
    """How many rows (not pupils) of one grade fall in each age band."""
    counts = (
        enrolment.filter((F.col("annocorso") == F.lit(grade)) & F.col("fasciaeta").isNotNull())
        .groupBy("fasciaeta")
        .agg(F.count(F.lit(1)).alias("righe"))
    )
    ranked = rank_rows(counts, [F.desc("righe"), F.asc("fasciaeta")])
    return ranked.select("posizione", "fasciaeta", "righe")


VALUE_COUNT_COLUMNS = ("ordinescuola", "annocorso", "fasciaeta")


def value_counts(df: DataFrame, columns: tuple[str, ...] = VALUE_COUNT_COLUMNS) -> DataFrame:
    """Rows per non-NULL value of each column, most frequent first within a column.

    All columns are counted in one scan: the rows are unpivoted to (column, value)
    pairs and aggregated once.
    """
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = as_text.unpivot([], list(columns), "colonna", "valore").filter(F.col("valore").isNotNull())
    counts = long.groupBy("colonna", "valore").agg(F.count(F.lit(1)).alias("righe"))
    pos = F.row_number().over(Window.partitionBy("colonna").orderBy(F.desc("righe"), F.asc("valore")))
    return counts.withColumn("posizione", pos.cast("int")).select("colonna", "valore", "righe", "posizione")


def pupils_by_level_and_year(enrolment: DataFrame) -> DataFrame:
    """Pupil sums and row counts per non-NULL level and year (NULL year is a value)."""
    return (
        enrolment.filter(F.col("ordinescuola").isNotNull())
        .groupBy("ordinescuola", "annoscolastico")
        .agg(
            F.coalesce(F.sum("alunni"), F.lit(0)).cast("bigint").alias("alunni"),
            F.count(F.lit(1)).alias("righe"),
        )
    )


# ---------------------------------------------------------------- reference SQL
def _pupils_by_sql(key: str) -> str:
    return (
        f"SELECT {key}, CAST(COALESCE(SUM(alunni), 0) AS BIGINT) AS totale_alunni "
        f"FROM iscrizioni WHERE {key} IS NOT NULL GROUP BY {key}"
    )


PUPILS_BY_LEVEL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY totale_alunni DESC, ordinescuola) AS INTEGER) AS posizione, *
FROM ({_pupils_by_sql('ordinescuola')})
"""

TOP_SCHOOLS_BY_PUPILS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY totale_alunni DESC, codicescuola) AS INTEGER) AS posizione, *
FROM ({_pupils_by_sql('codicescuola')}) ORDER BY totale_alunni DESC, codicescuola LIMIT 10
"""

PUPILS_BY_AGE_BAND_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY fasciaeta) AS INTEGER) AS posizione, *
FROM ({_pupils_by_sql('fasciaeta')})
"""

GRADE_AGE_CHECK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, fasciaeta) AS INTEGER) AS posizione, fasciaeta,
       count(*) AS righe
FROM iscrizioni WHERE annocorso = 1 AND fasciaeta IS NOT NULL GROUP BY fasciaeta
"""

VALUE_COUNTS_SQL = """
WITH v AS (
  SELECT 'ordinescuola' AS colonna, ordinescuola AS valore FROM iscrizioni
  UNION ALL SELECT 'annocorso', CAST(annocorso AS VARCHAR) FROM iscrizioni
  UNION ALL SELECT 'fasciaeta', fasciaeta FROM iscrizioni),
c AS (SELECT colonna, valore, count(*) AS righe FROM v WHERE valore IS NOT NULL GROUP BY colonna, valore)
SELECT colonna, valore, righe,
       CAST(row_number() OVER (PARTITION BY colonna ORDER BY righe DESC, valore) AS INTEGER) AS posizione
FROM c
"""

PUPILS_BY_LEVEL_AND_YEAR_SQL = """
SELECT ordinescuola, annoscolastico, CAST(COALESCE(SUM(alunni), 0) AS BIGINT) AS alunni, count(*) AS righe
FROM iscrizioni WHERE ordinescuola IS NOT NULL GROUP BY ordinescuola, annoscolastico
"""
