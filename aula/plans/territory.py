"""The dashboard's drill-down: teachers and pupils by province, macro area and country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aula.functions import percent
from aula.functions.numeric import ratio_or_null
from aula.plans.star import STAR_SQL, hundredths_sql

NO_AREA = "Non specificato"
MEASURES = ("docenti", "femmine", "oltre_54", "studenti")


def territory_dashboard(
    fact_personale: DataFrame, fact_alunni: DataFrame, dim_province: DataFrame, dim_scuole: DataFrame
) -> DataFrame:
    """Teachers, their shares of women and of over 54, pupils and pupils per teacher.

    Each fact is reduced to one row per province and year before they meet, so one pass over
    a few thousand rows gives all three levels, and their totals agree.
    """
    teachers = fact_personale.groupBy("anno_scolastico", "provincia").agg(
        F.sum("totale_docenti").alias("docenti"),
        F.sum("docenti_femmine").alias("femmine"),
        F.sum(F.when(F.col("fascia_eta") == "OLTRE 54", F.col("totale_docenti"))).alias("oltre_54"),
        F.lit(0).cast("bigint").alias("studenti"),
    )
    per_school = fact_alunni.groupBy("anno_scolastico", "codice_scuola").agg(F.sum("numero_alunni").alias("studenti"))
    none = F.lit(0).cast("bigint")
    pupils = (
        per_school.join(dim_scuole.select("codice_scuola", "provincia"), "codice_scuola")
        .groupBy("anno_scolastico", "provincia").agg(F.sum("studenti").alias("studenti"))
        .select("anno_scolastico", "provincia", none.alias("docenti"), none.alias("femmine"), none.alias("oltre_54"), "studenti")
    )
    areas = dim_province.select(F.col("provincia").alias("_p"), "area_geografica")
    found = teachers.unionByName(pupils).join(areas, F.col("provincia") == F.col("_p"), "left")
    found = found.withColumn("area", F.coalesce("area_geografica", F.lit(NO_AREA)))
    levels = [["anno_scolastico", "area", "provincia"], ["anno_scolastico", "area"], ["anno_scolastico"]]
    totals = found.groupingSets(levels, "anno_scolastico", "area", "provincia").agg(
        F.when(F.grouping("provincia") == 0, "provincia").when(F.grouping("area") == 0, "area").otherwise("nazione").alias("livello"),
        *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in MEASURES],
    )
    share = lambda part: F.when(F.col("docenti") > 0, percent(part, "docenti"))
    return totals.select(
        "livello", "anno_scolastico", "area", "provincia", "docenti",
        share("femmine").alias("perc_femmine"), share("oltre_54").alias("perc_oltre_54"),
        "studenti", ratio_or_null("studenti", "docenti").cast("double").alias("studenti_per_docente"),
    )


# ---------------------------------------------------------------- reference SQL
def _level_sql(name: str, area: str, province: str) -> str:
    keys = ", ".join(c for c in (area, province) if c != "NULL")
    ratio = hundredths_sql("sum(s)", "sum(d)")
    return f"""SELECT '{name}' AS livello, y AS anno_scolastico, CAST({area} AS VARCHAR) AS area, CAST({province} AS VARCHAR) AS provincia,
  CAST(sum(d) AS BIGINT) AS docenti, CASE WHEN sum(d) > 0 THEN 100.0 * sum(f) / sum(d) END AS perc_femmine,
  CASE WHEN sum(d) > 0 THEN 100.0 * sum(o) / sum(d) END AS perc_oltre_54, CAST(sum(s) AS BIGINT) AS studenti,
  CASE WHEN sum(d) > 0 THEN {ratio} / 100.0 END AS studenti_per_docente
FROM placed GROUP BY y{", " if keys else ""}{keys}"""


TERRITORY_DASHBOARD_SQL = f"""WITH {STAR_SQL},
people AS (
  SELECT anno_scolastico AS y, provincia AS p, totale_docenti AS d, docenti_femmine AS f,
         CASE WHEN fascia_eta = 'OLTRE 54' THEN totale_docenti ELSE 0 END AS o, 0 AS s FROM fact_personale
  UNION ALL
  SELECT a.anno_scolastico, c.provincia, 0, 0, 0, a.numero_alunni FROM fact_alunni a JOIN dim_scuole c ON a.codice_scuola = c.codice_scuola),
placed AS (SELECT people.*, COALESCE(q.area_geografica, '{NO_AREA}') AS a FROM people LEFT JOIN dim_province q ON people.p = q.provincia)
{_level_sql("provincia", "a", "p")} UNION ALL {_level_sql("area", "a", "NULL")} UNION ALL {_level_sql("nazione", "NULL", "NULL")}"""
