"""The school network behind the pupil counts: school types and reference institutes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aula.functions import macro_area
from aula.plans.registry import macro_area_sql
from aula.plans.star import STAR_SQL


def school_types_by_macro_area(dim_scuole: DataFrame) -> DataFrame:
    """Schools per type and macro area; placeholder schools ('NO') are counted apart."""
    return dim_scuole.groupBy("scuola_attiva_2025", "tipologia_grado", macro_area("regione").alias("area")).agg(
        F.count(F.lit(1)).alias("numero_scuole")
    )


def pupils_by_reference_institute(fact_alunni: DataFrame, dim_scuole: DataFrame) -> DataFrame:
    """Pupils and school sites per reference institute and year; schools without an
    institute form the NULL group."""
    per_school = fact_alunni.groupBy("codice_scuola", "anno_scolastico").agg(F.sum("numero_alunni").alias("_n"))
    institute = F.col("codice_istituto_riferimento")
    pupils = (
        per_school.join(dim_scuole.select("codice_scuola", institute.alias("codice_istituto")), "codice_scuola")
        .groupBy("codice_istituto", "anno_scolastico")
        .agg(F.count(F.lit(1)).alias("sedi_con_alunni"), F.sum("_n").cast("bigint").alias("totale_alunni"))
    )
    sites = dim_scuole.groupBy(institute.alias("_i")).agg(F.count(F.lit(1)).alias("sedi"))
    names = dim_scuole.select(F.col("codice_scuola").alias("_c"), F.col("denominazione_scuola").alias("denominazione"))
    return (
        pupils.join(sites, pupils["codice_istituto"].eqNullSafe(sites["_i"]))
        .join(names, F.col("codice_istituto") == F.col("_c"), "left")
        .select("codice_istituto", "anno_scolastico", "denominazione", "sedi", "sedi_con_alunni", "totale_alunni")
    )


# ---------------------------------------------------------------- reference SQL
SCHOOL_TYPES_BY_MACRO_AREA_SQL = f"""
WITH {STAR_SQL}
SELECT scuola_attiva_2025, tipologia_grado, {macro_area_sql('regione')} AS area, count(*) AS numero_scuole
FROM dim_scuole GROUP BY ALL"""

PUPILS_BY_REFERENCE_INSTITUTE_SQL = f"""
WITH {STAR_SQL}
SELECT d.codice_istituto_riferimento AS codice_istituto, f.anno_scolastico,
       (SELECT max(n.denominazione_scuola) FROM dim_scuole n WHERE n.codice_scuola = d.codice_istituto_riferimento) AS denominazione,
       (SELECT count(*) FROM dim_scuole s
        WHERE s.codice_istituto_riferimento IS NOT DISTINCT FROM d.codice_istituto_riferimento) AS sedi,
       count(DISTINCT f.codice_scuola) AS sedi_con_alunni, CAST(SUM(f.numero_alunni) AS BIGINT) AS totale_alunni
FROM fact_alunni f JOIN dim_scuole d ON d.codice_scuola = f.codice_scuola
GROUP BY d.codice_istituto_riferimento, f.anno_scolastico"""
