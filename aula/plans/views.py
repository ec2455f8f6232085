"""The four warehouse report views and the reports built on the loaded facts.

Facts are aggregated to one row per join key *before* they meet a dimension (the
dimension keys are unique, so this is exact). The join then moves one row per school
or province instead of every fact row, and a very large school costs no more than a
small one. Pupil and teacher totals are aggregated separately and joined on
(area or province, year), never fact to fact, so neither sum is multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aula.functions import macro_area, percent, ratio_or_null, rounded_ratio, share_or_null
from aula.operators.relational import top_k

SCHOOL_COLUMNS = ["denominazione_scuola", "provincia", "regione", "area_geografica", "tipologia_grado"]


def _pupils_by_school_year(fact_alunni: DataFrame) -> DataFrame:
    return fact_alunni.groupBy("codice_scuola", "anno_scolastico").agg(
        F.sum("numero_alunni").alias("totale_alunni")
    )


def view_docenti_per_provincia(fact_personale: DataFrame, dim_province: DataFrame) -> DataFrame:
    """Teachers per province and year with the province's region and area, and the
    mean of the rows' stored female percentages (rounded exactly).

    The fact is left-joined to the dimension, so a fact province missing from it would
    form a group with NULL province.
    """
    per_province = fact_personale.groupBy("provincia", "anno_scolastico").agg(
        F.sum("totale_docenti").alias("_tot"),
        F.sum("docenti_femmine").alias("_fem"),
        F.sum("docenti_maschi").alias("_mas"),
        F.sum(F.col("perc_femmine").cast("decimal(20,2)")).alias("_perc_sum"),
        F.count(F.lit(1)).alias("_rows"),
    )
    dim = dim_province.select(
        F.col("provincia").alias("_p"), F.col("provincia").alias("d_provincia"), "regione", "area_geografica"
    )
    joined = per_province.join(dim, per_province["provincia"] == dim["_p"], "left")
    grouped = joined.groupBy(
        F.col("d_provincia").alias("provincia"), "regione", "area_geografica", "anno_scolastico"
    ).agg(
        F.sum("_tot").alias("totale_docenti"),
        F.sum("_fem").alias("totale_femmine"),
        F.sum("_mas").alias("totale_maschi"),
        F.sum("_perc_sum").alias("_perc_sum"),
        F.sum("_rows").alias("_rows"),
    )
    return grouped.select(
        "provincia", "regione", "area_geografica", "anno_scolastico",
        F.col("totale_docenti").cast("bigint").alias("totale_docenti"),
        F.col("totale_femmine").cast("bigint").alias("totale_femmine"),
        F.col("totale_maschi").cast("bigint").alias("totale_maschi"),
        rounded_ratio("_perc_sum", "_rows").cast("double").alias("media_perc_femmine"),
    )


def view_alunni_per_scuola(fact_alunni: DataFrame, dim_scuole: DataFrame) -> DataFrame:
    """Pupils per school and year with the school's descriptive columns."""
    per_school = _pupils_by_school_year(fact_alunni)
    joined = per_school.join(dim_scuole.select("codice_scuola", *SCHOOL_COLUMNS), "codice_scuola", "inner")
    return joined.select(
        "codice_scuola", *SCHOOL_COLUMNS, "anno_scolastico",
        F.col("totale_alunni").cast("bigint").alias("totale_alunni"),
    )


def view_fondi_eu_per_area(fact_progetti_eu: DataFrame) -> DataFrame:
    """Projects per fund, EU development area and call year: distinct projects and
    schools, amount totals and the exactly rounded means of the stored percentages."""
    grouped = fact_progetti_eu.groupBy("tipo_fondo", "descrizione_area_territoriale", "anno_avviso").agg(
        F.count_distinct("codice_progetto").alias("numero_progetti"),
        F.count_distinct("codice_istituto_attualizzato").alias("numero_scuole"),
        F.sum("importo_autorizzato").alias("totale_autorizzato"),
        F.sum("importo_erogato").alias("totale_erogato"),
        F.sum("importo_certificato").alias("totale_certificato"),
        F.sum("perc_erogato").alias("_pe_sum"),
        F.count("perc_erogato").alias("_pe_n"),
        F.sum("perc_certificato").alias("_pc_sum"),
        F.count("perc_certificato").alias("_pc_n"),
    )
    return grouped.select(
        "tipo_fondo", "descrizione_area_territoriale", "anno_avviso",
        "numero_progetti", "numero_scuole",
        F.col("totale_autorizzato").cast("decimal(25,2)").alias("totale_autorizzato"),
        F.col("totale_erogato").cast("decimal(25,2)").alias("totale_erogato"),
        F.col("totale_certificato").cast("decimal(25,2)").alias("totale_certificato"),
        rounded_ratio("_pe_sum", "_pe_n").cast("double").alias("media_perc_erogato"),
        rounded_ratio("_pc_sum", "_pc_n").cast("double").alias("media_perc_certificato"),
    )


def _teachers_by_province_year(fact_personale: DataFrame) -> DataFrame:
    return fact_personale.groupBy("provincia", "anno_scolastico").agg(
        F.sum("totale_docenti").alias("totale_docenti")
    )


def view_ratio_studenti_docenti(
    fact_alunni: DataFrame, dim_scuole: DataFrame, fact_personale: DataFrame
) -> DataFrame:
    """Pupils per teacher by the schools' province, region, area and year.

    Teachers match on province and year only, so a province under two region labels
    repeats its teacher total; placeholder schools get NULL teachers.
    """
    pupils = _pupils_by_school_year(fact_alunni).join(
        dim_scuole.select("codice_scuola", "provincia", "regione", "area_geografica"), "codice_scuola", "inner"
    )
    pupils = pupils.groupBy("provincia", "regione", "area_geografica", "anno_scolastico").agg(
        F.sum("totale_alunni").alias("totale_studenti")
    )
    teachers = _teachers_by_province_year(fact_personale).select(
        F.col("provincia").alias("_p"), F.col("anno_scolastico").alias("_y"), "totale_docenti"
    )
    joined = pupils.join(
        teachers, (pupils["provincia"] == teachers["_p"]) & (pupils["anno_scolastico"] == teachers["_y"]), "left"
    )
    return joined.select(
        "provincia", "regione", "area_geografica", "anno_scolastico",
        F.col("totale_studenti").cast("bigint").alias("totale_studenti"),
        F.col("totale_docenti").cast("bigint").alias("totale_docenti"),
        ratio_or_null("totale_studenti", "totale_docenti").cast("double").alias("ratio_studenti_docenti"),
    )


def top_areas_by_teachers(fact_personale: DataFrame, dim_province: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` macro areas with most teachers over all years."""
    per_province = fact_personale.groupBy("provincia").agg(F.sum("totale_docenti").alias("_t"))
    joined = per_province.join(dim_province.select("provincia", "area_geografica"), "provincia", "inner")
    per_area = joined.groupBy("area_geografica").agg(F.sum("_t").cast("bigint").alias("totale_docenti"))
    out = top_k(per_area, [F.desc("totale_docenti"), F.asc_nulls_last("area_geografica")], k)
    return out.select("posizione", "area_geografica", "totale_docenti")


def top_levels_by_pupils(fact_alunni: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` school levels with most loaded pupils."""
    per_level = fact_alunni.groupBy("ordine_scuola").agg(F.sum("numero_alunni").cast("bigint").alias("totale_studenti"))
    out = top_k(per_level, [F.desc("totale_studenti"), F.asc("ordine_scuola")], k)
    return out.select("posizione", "ordine_scuola", "totale_studenti")


def top_provinces_by_teachers(view_docenti: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest province-year rows of the teachers-per-province view."""
    out = top_k(
        view_docenti,
        [F.desc_nulls_last("totale_docenti"), F.asc("provincia"), F.asc("anno_scolastico")],
        k,
    )
    return out.select("posizione", "provincia", "anno_scolastico", "totale_docenti", "media_perc_femmine")


def pupils_by_macro_area(fact_alunni: DataFrame, dim_scuole: DataFrame) -> DataFrame:
    """Pupils and schools per macro area (derived from the school's region) and year."""
    per_school = _pupils_by_school_year(fact_alunni).join(
        dim_scuole.select("codice_scuola", "regione"), "codice_scuola", "inner"
    )
    # One row per (school, year) after the pre-aggregation, so counting rows counts schools.
    return per_school.groupBy(macro_area("regione").alias("area"), "anno_scolastico").agg(
        F.sum("totale_alunni").cast("bigint").alias("totale_alunni"),
        F.count(F.lit(1)).alias("numero_scuole"),
    )


def eu_funds_by_macro_area(fact_progetti_eu: DataFrame, dim_scuole: DataFrame) -> DataFrame:
    """Authorised, paid and certified EU amounts per macro area and fund."""
    per_project = fact_progetti_eu.filter(F.col("codice_istituto_attualizzato").isNotNull()).groupBy(
        "codice_istituto_attualizzato", "tipo_fondo", "codice_progetto"
    ).agg(
        F.sum("importo_autorizzato").alias("_a"),
        F.sum("importo_erogato").alias("_e"),
        F.sum("importo_certificato").alias("_c"),
    )
    dim = dim_scuole.select(F.col("codice_scuola").alias("codice_istituto_attualizzato"), "regione")
    joined = per_project.join(dim, "codice_istituto_attualizzato", "inner")
    grouped = joined.groupBy(macro_area("regione").alias("area"), "tipo_fondo").agg(
        F.count_distinct("codice_progetto").alias("numero_progetti"),
        F.sum("_a").cast("decimal(25,2)").alias("totale_autorizzato"),
        F.sum("_e").cast("decimal(25,2)").alias("totale_erogato"),
        F.sum("_c").cast("decimal(25,2)").alias("totale_certificato"),
    )
    return grouped.withColumn(
        "perc_erogato", share_or_null("totale_erogato", "totale_autorizzato").cast("double")
    ).select("area", "tipo_fondo", "numero_progetti", "totale_autorizzato", "totale_erogato", "totale_certificato", "perc_erogato")


def ratio_by_macro_area(
    fact_alunni: DataFrame, dim_scuole: DataFrame, fact_personale: DataFrame, dim_province: DataFrame
) -> DataFrame:
    """Pupils per teacher by macro area and year; each fact row counts once."""
    pupils = _pupils_by_school_year(fact_alunni).join(
        dim_scuole.select("codice_scuola", "regione"), "codice_scuola", "inner"
    )
    pupils = pupils.groupBy(macro_area("regione").alias("area"), "anno_scolastico").agg(
        F.sum("totale_alunni").alias("totale_studenti")
    )
    teachers = _teachers_by_province_year(fact_personale).join(
        dim_province.select("provincia", "area_geografica"), "provincia", "inner"
    )
    teachers = teachers.groupBy(F.col("area_geografica").alias("area"), "anno_scolastico").agg(
        F.sum("totale_docenti").alias("totale_docenti")
    )
    joined = pupils.join(teachers, ["area", "anno_scolastico"], "left")
    return joined.select(
        "area", "anno_scolastico",
        F.col("totale_studenti").cast("bigint").alias("totale_studenti"),
        F.col("totale_docenti").cast("bigint").alias("totale_docenti"),
        ratio_or_null("totale_studenti", "totale_docenti").cast("double").alias("ratio"),
    )


def female_share_by_macro_area(staff: DataFrame, dim_province: DataFrame) -> DataFrame:
    """Female share of teachers per macro area and school level from the raw staff rows."""
    per_province = (
        staff.dropna(subset=["provincia", "ordinescuola"])
        .groupBy("provincia", "ordinescuola")
        .agg(
            F.coalesce(F.sum("docentititolarimaschi"), F.lit(0)).alias("_m"),
            F.coalesce(F.sum("docentititolarifemmine"), F.lit(0)).alias("_f"),
        )
    )
    joined = per_province.join(dim_province.select("provincia", "area_geografica"), "provincia", "inner")
    grouped = joined.groupBy(F.col("area_geografica").alias("area"), "ordinescuola").agg(
        F.sum("_m").alias("maschi"), F.sum("_f").alias("femmine")
    )
    grouped = grouped.withColumn("totale", F.col("maschi") + F.col("femmine"))
    return grouped.withColumn("perc_femm", percent("femmine", "totale"))


def inactive_school_pupils_by_level(fact_alunni: DataFrame, dim_scuole: DataFrame) -> DataFrame:
    """Pupils of schools no longer in the registry next to pupils of active schools."""
    per_school = fact_alunni.groupBy("codice_scuola", "ordine_scuola", "anno_scolastico").agg(
        F.sum("numero_alunni").alias("_n")
    )
    joined = per_school.join(dim_scuole.select("codice_scuola", "scuola_attiva_2025"), "codice_scuola", "inner")
    active = F.col("scuola_attiva_2025") == F.lit("SI")
    inactive = F.col("scuola_attiva_2025") == F.lit("NO")
    grouped = joined.groupBy("ordine_scuola", "anno_scolastico").agg(
        F.coalesce(F.sum(F.when(active, F.col("_n"))), F.lit(0)).cast("bigint").alias("alunni_attivi"),
        F.coalesce(F.sum(F.when(inactive, F.col("_n"))), F.lit(0)).cast("bigint").alias("alunni_non_attivi"),
    )
    return grouped.withColumn(
        "perc_non_attivi", percent("alunni_non_attivi", F.col("alunni_attivi") + F.col("alunni_non_attivi"))
    )


def pupils_by_level_and_grade(fact_alunni: DataFrame) -> DataFrame:
    """Pupils per level, grade and year with each grade's share of its level and year."""
    grouped = fact_alunni.groupBy("ordine_scuola", "anno_corso", "anno_scolastico").agg(
        F.sum("numero_alunni").cast("bigint").alias("totale_alunni")
    )
    level_total = F.sum("totale_alunni").over(Window.partitionBy("ordine_scuola", "anno_scolastico"))
    return grouped.withColumn("perc_livello", percent("totale_alunni", level_total))


def approx_school_size_quantiles(fact_alunni: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per level: the number of schools and approximate p50, p90, p99 of school size.

    ``percentile_approx`` keeps a bounded sketch per level (relative rank error about
    ``1 / accuracy``) instead of every school size.
    """
    sizes = fact_alunni.groupBy("ordine_scuola", "codice_scuola").agg(F.sum("numero_alunni").alias("_size"))
    q = F.percentile_approx("_size", [0.5, 0.9, 0.99], accuracy)
    grouped = sizes.groupBy("ordine_scuola").agg(F.count(F.lit(1)).alias("scuole"), q.alias("_q"))
    return grouped.select(
        "ordine_scuola", "scuole",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_distinct_schools_by_province(fact_alunni: DataFrame, dim_scuole: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per registry province: estimated distinct enrolled schools and exact pupils.

    The fact is first combined per school (map-side), then a HyperLogLog++ sketch
    counts schools per province, so no per-province set of codes is ever held.
    """
    per_school = fact_alunni.groupBy("codice_scuola").agg(F.sum("numero_alunni").alias("_n"))
    joined = per_school.join(dim_scuole.select("codice_scuola", "provincia"), "codice_scuola", "inner")
    return joined.groupBy("provincia").agg(
        F.approx_count_distinct("codice_scuola", rsd).alias("scuole"),
        F.sum("_n").cast("bigint").alias("alunni"),
    )


# ---------------------------------------------------------------- reference SQL
def _view_sql():
    from aula.plans.registry import macro_area_sql
    from aula.plans.star import STAR_SQL, hundredths_sql

    def mean_h(total: str, count: str) -> str:
        # ``total`` is in hundredths: the mean in hundredths is round(total / count).
        return f"CASE WHEN {count} = 0 THEN NULL ELSE {hundredths_sql(total, f'100 * {count}')} / 100.0 END"

    def ratio(num: str, den: str) -> str:
        return f"CASE WHEN {den} > 0 THEN {hundredths_sql(num, den)} / 100.0 END"

    def pct(num: str, den: str) -> str:
        return f"CASE WHEN {den} = 0 THEN NULL ELSE 100.0 * CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"

    w = f"WITH {STAR_SQL}"
    out = {}
    view_docenti = f"""
SELECT p.provincia, p.regione, p.area_geografica, f.anno_scolastico,
       CAST(SUM(f.totale_docenti) AS BIGINT) AS totale_docenti, CAST(SUM(f.docenti_femmine) AS BIGINT) AS totale_femmine,
       CAST(SUM(f.docenti_maschi) AS BIGINT) AS totale_maschi, {mean_h('SUM(f.perc_h)', 'count(*)')} AS media_perc_femmine
FROM fact_personale f LEFT JOIN dim_province p ON f.provincia = p.provincia
GROUP BY p.provincia, p.regione, p.area_geografica, f.anno_scolastico"""
    out["VIEW_DOCENTI_PER_PROVINCIA_SQL"] = f"{w} {view_docenti}"
    out["VIEW_ALUNNI_PER_SCUOLA_SQL"] = f"""{w}
SELECT d.codice_scuola, d.denominazione_scuola, d.provincia, d.regione, d.area_geografica, d.tipologia_grado,
       f.anno_scolastico, CAST(SUM(f.numero_alunni) AS BIGINT) AS totale_alunni
FROM fact_alunni f JOIN dim_scuole d ON f.codice_scuola = d.codice_scuola
GROUP BY d.codice_scuola, d.denominazione_scuola, d.provincia, d.regione, d.area_geografica, d.tipologia_grado,
         f.anno_scolastico"""
    out["VIEW_FONDI_EU_PER_AREA_SQL"] = f"""{w}
SELECT tipo_fondo, descrizione_area_territoriale, anno_avviso, count(DISTINCT codice_progetto) AS numero_progetti,
       count(DISTINCT codice_istituto_attualizzato) AS numero_scuole, SUM(importo_autorizzato) AS totale_autorizzato,
       SUM(importo_erogato) AS totale_erogato, SUM(importo_certificato) AS totale_certificato,
       {mean_h('SUM(pe_h)', 'count(pe_h)')} AS media_perc_erogato,
       {mean_h('SUM(pc_h)', 'count(pc_h)')} AS media_perc_certificato
FROM fact_progetti_eu GROUP BY tipo_fondo, descrizione_area_territoriale, anno_avviso"""
    ratio_view = f"""
pupils AS (SELECT d.provincia, d.regione, d.area_geografica, f.anno_scolastico, SUM(f.numero_alunni) AS s
           FROM fact_alunni f JOIN dim_scuole d ON f.codice_scuola = d.codice_scuola
           GROUP BY d.provincia, d.regione, d.area_geografica, f.anno_scolastico),
teachers AS (SELECT provincia, anno_scolastico, SUM(totale_docenti) AS t FROM fact_personale
             GROUP BY provincia, anno_scolastico)"""
    out["VIEW_RATIO_STUDENTI_DOCENTI_SQL"] = f"""{w}, {ratio_view}
SELECT p.provincia, p.regione, p.area_geografica, p.anno_scolastico, CAST(p.s AS BIGINT) AS totale_studenti,
       CAST(t.t AS BIGINT) AS totale_docenti, {ratio('p.s', 't.t')} AS ratio_studenti_docenti
FROM pupils p LEFT JOIN teachers t ON p.provincia = t.provincia AND p.anno_scolastico = t.anno_scolastico"""
    out["TOP_AREAS_BY_TEACHERS_SQL"] = f"""{w}
SELECT CAST(row_number() OVER (ORDER BY t DESC, area_geografica NULLS LAST) AS INTEGER) AS posizione,
       area_geografica, CAST(t AS BIGINT) AS totale_docenti
FROM (SELECT p.area_geografica, SUM(f.totale_docenti) AS t FROM fact_personale f
      JOIN dim_province p ON f.provincia = p.provincia GROUP BY p.area_geografica)
ORDER BY t DESC, area_geografica NULLS LAST LIMIT 5"""
    out["TOP_LEVELS_BY_PUPILS_SQL"] = f"""{w}
SELECT CAST(row_number() OVER (ORDER BY t DESC, ordine_scuola) AS INTEGER) AS posizione, ordine_scuola,
       CAST(t AS BIGINT) AS totale_studenti
FROM (SELECT ordine_scuola, SUM(numero_alunni) AS t FROM fact_alunni GROUP BY ordine_scuola)
ORDER BY t DESC, ordine_scuola LIMIT 5"""
    out["TOP_PROVINCES_BY_TEACHERS_SQL"] = f"""{w}, v AS ({view_docenti})
SELECT CAST(row_number() OVER (ORDER BY totale_docenti DESC NULLS LAST, provincia, anno_scolastico) AS INTEGER)
         AS posizione, provincia, anno_scolastico, totale_docenti, media_perc_femmine
FROM v ORDER BY totale_docenti DESC NULLS LAST, provincia, anno_scolastico LIMIT 5"""
    out["PUPILS_BY_MACRO_AREA_SQL"] = f"""{w}
SELECT {macro_area_sql('d.regione')} AS area, f.anno_scolastico, CAST(SUM(f.numero_alunni) AS BIGINT) AS totale_alunni,
       count(DISTINCT f.codice_scuola) AS numero_scuole
FROM fact_alunni f JOIN dim_scuole d ON f.codice_scuola = d.codice_scuola GROUP BY 1, 2"""
    out["EU_FUNDS_BY_MACRO_AREA_SQL"] = f"""{w}
SELECT area, tipo_fondo, numero_progetti, totale_autorizzato, totale_erogato, totale_certificato,
       CASE WHEN totale_autorizzato > 0 THEN
         {hundredths_sql('100 * CAST(totale_erogato * 100 AS HUGEINT)', 'CAST(totale_autorizzato * 100 AS HUGEINT)')} / 100.0
       END AS perc_erogato
FROM (SELECT {macro_area_sql('d.regione')} AS area, f.tipo_fondo, count(DISTINCT f.codice_progetto) AS numero_progetti,
             SUM(f.importo_autorizzato) AS totale_autorizzato, SUM(f.importo_erogato) AS totale_erogato,
             SUM(f.importo_certificato) AS totale_certificato
      FROM fact_progetti_eu f JOIN dim_scuole d ON f.codice_istituto_attualizzato = d.codice_scuola GROUP BY 1, 2)"""
    out["RATIO_BY_MACRO_AREA_SQL"] = f"""{w},
pupils AS (SELECT {macro_area_sql('d.regione')} AS area, f.anno_scolastico, SUM(f.numero_alunni) AS s
           FROM fact_alunni f JOIN dim_scuole d ON f.codice_scuola = d.codice_scuola GROUP BY 1, 2),
teachers AS (SELECT p.area_geografica AS area, f.anno_scolastico, SUM(f.totale_docenti) AS t
             FROM fact_personale f JOIN dim_province p ON f.provincia = p.provincia GROUP BY 1, 2)
SELECT p.area, p.anno_scolastico, CAST(p.s AS BIGINT) AS totale_studenti, CAST(t.t AS BIGINT) AS totale_docenti,
       {ratio('p.s', 't.t')} AS ratio
FROM pupils p LEFT JOIN teachers t ON p.area = t.area AND p.anno_scolastico = t.anno_scolastico"""
    out["FEMALE_SHARE_BY_MACRO_AREA_SQL"] = f"""{w}
SELECT area, ordinescuola, CAST(m AS BIGINT) AS maschi, CAST(f AS BIGINT) AS femmine, CAST(m + f AS BIGINT) AS totale,
       {pct('f', 'm + f')} AS perc_femm
FROM (SELECT d.area_geografica AS area, s.ordinescuola, COALESCE(SUM(s.docentititolarimaschi), 0) AS m,
             COALESCE(SUM(s.docentititolarifemmine), 0) AS f
      FROM personale s JOIN dim_province d ON s.provincia = d.provincia
      WHERE s.ordinescuola IS NOT NULL GROUP BY 1, 2)"""
    out["INACTIVE_SCHOOL_PUPILS_BY_LEVEL_SQL"] = f"""{w}
SELECT ordine_scuola, anno_scolastico, CAST(a AS BIGINT) AS alunni_attivi, CAST(n AS BIGINT) AS alunni_non_attivi,
       {pct('n', 'a + n')} AS perc_non_attivi
FROM (SELECT f.ordine_scuola, f.anno_scolastico,
             COALESCE(SUM(CASE WHEN d.scuola_attiva_2025 = 'SI' THEN f.numero_alunni END), 0) AS a,
             COALESCE(SUM(CASE WHEN d.scuola_attiva_2025 = 'NO' THEN f.numero_alunni END), 0) AS n
      FROM fact_alunni f JOIN dim_scuole d ON f.codice_scuola = d.codice_scuola GROUP BY 1, 2)"""
    out["PUPILS_BY_LEVEL_AND_GRADE_SQL"] = f"""{w}
SELECT ordine_scuola, anno_corso, anno_scolastico, CAST(t AS BIGINT) AS totale_alunni,
       {pct('t', 'SUM(t) OVER (PARTITION BY ordine_scuola, anno_scolastico)')} AS perc_livello
FROM (SELECT ordine_scuola, anno_corso, anno_scolastico, SUM(numero_alunni) AS t FROM fact_alunni GROUP BY 1, 2, 3)"""
    return out


_REFERENCE = _view_sql()
VIEW_DOCENTI_PER_PROVINCIA_SQL = _REFERENCE["VIEW_DOCENTI_PER_PROVINCIA_SQL"]
VIEW_ALUNNI_PER_SCUOLA_SQL = _REFERENCE["VIEW_ALUNNI_PER_SCUOLA_SQL"]
VIEW_FONDI_EU_PER_AREA_SQL = _REFERENCE["VIEW_FONDI_EU_PER_AREA_SQL"]
VIEW_RATIO_STUDENTI_DOCENTI_SQL = _REFERENCE["VIEW_RATIO_STUDENTI_DOCENTI_SQL"]
TOP_AREAS_BY_TEACHERS_SQL = _REFERENCE["TOP_AREAS_BY_TEACHERS_SQL"]
TOP_LEVELS_BY_PUPILS_SQL = _REFERENCE["TOP_LEVELS_BY_PUPILS_SQL"]
TOP_PROVINCES_BY_TEACHERS_SQL = _REFERENCE["TOP_PROVINCES_BY_TEACHERS_SQL"]
PUPILS_BY_MACRO_AREA_SQL = _REFERENCE["PUPILS_BY_MACRO_AREA_SQL"]
EU_FUNDS_BY_MACRO_AREA_SQL = _REFERENCE["EU_FUNDS_BY_MACRO_AREA_SQL"]
RATIO_BY_MACRO_AREA_SQL = _REFERENCE["RATIO_BY_MACRO_AREA_SQL"]
FEMALE_SHARE_BY_MACRO_AREA_SQL = _REFERENCE["FEMALE_SHARE_BY_MACRO_AREA_SQL"]
INACTIVE_SCHOOL_PUPILS_BY_LEVEL_SQL = _REFERENCE["INACTIVE_SCHOOL_PUPILS_BY_LEVEL_SQL"]
PUPILS_BY_LEVEL_AND_GRADE_SQL = _REFERENCE["PUPILS_BY_LEVEL_AND_GRADE_SQL"]
