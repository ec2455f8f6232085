"""Reports on EU-funded school projects and their certified cost items.

Money stays in ``decimal``; shares of an amount are rounded half away from zero on the
exact quotient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aula.functions import rounded_ratio, share_or_null
from aula.functions.numeric import rounded_ratio_sql
from aula.operators.quantiles import exact_quantiles
from aula.operators.relational import top_k
from aula.session import stored


def _money_sum(c: str, alias: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(25,2)").alias(alias)


def eu_top_schools_by_funds(fact_progetti_eu: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` schools with the largest authorised funding over all loaded projects."""
    per_school = (
        fact_progetti_eu.filter(F.col("codice_istituto_attualizzato").isNotNull())
        .groupBy("codice_istituto_attualizzato")
        .agg(
            F.count_distinct("codice_progetto").alias("numero_progetti"),
            _money_sum("importo_autorizzato", "totale_autorizzato"),
            _money_sum("importo_erogato", "totale_erogato"),
        )
    )
    out = top_k(per_school, [F.desc("totale_autorizzato"), F.asc("codice_istituto_attualizzato")], k)
    return out.select(
        "posizione", "codice_istituto_attualizzato", "numero_progetti", "totale_autorizzato", "totale_erogato",
        rounded_ratio("totale_erogato * 100", "totale_autorizzato").cast("double").alias("perc_erogato"),
    )


def eu_cost_items_by_voice(fact_fesr: DataFrame, fact_fse: DataFrame) -> DataFrame:
    """Authorised and certified amounts per fund and cost item across both tables."""
    items = fact_fesr.unionByName(fact_fse)
    grouped = items.groupBy("tipo_fondo", "codice_voce_costo").agg(
        F.min("descrizione_voce_costo").alias("descrizione_voce_costo"),
        F.count(F.lit(1)).alias("righe"),
        F.count_distinct("codice_candidatura").alias("candidature"),
        _money_sum("importo_autorizzato", "totale_autorizzato"),
        _money_sum("importo_certificato", "totale_certificato"),
    )
    return grouped.withColumn(
        "perc_certificato", share_or_null("totale_certificato", "totale_autorizzato").cast("double")
    )


def eu_project_status_summary(projects: DataFrame) -> DataFrame:
    """Projects, rows and amounts per fund and application state of the raw extract."""
    grouped = projects.groupBy("tipofondo", "statocandidatura").agg(
        F.count_distinct("codiceprogetto").alias("progetti"),
        F.count(F.lit(1)).alias("righe"),
        _money_sum("importoautorizzato", "autorizzato"),
        _money_sum("importoerogato", "erogato"),
        _money_sum("importocertificato", "certificato"),
    )
    return grouped.withColumn("perc_erogato", share_or_null("erogato", "autorizzato").cast("double"))


def eu_amount_outliers(projects: DataFrame) -> DataFrame:
    """Projects whose authorised amount lies beyond 1.5 quartile distances from the quartiles of its call.

    Exact repeated rows count once. The quartiles are exact, and no task holds all projects
    of a call.
    """
    amounts = (
        projects.distinct().groupBy("codiceavviso", "codiceprogetto").agg(F.sum("importoautorizzato").alias("importo"))
        .filter(F.col("importo").isNotNull())
    )
    amounts = stored(amounts.select(F.col("codiceavviso").alias("codice_avviso"), F.col("codiceprogetto").alias("codice_progetto"), F.col("importo").cast("decimal(25,2)").alias("importo")), "project-amounts")
    cents = amounts.select("codice_avviso", F.expr("CAST(importo * 100 AS BIGINT)").alias("cents"))
    found = exact_quantiles(cents, ["codice_avviso"], "cents", [0.25, 0.75])
    # Quarters of a cent: exact in four places.
    value = F.expr("CAST((4 * lower + CAST(4 * fraction AS BIGINT) * (upper - lower)) / CAST(400 AS DECIMAL(3,0)) AS DECIMAL(27,4))")
    limits = found.groupBy("codice_avviso").agg(*[F.max(F.when(F.col("share") == s, value)).alias(q) for q, s in (("q1", 0.25), ("q3", 0.75))])
    side = F.expr("CASE WHEN 2 * (importo - q3) > 3 * (q3 - q1) THEN 'alto' WHEN 2 * (q1 - importo) > 3 * (q3 - q1) THEN 'basso' END")
    return amounts.join(limits, "codice_avviso").withColumn("lato", side).filter(F.col("lato").isNotNull()).select(
        "codice_avviso", "codice_progetto", "importo", "q1", "q3", "lato"
    )


# ---------------------------------------------------------------- reference SQL
def _fund_sql():
    from aula.plans.star import STAR_SQL, hundredths_sql

    def share(num: str, den: str, cond: str) -> str:
        return (
            f"CASE WHEN {cond} THEN "
            f"{hundredths_sql(f'100 * CAST({num} * 100 AS HUGEINT)', f'CAST({den} * 100 AS HUGEINT)')} / 100.0 END"
        )

    def money(c: str, alias: str) -> str:
        return f"CAST(COALESCE(SUM({c}), 0) AS DECIMAL(25,2)) AS {alias}"

    w = f"WITH {STAR_SQL}"
    out = {}
    out["EU_TOP_SCHOOLS_BY_FUNDS_SQL"] = f"""{w}
SELECT CAST(row_number() OVER (ORDER BY totale_autorizzato DESC, codice_istituto_attualizzato) AS INTEGER) AS posizione,
       codice_istituto_attualizzato, numero_progetti, totale_autorizzato, totale_erogato,
       CASE WHEN totale_autorizzato <> 0 THEN
         (CASE WHEN (totale_erogato < 0) <> (totale_autorizzato < 0) AND totale_erogato <> 0 THEN -1 ELSE 1 END)
         * ((200 * abs(100 * CAST(totale_erogato * 100 AS HUGEINT)) + abs(CAST(totale_autorizzato * 100 AS HUGEINT)))
            // (2 * abs(CAST(totale_autorizzato * 100 AS HUGEINT)))) / 100.0
       END AS perc_erogato
FROM (SELECT codice_istituto_attualizzato, count(DISTINCT codice_progetto) AS numero_progetti,
             {money('importo_autorizzato', 'totale_autorizzato')}, {money('importo_erogato', 'totale_erogato')}
      FROM fact_progetti_eu WHERE codice_istituto_attualizzato IS NOT NULL GROUP BY 1)
ORDER BY totale_autorizzato DESC, codice_istituto_attualizzato LIMIT 10"""
    out["EU_COST_ITEMS_BY_VOICE_SQL"] = f"""{w}
SELECT tipo_fondo, codice_voce_costo, descrizione_voce_costo, righe, candidature, totale_autorizzato,
       totale_certificato, {share('totale_certificato', 'totale_autorizzato', 'totale_autorizzato > 0')} AS perc_certificato
FROM (SELECT tipo_fondo, codice_voce_costo, min(descrizione_voce_costo) AS descrizione_voce_costo, count(*) AS righe,
             count(DISTINCT codice_candidatura) AS candidature, {money('importo_autorizzato', 'totale_autorizzato')},
             {money('importo_certificato', 'totale_certificato')}
      FROM (SELECT * FROM fact_importi_fesr UNION ALL SELECT * FROM fact_importi_fse) GROUP BY 1, 2)"""
    out["EU_PROJECT_STATUS_SUMMARY_SQL"] = f"""
SELECT tipofondo, statocandidatura, progetti, righe, autorizzato, erogato, certificato,
       {share('erogato', 'autorizzato', 'autorizzato > 0')} AS perc_erogato
FROM (SELECT tipofondo, statocandidatura, count(DISTINCT codiceprogetto) AS progetti, count(*) AS righe,
             {money('importoautorizzato', 'autorizzato')}, {money('importoerogato', 'erogato')},
             {money('importocertificato', 'certificato')}
      FROM progetti_eu GROUP BY 1, 2)"""
    return out


_REFERENCE = _fund_sql()
EU_TOP_SCHOOLS_BY_FUNDS_SQL = _REFERENCE["EU_TOP_SCHOOLS_BY_FUNDS_SQL"]
EU_COST_ITEMS_BY_VOICE_SQL = _REFERENCE["EU_COST_ITEMS_BY_VOICE_SQL"]
EU_PROJECT_STATUS_SUMMARY_SQL = _REFERENCE["EU_PROJECT_STATUS_SUMMARY_SQL"]


def eu_funds_per_pupil_by_province(
    fact_progetti_eu: DataFrame, fact_alunni: DataFrame, dim_scuole: DataFrame
) -> DataFrame:
    """Authorised EU funding per enrolled pupil, by the schools' registry province.

    Each fact is first reduced to one row per school, then to one row per province;
    the two province totals are joined (full outer, NULL province as a value), so no
    fact row meets the other fact. ``euro_per_alunno`` is rounded exactly, NULL when
    the province has no pupils.
    """
    schools = dim_scuole.select("codice_scuola", "provincia")
    pupils = (
        fact_alunni.groupBy("codice_scuola").agg(F.sum("numero_alunni").alias("_n"))
        .join(schools, "codice_scuola", "inner")
        .groupBy("provincia").agg(F.sum("_n").cast("bigint").alias("totale_alunni"))
    )
    funds = (
        fact_progetti_eu.filter(F.col("codice_istituto_attualizzato").isNotNull())
        .groupBy(F.col("codice_istituto_attualizzato").alias("codice_scuola"))
        .agg(F.sum("importo_autorizzato").alias("_a"))
        .join(schools, "codice_scuola", "inner")
        .groupBy(F.col("provincia").alias("_p")).agg(F.sum("_a").cast("decimal(25,2)").alias("totale_autorizzato"))
    )
    joined = pupils.join(funds, pupils["provincia"].eqNullSafe(funds["_p"]), "full_outer")
    out = joined.select(
        F.coalesce("provincia", "_p").alias("provincia"),
        "totale_alunni",
        "totale_autorizzato",
        F.expr(
            f"CASE WHEN totale_alunni > 0 THEN CAST({rounded_ratio_sql('totale_autorizzato', 'totale_alunni')} AS DOUBLE) END"
        ).alias("euro_per_alunno"),
    )
    return out


def _per_pupil_sql() -> str:
    from aula.plans.star import STAR_SQL, hundredths_sql

    return f"""WITH {STAR_SQL},
pupils AS (SELECT d.provincia, SUM(f.numero_alunni) AS n FROM fact_alunni f
           JOIN dim_scuole d ON f.codice_scuola = d.codice_scuola GROUP BY d.provincia),
funds AS (SELECT d.provincia, SUM(f.importo_autorizzato) AS a FROM fact_progetti_eu f
          JOIN dim_scuole d ON f.codice_istituto_attualizzato = d.codice_scuola GROUP BY d.provincia)
SELECT COALESCE(p.provincia, f.provincia) AS provincia, CAST(p.n AS BIGINT) AS totale_alunni,
       CAST(f.a AS DECIMAL(25,2)) AS totale_autorizzato,
       CASE WHEN p.n > 0 THEN {hundredths_sql('CAST(f.a * 100 AS HUGEINT)', '100 * p.n')} / 100.0 END AS euro_per_alunno
FROM pupils p FULL OUTER JOIN funds f ON p.provincia IS NOT DISTINCT FROM f.provincia"""


EU_FUNDS_PER_PUPIL_BY_PROVINCE_SQL = _per_pupil_sql()


def eu_paid_share_by_call_year(fact_progetti_eu: DataFrame) -> DataFrame:
    """Authorised, paid and certified amounts per call year and fund, with the paid and
    certified shares of the authorised total (rounded exactly, NULL when it is not
    positive): how fast each call's money is spent."""
    grouped = fact_progetti_eu.groupBy("anno_avviso", "tipo_fondo").agg(
        F.count_distinct("codice_progetto").alias("progetti"),
        _money_sum("importo_autorizzato", "autorizzato"),
        _money_sum("importo_erogato", "erogato"),
        _money_sum("importo_certificato", "certificato"),
    )
    return grouped.select(
        "anno_avviso", "tipo_fondo", "progetti", "autorizzato", "erogato", "certificato",
        share_or_null("erogato", "autorizzato").cast("double").alias("perc_erogato"),
        share_or_null("certificato", "autorizzato").cast("double").alias("perc_certificato"),
    )


def _paid_share_sql() -> str:
    from aula.plans.star import STAR_SQL, hundredths_sql

    def share(num: str) -> str:
        return (
            f"CASE WHEN autorizzato > 0 THEN "
            f"{hundredths_sql(f'100 * CAST({num} * 100 AS HUGEINT)', 'CAST(autorizzato * 100 AS HUGEINT)')} / 100.0 END"
        )

    return f"""WITH {STAR_SQL},
g AS (SELECT anno_avviso, tipo_fondo, count(DISTINCT codice_progetto) AS progetti,
             CAST(COALESCE(SUM(importo_autorizzato), 0) AS DECIMAL(25,2)) AS autorizzato,
             CAST(COALESCE(SUM(importo_erogato), 0) AS DECIMAL(25,2)) AS erogato,
             CAST(COALESCE(SUM(importo_certificato), 0) AS DECIMAL(25,2)) AS certificato
      FROM fact_progetti_eu GROUP BY anno_avviso, tipo_fondo)
SELECT anno_avviso, tipo_fondo, progetti, autorizzato, erogato, certificato,
       {share('erogato')} AS perc_erogato, {share('certificato')} AS perc_certificato
FROM g"""


EU_PAID_SHARE_BY_CALL_YEAR_SQL = _paid_share_sql()

EU_AMOUNT_OUTLIERS_SQL = """
WITH amounts AS (
  SELECT codiceavviso AS a, codiceprogetto AS p, sum(importoautorizzato) AS v FROM (SELECT DISTINCT * FROM progetti_eu) x
  GROUP BY codiceavviso, codiceprogetto HAVING sum(importoautorizzato) IS NOT NULL),
placed AS (SELECT a, CAST(v * 100 AS HUGEINT) AS c, row_number() OVER (PARTITION BY a ORDER BY v) - 1 AS i, count(*) OVER (PARTITION BY a) - 1 AS n FROM amounts),
quarters AS (
  SELECT a, sum(CASE WHEN i = n // 4 THEN c * (4 - n % 4) ELSE 0 END + CASE WHEN i = n // 4 + 1 THEN c * (n % 4) ELSE 0 END) AS q1,
         sum(CASE WHEN i = 3 * n // 4 THEN c * (4 - 3 * n % 4) ELSE 0 END + CASE WHEN i = 3 * n // 4 + 1 THEN c * (3 * n % 4) ELSE 0 END) AS q3
  FROM placed GROUP BY a)
SELECT m.a AS codice_avviso, m.p AS codice_progetto, CAST(m.v AS DECIMAL(25,2)) AS importo, q1 / 400.0 AS q1, q3 / 400.0 AS q3,
       CASE WHEN CAST(m.v * 800 AS HUGEINT) > 2 * q3 + 3 * (q3 - q1) THEN 'alto' ELSE 'basso' END AS lato
FROM amounts m JOIN quarters q ON m.a = q.a
WHERE CAST(m.v * 800 AS HUGEINT) > 2 * q3 + 3 * (q3 - q1) OR CAST(m.v * 800 AS HUGEINT) < 2 * q1 - 3 * (q3 - q1)
"""
