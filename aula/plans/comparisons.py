"""Comparisons within and between extracts: repeated rows, funding calls, school years."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aula.functions import school_year_start
from aula.plans.star import STAR_SQL

# What repeated rows inflate, per extract.
MEASURES = {
    "personale": "coalesce(docentititolarimaschi, 0) + coalesce(docentititolarifemmine, 0)",
    "iscrizioni": "alunni",
    "progetti_eu": "importoautorizzato",
    "importi_fesr": "importoautorizzato",
    "importi_fse": "importoautorizzato",
}


def repeated_rows_impact(tables: Mapping[str, DataFrame]) -> DataFrame:
    """What exact repeated rows add to each extract's teachers, pupils or EU amounts.

    Equal rows are counted before the shuffle, so a row repeated very often moves once.
    """
    parts = []
    for name, df in tables.items():
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        rows = rows.select("_n", F.expr(f"CAST({MEASURES[name]} AS DECIMAL(18,2))").alias("_m"))
        parts.append(rows.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("righe"),
            F.count(F.lit(1)).alias("righe_distinte"),
            F.coalesce(F.sum(F.col("_m") * F.col("_n").cast("decimal(18,0)")), F.lit(0)).cast("decimal(28,2)").alias("totale"),
            F.coalesce(F.sum("_m"), F.lit(0)).cast("decimal(28,2)").alias("totale_distinto"),
        ).select(F.lit(name).alias("tabella"), "*"))
    repeated = (F.col("totale") - F.col("totale_distinto")).cast("double")
    return reduce(DataFrame.unionAll, parts).withColumn(
        "perc_ripetuto", F.when(F.col("totale") != 0, 100 * repeated / F.col("totale").cast("double"))
    )


def eu_call_reconciliation(projects: DataFrame, fesr: DataFrame, fse: DataFrame) -> DataFrame:
    """Authorised and certified amounts per funding call in the project extract and in the
    cost-item extracts; a call that one side lacks has NULL there."""
    columns = ["codiceavviso", "tipofondo", "importoautorizzato", "importocertificato"]
    items = fesr.select(*columns).unionAll(fse.select(*columns))
    both = projects.select(*columns, F.lit("progetti").alias("_side")).unionAll(items.select("*", F.lit("voci")))

    def total(amount: str, side: str):
        here = F.col("_side") == side
        value = F.coalesce(F.sum(F.when(here, F.col(amount))), F.lit(0)).cast("decimal(25,2)")
        return F.when(F.count_if(here) > 0, value)

    sums = [
        total(f"importo{kind}", side).alias(f"{kind}_{side}")
        for kind in ("autorizzato", "certificato") for side in ("progetti", "voci")
    ]
    calls = both.groupBy("codiceavviso", "tipofondo").agg(*sums)

    def gap(kind: str):
        return (F.col(f"{kind}_progetti") - F.col(f"{kind}_voci")).cast("decimal(25,2)").alias(f"differenza_{kind}")

    return calls.select(
        "codiceavviso", "tipofondo",
        "autorizzato_progetti", "autorizzato_voci", gap("autorizzato"),
        "certificato_progetti", "certificato_voci", gap("certificato"),
    )


def teachers_yearly_change(fact_personale: DataFrame) -> DataFrame:
    """Teachers per province, level and year, and the change against the year before."""
    totals = fact_personale.groupBy("provincia", "ordine_scuola", "anno_scolastico").agg(
        F.sum("totale_docenti").cast("bigint").alias("docenti")
    )
    year_before = (
        Window.partitionBy("provincia", "ordine_scuola").orderBy(school_year_start("anno_scolastico")).rangeBetween(-1, -1)
    )
    compared = totals.withColumn("docenti_prec", F.sum("docenti").over(year_before))
    compared = compared.withColumn("variazione", F.col("docenti") - F.col("docenti_prec"))
    return compared.withColumn(
        "perc_variazione", F.when(F.col("docenti_prec") > 0, F.lit(100.0) * F.col("variazione") / F.col("docenti_prec"))
    )


# ---------------------------------------------------------------- reference SQL
REPEATED_ROWS_IMPACT_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS tabella, a.n AS righe, d.n AS righe_distinte, a.t AS totale, d.t AS totale_distinto,
       CASE WHEN a.t <> 0 THEN 100 * CAST(a.t - d.t AS DOUBLE) / CAST(a.t AS DOUBLE) END AS perc_ripetuto
FROM (SELECT count(*) AS n, CAST(COALESCE(SUM({measure}), 0) AS DECIMAL(28,2)) AS t FROM {name}) a,
     (SELECT count(*) AS n, CAST(COALESCE(SUM({measure}), 0) AS DECIMAL(28,2)) AS t FROM (SELECT DISTINCT * FROM {name})) d"""
    for name, measure in MEASURES.items()
)

EU_CALL_RECONCILIATION_SQL = """
WITH items AS (
  SELECT codiceavviso, tipofondo, importoautorizzato, importocertificato FROM importi_fesr
  UNION ALL SELECT codiceavviso, tipofondo, importoautorizzato, importocertificato FROM importi_fse),
p AS (SELECT codiceavviso, tipofondo, COALESCE(SUM(importoautorizzato), 0) AS a, COALESCE(SUM(importocertificato), 0) AS c
      FROM progetti_eu GROUP BY ALL),
v AS (SELECT codiceavviso, tipofondo, COALESCE(SUM(importoautorizzato), 0) AS a, COALESCE(SUM(importocertificato), 0) AS c
      FROM items GROUP BY ALL),
k AS (SELECT codiceavviso, tipofondo FROM p UNION SELECT codiceavviso, tipofondo FROM v)
SELECT k.codiceavviso, k.tipofondo, p.a AS autorizzato_progetti, v.a AS autorizzato_voci, p.a - v.a AS differenza_autorizzato,
       p.c AS certificato_progetti, v.c AS certificato_voci, p.c - v.c AS differenza_certificato
FROM k
LEFT JOIN p ON p.codiceavviso IS NOT DISTINCT FROM k.codiceavviso AND p.tipofondo IS NOT DISTINCT FROM k.tipofondo
LEFT JOIN v ON v.codiceavviso IS NOT DISTINCT FROM k.codiceavviso AND v.tipofondo IS NOT DISTINCT FROM k.tipofondo"""

TEACHERS_YEARLY_CHANGE_SQL = f"""
WITH {STAR_SQL},
t AS (SELECT provincia, ordine_scuola, anno_scolastico, anno_scolastico // 100 AS y, CAST(SUM(totale_docenti) AS BIGINT) AS n
      FROM fact_personale GROUP BY ALL),
b AS (SELECT provincia, ordine_scuola, y, CAST(SUM(n) AS BIGINT) AS n FROM t GROUP BY ALL)
SELECT t.provincia, t.ordine_scuola, t.anno_scolastico, t.n AS docenti, b.n AS docenti_prec, t.n - b.n AS variazione,
       CASE WHEN b.n > 0 THEN 100.0 * (t.n - b.n) / b.n END AS perc_variazione
FROM t LEFT JOIN b ON b.provincia = t.provincia AND b.ordine_scuola = t.ordine_scuola AND b.y = t.y - 1"""
