"""Reports on the rows that a load rejected, read from the warehouse's quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aula.operators.quality import out_of_range_any
from aula.plans.registry import ACTIVE
from aula.plans.star import STAFF_TOTAL_OUT_OF_RANGE
from aula.schemas import FACT_ALUNNI, FACT_PERSONALE, ISCRIZIONI_SCHEMA, PERSONALE_COLUMNS, PERSONALE_SCHEMA
from aula.sources.warehouse import Warehouse

FUND_SOURCES = {
    "fact_progetti_eu": "progetti_eu",
    "fact_importi_fesr": "importi_fesr",
    "fact_importi_fse": "importi_fse",
}


def _rejected(wh: Warehouse, table: str, columns: str) -> DataFrame:
    """Quarantined rows of ``table`` with the given columns of the source row."""
    rows = wh.quarantine().filter(F.col("tabella") == table)
    return rows.select("reason", F.from_json("riga_sorgente", columns).alias("_r")).select("_r.*", "reason")


def quarantine_registry(wh: Warehouse) -> DataFrame:
    """Real registry rows the school dimension does not take, with the reason."""
    rows = _rejected(wh, "dim_scuole", "riga bigint, codicescuola string, scuola_attiva_2025 string")
    return rows.filter(F.col("scuola_attiva_2025") == ACTIVE).select("riga", "codicescuola", "reason")


def quarantine_staff(wh: Warehouse) -> DataFrame:
    """Rejected staff rows, as given, with the reason."""
    return _rejected(wh, "fact_personale", PERSONALE_SCHEMA.toDDL()).select(*PERSONALE_COLUMNS, "reason")


def quarantine_enrolment(wh: Warehouse) -> DataFrame:
    """Rejected enrolment rows and their pupils per reason and school year."""
    rows = _rejected(wh, "fact_alunni", "annoscolastico bigint, alunni bigint")
    return rows.groupBy("reason", "annoscolastico").agg(
        F.count(F.lit(1)).alias("righe"),
        F.coalesce(F.sum("alunni"), F.lit(0)).cast("bigint").alias("alunni"),
    )


def quarantine_projects(wh: Warehouse) -> DataFrame:
    """Rejected project and cost-item rows per source table and reason."""
    rows = wh.quarantine().filter(F.col("tabella").isin(list(FUND_SOURCES)))
    source = F.create_map(*[F.lit(x) for pair in FUND_SOURCES.items() for x in pair])[F.col("tabella")]
    amount = F.from_json("riga_sorgente", "importoautorizzato decimal(15,2)")["importoautorizzato"]
    return rows.groupBy(source.alias("source"), "reason").agg(
        F.count(F.lit(1)).alias("righe"),
        F.sum(amount).cast("decimal(25,2)").alias("importo_autorizzato"),
    )


def out_of_range_counts(wh: Warehouse) -> DataFrame:
    """Stored rows of the staff and pupil facts beside the rejected ones, those with a
    number that does not fit its column apart, whatever else is wrong with them."""
    parts = []
    for spec, schema, measure, oversized in (
        (FACT_PERSONALE, PERSONALE_SCHEMA, "totale_docenti", STAFF_TOTAL_OUT_OF_RANGE),
        (FACT_ALUNNI, ISCRIZIONI_SCHEMA, "numero_alunni", "FALSE"),
    ):
        rejected = _rejected(wh, spec.name, schema.toDDL()).agg(
            F.count_if(F.expr(f"{out_of_range_any(spec, schema.names)} OR {oversized}")).alias("fuori_intervallo"),
            F.count(F.lit(1)).alias("_rejected"),
        )
        stored = wh.table(spec.name).agg(
            F.count(F.lit(1)).alias("accettate"), F.coalesce(F.sum(measure), F.lit(0)).cast("bigint").alias("totale")
        )
        # One row beside one row.
        parts.append(stored.join(rejected, F.lit(True)).select(
            F.lit(spec.name).alias("table_name"),
            (F.col("accettate") + F.col("_rejected")).alias("righe"),
            "accettate", "fuori_intervallo",
            (F.col("_rejected") - F.col("fuori_intervallo")).alias("altri_scarti"),
            "totale",
        ))
    return parts[0].unionAll(parts[1])


# ---------------------------------------------------------------- reference SQL
def _quarantine_sql():
    from aula.plans.star import STAR_SQL

    w = f"WITH {STAR_SQL}"
    cols = ", ".join(PERSONALE_COLUMNS)
    return {
        "QUARANTINE_REGISTRY_SQL": f"{w} SELECT riga, codicescuola, reason FROM reg_class "
        "WHERE reason IS NOT NULL AND scuola_attiva_2025 = 'SI'",
        "QUARANTINE_STAFF_SQL": f"{w} SELECT {cols}, reason FROM staff_class WHERE reason IS NOT NULL",
        "QUARANTINE_ENROLMENT_SQL": f"""{w}
SELECT reason, annoscolastico, count(*) AS righe, CAST(COALESCE(SUM(alunni), 0) AS BIGINT) AS alunni
FROM enrol_class WHERE reason IS NOT NULL GROUP BY reason, annoscolastico""",
        "QUARANTINE_PROJECTS_SQL": f"""{w}
SELECT source, reason, count(*) AS righe, CAST(SUM(a) AS DECIMAL(25,2)) AS importo_autorizzato
FROM (SELECT 'progetti_eu' AS source, reason, importoautorizzato AS a FROM proj_class WHERE reason IS NOT NULL
      UNION ALL SELECT 'importi_fesr', reason, importoautorizzato FROM fesr_class WHERE reason IS NOT NULL
      UNION ALL SELECT 'importi_fse', reason, importoautorizzato FROM fse_class WHERE reason IS NOT NULL)
GROUP BY source, reason""",
        "LOAD_AUDIT_SQL": f"""{w}
SELECT 'dim_scuole' AS table_name, reason, count(*) AS rows FROM reg_class GROUP BY reason
UNION ALL SELECT 'fact_personale', reason, count(*) FROM staff_class GROUP BY reason
UNION ALL SELECT 'fact_alunni', reason, count(*) FROM enrol_class GROUP BY reason
UNION ALL SELECT 'fact_progetti_eu', reason, count(*) FROM proj_class GROUP BY reason
UNION ALL SELECT 'fact_importi_fesr', reason, count(*) FROM fesr_class GROUP BY reason
UNION ALL SELECT 'fact_importi_fse', reason, count(*) FROM fse_class GROUP BY reason""",
    }


_REFERENCE = _quarantine_sql()
QUARANTINE_REGISTRY_SQL = _REFERENCE["QUARANTINE_REGISTRY_SQL"]
QUARANTINE_STAFF_SQL = _REFERENCE["QUARANTINE_STAFF_SQL"]
QUARANTINE_ENROLMENT_SQL = _REFERENCE["QUARANTINE_ENROLMENT_SQL"]
QUARANTINE_PROJECTS_SQL = _REFERENCE["QUARANTINE_PROJECTS_SQL"]
LOAD_AUDIT_SQL = _REFERENCE["LOAD_AUDIT_SQL"]
