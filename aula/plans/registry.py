"""Reconciling enrolment school codes with the school registry, and registry checks.

The enrolment extract refers to schools of the following year's registry; schools that
closed or merged are missing from it. The repair adds one flagged placeholder school
per missing code so that every enrolled pupil keeps a school row. Codes are compared
exactly: case and blanks matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aula.functions import NOT_AVAILABLE, macro_area
from aula.operators.quality import key_membership
from aula.schemas import ANAGRAFE_COLUMNS

# Name given to a placeholder school, and the active-school flag values.
PLACEHOLDER_NAME = "Scuola non in anagrafica 2025/26"
ACTIVE = "SI"
INACTIVE = "NO"
REPAIRED_COLUMNS = list(ANAGRAFE_COLUMNS) + ["scuola_attiva_2025"]


def enrolment_by_code(enrolment: DataFrame) -> DataFrame:
    """Pupils (NULLs skipped) and rows per enrolment code, NULL code included.

    The aggregation is combined map-side, so a very large institute costs no more
    than any other code once it reaches the shuffle.
    """
    return enrolment.groupBy("codicescuola").agg(
        F.sum("alunni").alias("alunni"), F.count(F.lit(1)).alias("righe")
    )


def orphan_codes(enrolment: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct non-NULL enrolment codes equal to no registry code, with their pupils."""
    per_code = enrolment_by_code(enrolment).filter(F.col("codicescuola").isNotNull())
    registry_codes = registry.select("codicescuola").dropna().distinct()
    return per_code.join(registry_codes, "codicescuola", "left_anti")


def irregular_codes(enrolment: DataFrame, registry: DataFrame) -> DataFrame:
    """The codes that are not on exactly one registry row: ``_listed`` is 0 for those that only
    ``enrolment`` has; repeated ones have their smallest ``riga`` as ``_first_riga``.

    Both extracts are reduced to their codes in one aggregation, combined map-side.
    """
    listed = registry.select("codicescuola", "riga", F.lit(1).alias("_n"))
    enrolled = enrolment.select("codicescuola", F.lit(None).cast("bigint").alias("riga"), F.lit(0).alias("_n"))
    codes = listed.unionAll(enrolled).filter(F.col("codicescuola").isNotNull()).groupBy("codicescuola")
    return codes.agg(F.min("riga").alias("_first_riga"), F.sum("_n").alias("_listed")).filter("_listed <> 1")


def placeholder_schools(enrolment: DataFrame, registry: DataFrame) -> DataFrame:
    """The placeholder rows the repair adds, with each missing code's pupils and rows."""
    return _placeholders(orphan_codes(enrolment, registry), "alunni", "righe")


def _placeholders(missing: DataFrame, *more: str) -> DataFrame:
    return missing.select(
        "codicescuola",
        F.lit(PLACEHOLDER_NAME).alias("denominazionescuola"),
        F.lit(NOT_AVAILABLE).alias("provincia"),
        F.lit(NOT_AVAILABLE).alias("regione"),
        F.lit(NOT_AVAILABLE).alias("areageografica"),
        F.lit(NOT_AVAILABLE).alias("descrizionetipologiagradoistruzionescuola"),
        F.lit(INACTIVE).alias("scuola_attiva_2025"),
        *more,
    )


def repair_registry(registry: DataFrame, enrolment: DataFrame, derive_area: bool = False) -> DataFrame:
    """Every registry row flagged active, plus one inactive placeholder per orphan code.

    Registry rows keep all their values, repeats and NULL codes included. Placeholders
    have a NULL ``riga`` and sort after every real row. When the registry carries no
    area column and ``derive_area`` is set, real rows get the area derived from their
    region before placeholders (with their own label) are appended.
    """
    return add_placeholders(registry, orphan_codes(enrolment, registry), derive_area)


def add_placeholders(registry: DataFrame, missing: DataFrame, derive_area: bool = False) -> DataFrame:
    """``repair_registry`` where the distinct orphan codes, ``missing``, are known already."""
    real = registry
    for c in ANAGRAFE_COLUMNS:
        if c not in real.columns:
            real = real.withColumn(c, F.lit(None).cast("bigint" if c == "riga" else "string"))
    if derive_area and "areageografica" not in registry.columns:
        real = real.withColumn("areageografica", macro_area("regione"))
    real = real.select(*ANAGRAFE_COLUMNS).withColumn("scuola_attiva_2025", F.lit(ACTIVE))
    repaired = real.unionByName(_placeholders(missing), allowMissingColumns=True)
    return repaired.select(*REPAIRED_COLUMNS)


def orphan_code_candidates(enrolment: DataFrame, registry: DataFrame, projects: DataFrame) -> DataFrame:
    """Registry codes that each missing enrolment code may stand for.

    'grafia': the codes differ in case or surrounding white space alone; 'rinumerata': a
    funded project names the missing code as the school's former one. A missing code
    without a candidate has one row.
    """
    spelt = lambda code: F.upper(F.regexp_replace(code, r"^\s+|\s+$", ""))
    missing = orphan_codes(enrolment, registry).select("codicescuola", F.coalesce("alunni", F.lit(0)).cast("bigint").alias("alunni"))
    known = registry.select(F.col("codicescuola").alias("codice_candidato")).dropna().distinct()
    alike = missing.select("codicescuola", spelt("codicescuola").alias("_s")).join(known.withColumn("_s", spelt("codice_candidato")), "_s")
    moved = (
        projects.select(F.col("codiceistitutooriginario").alias("codicescuola"), F.col("codiceistitutoattualizzato").alias("codice_candidato"))
        .dropna().distinct()
        .join(missing.select("codicescuola"), "codicescuola", "left_semi")
        .join(known, "codice_candidato", "left_semi")
    )
    pairs = alike.select("codicescuola", "codice_candidato", F.lit("grafia").alias("motivo")).unionByName(moved.withColumn("motivo", F.lit("rinumerata")))
    # 'grafia' sorts first, so it is the reason where both hold.
    pairs = pairs.groupBy("codicescuola", "codice_candidato").agg(F.min("motivo").alias("motivo"))
    return missing.join(pairs, "codicescuola", "left").select("codicescuola", "codice_candidato", "motivo", "alunni")


def school_key_coverage(enrolment: DataFrame, registry: DataFrame, examples: int = 10) -> DataFrame:
    """Distinct codes in each extract, shared and missing, plus the smallest missing codes."""
    member = key_membership(enrolment, "codicescuola", registry, "codicescuola")
    missing = member.filter((F.col("in_a") == 1) & (F.col("in_b") == 0))
    sample = missing.select("key").orderBy("key").limit(examples)
    sample_array = sample.agg(F.sort_array(F.collect_list("key")).alias("e")).scalar()
    counts = member.agg(
        F.sum("in_a").cast("bigint").alias("codici_alunni"),
        F.sum("in_b").cast("bigint").alias("codici_anagrafe"),
        F.count_if((F.col("in_a") == 1) & (F.col("in_b") == 1)).alias("in_comune"),
        F.count_if((F.col("in_a") == 1) & (F.col("in_b") == 0)).alias("mancanti"),
    )
    return counts.select(
        F.coalesce("codici_alunni", F.lit(0)).cast("bigint").alias("codici_alunni"),
        F.coalesce("codici_anagrafe", F.lit(0)).cast("bigint").alias("codici_anagrafe"),
        F.col("in_comune").cast("bigint").alias("in_comune"),
        F.col("mancanti").cast("bigint").alias("mancanti"),
        F.coalesce(sample_array, F.array().cast("array<string>")).alias("esempi_mancanti"),
    )


def severity(perc_lost) -> F.Column:
    """'high' above 5 percent lost, 'medium' above 1 percent, otherwise 'low'."""
    return F.when(perc_lost > 5, F.lit("high")).when(perc_lost > 1, F.lit("medium")).otherwise(F.lit("low"))


def orphan_impact(enrolment: DataFrame, registry: DataFrame) -> DataFrame:
    """Pupils in schools missing from the registry, kept and lost, with a severity grade."""
    per_code = enrolment_by_code(enrolment)
    registry_codes = registry.select("codicescuola").dropna().distinct().withColumn("_known", F.lit(True))
    flagged = per_code.join(registry_codes, "codicescuola", "left")
    lost = F.col("codicescuola").isNotNull() & F.col("_known").isNull()
    totals = flagged.agg(
        F.coalesce(F.sum("alunni"), F.lit(0)).alias("alunni_totali"),
        F.coalesce(F.sum(F.when(lost, F.col("alunni"))), F.lit(0)).alias("alunni_persi"),
    )
    out = totals.withColumn("alunni_mantenuti", F.col("alunni_totali") - F.col("alunni_persi"))
    out = out.withColumn(
        "perc_persi", F.try_divide(F.col("alunni_persi").cast("double") * 100.0, F.col("alunni_totali").cast("double"))
    ).withColumn(
        "perc_mantenuti",
        F.try_divide(F.col("alunni_mantenuti").cast("double") * 100.0, F.col("alunni_totali").cast("double")),
    )
    return out.withColumn("gravita", severity(F.col("perc_persi"))).select(
        "alunni_totali", "alunni_persi", "alunni_mantenuti", "perc_persi", "perc_mantenuti", "gravita"
    )


def verify_integrity(enrolment: DataFrame, repaired: DataFrame) -> DataFrame:
    """After the repair: distinct codes on each side, codes still missing, PASS or FAIL."""
    member = key_membership(enrolment, "codicescuola", repaired, "codicescuola")
    out = member.agg(
        F.coalesce(F.sum("in_a"), F.lit(0)).cast("bigint").alias("codici_alunni"),
        F.coalesce(F.sum("in_b"), F.lit(0)).cast("bigint").alias("codici_anagrafe"),
        F.count_if((F.col("in_a") == 1) & (F.col("in_b") == 0)).cast("bigint").alias("mancanti"),
    )
    return out.withColumn("esito", F.when(F.col("mancanti") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")))


def duplicate_school_codes(registry: DataFrame) -> DataFrame:
    """Codes on two or more registry rows: rows, the first row kept, distinct names."""
    return (
        registry.filter(F.col("codicescuola").isNotNull())
        .groupBy("codicescuola")
        .agg(
            F.count(F.lit(1)).alias("righe"),
            F.min("riga").alias("prima_riga"),
            F.count_distinct("denominazionescuola").alias("nomi_diversi"),
        )
        .filter(F.col("righe") >= 2)
    )


def region_label_conflicts(registry: DataFrame) -> DataFrame:
    """Provinces listed under two or more region labels (NULL counts as a label).

    Rows are first reduced to distinct (province, region) pairs, so the label list per
    province is bounded by the region vocabulary, not by the row count.
    """
    pairs = (
        registry.filter(F.col("provincia").isNotNull())
        .groupBy("provincia", "regione")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_province = pairs.groupBy("provincia").agg(
        F.count(F.lit(1)).alias("etichette"),
        F.sort_array(F.collect_list("regione")).alias("regioni"),
        F.sum("_n").alias("righe"),
    )
    return per_province.filter(F.col("etichette") >= 2).select("provincia", "etichette", "regioni", "righe")


def region_macro_areas(registry: DataFrame) -> DataFrame:
    """Every region label of the registry, NULL included, with its macro area and rows."""
    counts = registry.groupBy("regione").agg(F.count(F.lit(1)).alias("righe"))
    return counts.select("regione", macro_area("regione").alias("area"), "righe")


# ---------------------------------------------------------------- reference SQL
_ORPHANS_SQL = """
SELECT codicescuola FROM iscrizioni WHERE codicescuola IS NOT NULL
EXCEPT SELECT codicescuola FROM anagrafe_scuole WHERE codicescuola IS NOT NULL
"""

REPAIRED_REGISTRY_SQL = f"""
SELECT riga, codicescuola, denominazionescuola, codiceistitutoriferimento, denominazioneistitutoriferimento,
       indirizzoscuola, capscuola, descrizionecomune, provincia, regione, areageografica, indirizzoemailscuola,
       indirizzopecscuola, sitowebscuola, descrizionetipologiagradoistruzionescuola,
       descrizionecaratteristicascuola, indicazionesededirettivo, indicazionesedeomnicomprensivo, sedescolastica,
       'SI' AS scuola_attiva_2025
FROM anagrafe_scuole
UNION ALL
SELECT NULL, codicescuola, '{PLACEHOLDER_NAME}', NULL, NULL, NULL, NULL, NULL, '{NOT_AVAILABLE}', '{NOT_AVAILABLE}',
       '{NOT_AVAILABLE}', NULL, NULL, NULL, '{NOT_AVAILABLE}', NULL, NULL, NULL, NULL, 'NO'
FROM ({_ORPHANS_SQL})
"""

PLACEHOLDER_SCHOOLS_SQL = f"""
SELECT o.codicescuola, '{PLACEHOLDER_NAME}' AS denominazionescuola, '{NOT_AVAILABLE}' AS provincia,
       '{NOT_AVAILABLE}' AS regione, '{NOT_AVAILABLE}' AS areageografica,
       '{NOT_AVAILABLE}' AS descrizionetipologiagradoistruzionescuola, 'NO' AS scuola_attiva_2025,
       CAST(SUM(i.alunni) AS BIGINT) AS alunni, count(*) AS righe
FROM ({_ORPHANS_SQL}) o JOIN iscrizioni i ON i.codicescuola = o.codicescuola
GROUP BY o.codicescuola
"""

SCHOOL_KEY_COVERAGE_SQL = """
WITH a AS (SELECT DISTINCT codicescuola AS k FROM iscrizioni WHERE codicescuola IS NOT NULL),
     b AS (SELECT DISTINCT codicescuola AS k FROM anagrafe_scuole WHERE codicescuola IS NOT NULL),
     m AS (SELECT k FROM a WHERE k NOT IN (SELECT k FROM b))
SELECT (SELECT count(*) FROM a) AS codici_alunni, (SELECT count(*) FROM b) AS codici_anagrafe,
       (SELECT count(*) FROM a WHERE k IN (SELECT k FROM b)) AS in_comune, (SELECT count(*) FROM m) AS mancanti,
       COALESCE((SELECT list(k ORDER BY k) FROM (SELECT k FROM m ORDER BY k LIMIT 10)), []) AS esempi_mancanti
"""

ORPHAN_IMPACT_SQL = """
WITH t AS (
  SELECT COALESCE(SUM(alunni), 0) AS tot,
         COALESCE(SUM(CASE WHEN codicescuola IS NOT NULL AND codicescuola NOT IN
                  (SELECT codicescuola FROM anagrafe_scuole WHERE codicescuola IS NOT NULL) THEN alunni END), 0) AS lost
  FROM iscrizioni),
p AS (SELECT tot, lost, tot - lost AS kept,
             CASE WHEN tot = 0 THEN NULL ELSE 100.0 * CAST(lost AS DOUBLE) / CAST(tot AS DOUBLE) END AS pl,
             CASE WHEN tot = 0 THEN NULL ELSE 100.0 * CAST(tot - lost AS DOUBLE) / CAST(tot AS DOUBLE) END AS pk
      FROM t)
SELECT CAST(tot AS BIGINT) AS alunni_totali, CAST(lost AS BIGINT) AS alunni_persi, CAST(kept AS BIGINT) AS alunni_mantenuti,
       pl AS perc_persi, pk AS perc_mantenuti,
       CASE WHEN pl > 5 THEN 'high' WHEN pl > 1 THEN 'medium' ELSE 'low' END AS gravita
FROM p
"""

VERIFY_INTEGRITY_SQL = f"""
WITH a AS (SELECT DISTINCT codicescuola AS k FROM iscrizioni WHERE codicescuola IS NOT NULL),
     b AS (SELECT DISTINCT codicescuola AS k FROM ({REPAIRED_REGISTRY_SQL}) WHERE codicescuola IS NOT NULL),
     m AS (SELECT count(*) AS n FROM a WHERE k NOT IN (SELECT k FROM b))
SELECT (SELECT count(*) FROM a) AS codici_alunni, (SELECT count(*) FROM b) AS codici_anagrafe, n AS mancanti,
       CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS esito
FROM m
"""

DUPLICATE_SCHOOL_CODES_SQL = """
SELECT codicescuola, count(*) AS righe, min(riga) AS prima_riga, count(DISTINCT denominazionescuola) AS nomi_diversi
FROM anagrafe_scuole WHERE codicescuola IS NOT NULL GROUP BY codicescuola HAVING count(*) >= 2
"""

REGION_LABEL_CONFLICTS_SQL = """
SELECT provincia, count(DISTINCT COALESCE(regione, chr(0))) AS etichette,
       list_sort(list(DISTINCT regione) FILTER (WHERE regione IS NOT NULL)) AS regioni, count(*) AS righe
FROM anagrafe_scuole WHERE provincia IS NOT NULL GROUP BY provincia
HAVING count(DISTINCT COALESCE(regione, chr(0))) >= 2
"""


def macro_area_sql(column: str) -> str:
    """The macro-area mapping as a DuckDB expression."""
    key = f"upper(regexp_replace({column}, '^\\s+|\\s+$', '', 'g'))"

    def _in(names):
        return ", ".join("'" + n.replace("'", "''") + "'" for n in names)

    from aula.functions.labels import CENTRO, ISOLE, NORD, SUD

    return (
        f"CASE WHEN {key} IN ({_in(NORD)}) THEN 'Nord' WHEN {key} IN ({_in(CENTRO)}) THEN 'Centro' "
        f"WHEN {key} IN ({_in(SUD)}) THEN 'Sud' WHEN {key} IN ({_in(ISOLE)}) THEN 'Isole' ELSE 'Non specificato' END"
    )


REGION_MACRO_AREAS_SQL = f"""
SELECT regione, {macro_area_sql('regione')} AS area, count(*) AS righe FROM anagrafe_scuole GROUP BY regione
"""


def orphan_pupils_by_level(enrolment: DataFrame, registry: DataFrame) -> DataFrame:
    """Per school level: enrolment codes missing from the registry, their rows and
    pupils, beside the level's totals, to show which levels lose most to the repair.

    Enrolment is reduced to one row per (level, code) before meeting the registry's
    distinct codes, so a very large school is one row there.
    """
    per_code = (
        enrolment.filter(F.col("ordinescuola").isNotNull())
        .groupBy("ordinescuola", "codicescuola")
        .agg(F.sum("alunni").alias("_p"), F.count(F.lit(1)).alias("_r"))
    )
    known = registry.select("codicescuola").dropna().distinct().withColumn("_known", F.lit(True))
    flagged = per_code.join(known, "codicescuola", "left")
    orphan = F.col("codicescuola").isNotNull() & F.col("_known").isNull()
    grouped = flagged.groupBy("ordinescuola").agg(
        F.count_if(orphan).alias("codici_mancanti"),
        F.coalesce(F.sum(F.when(orphan, F.col("_r"))), F.lit(0)).cast("bigint").alias("righe_mancanti"),
        F.coalesce(F.sum(F.when(orphan, F.col("_p"))), F.lit(0)).cast("bigint").alias("alunni_mancanti"),
        F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("alunni_totali"),
    )
    return grouped.withColumn(
        "perc_alunni_mancanti",
        F.try_divide(F.col("alunni_mancanti").cast("double") * 100.0, F.col("alunni_totali").cast("double")),
    )


ORPHAN_PUPILS_BY_LEVEL_SQL = """
WITH k AS (SELECT DISTINCT codicescuola FROM anagrafe_scuole WHERE codicescuola IS NOT NULL),
e AS (SELECT i.*, i.codicescuola IS NOT NULL AND i.codicescuola NOT IN (SELECT codicescuola FROM k) AS orphan
      FROM iscrizioni i WHERE ordinescuola IS NOT NULL),
g AS (SELECT ordinescuola, count(DISTINCT CASE WHEN orphan THEN codicescuola END) AS codici_mancanti,
             count(*) FILTER (WHERE orphan) AS righe_mancanti,
             CAST(COALESCE(SUM(alunni) FILTER (WHERE orphan), 0) AS BIGINT) AS alunni_mancanti,
             CAST(COALESCE(SUM(alunni), 0) AS BIGINT) AS alunni_totali
      FROM e GROUP BY ordinescuola)
SELECT ordinescuola, codici_mancanti, righe_mancanti, alunni_mancanti, alunni_totali,
       CASE WHEN alunni_totali = 0 THEN NULL
            ELSE 100.0 * CAST(alunni_mancanti AS DOUBLE) / CAST(alunni_totali AS DOUBLE) END AS perc_alunni_mancanti
FROM g
"""

ORPHAN_CODE_CANDIDATES_SQL = r"""
WITH missing AS (
  SELECT codicescuola, CAST(COALESCE(sum(alunni), 0) AS BIGINT) AS alunni FROM iscrizioni
  WHERE codicescuola IS NOT NULL AND codicescuola NOT IN (SELECT codicescuola FROM anagrafe_scuole WHERE codicescuola IS NOT NULL)
  GROUP BY codicescuola),
known AS (SELECT DISTINCT codicescuola AS k FROM anagrafe_scuole WHERE codicescuola IS NOT NULL),
pairs AS (
  SELECT codicescuola, k, min(motivo) AS motivo FROM (
    SELECT codicescuola, k, 'grafia' AS motivo FROM missing JOIN known
      ON upper(regexp_replace(codicescuola, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(k, '^\s+|\s+$', '', 'g'))
    UNION ALL
    SELECT codicescuola, k, 'rinumerata' FROM missing JOIN progetti_eu ON codiceistitutooriginario = codicescuola
      JOIN known ON codiceistitutoattualizzato = k) x
  GROUP BY codicescuola, k)
SELECT m.codicescuola, p.k AS codice_candidato, p.motivo, m.alunni FROM missing m LEFT JOIN pairs p ON m.codicescuola = p.codicescuola
"""
