"""Building the star schema from the raw extracts: three dimensions and five facts.

Each builder is a lazy DataFrame plan. The fact builders first *classify* every source
row: the reason it is rejected (the first that applies, in the order of
``aula.schemas.REASONS``) or NULL when it is accepted. Accepted rows become fact rows,
rejected rows go to the quarantine; the two always add up to the source.

Years and provinces are few, so facts are joined to the distinct keys of these dimensions,
which are broadcast. Schools may be too many for that: the school codes of a fact that the
dimension lacks are found first, and the fact is joined to these few.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aula.functions import UNKNOWN_REGION, macro_area, percent_or_zero, school_year_start
from aula.operators.quality import (
    first_reason,
    mark_all_but,
    mark_known,
    mark_known_of_many,
    missing_any,
    out_of_range_any,
    source_limits,
    too_long_any,
)
from aula.plans.registry import ACTIVE, INACTIVE, repair_registry
from aula.schemas import (
    DIM_PROVINCE,
    DIM_SCUOLE,
    DIM_TEMPO,
    FACT_ALUNNI,
    FACT_IMPORTI_FESR,
    FACT_IMPORTI_FSE,
    FACT_PERSONALE,
    FACT_PROGETTI_EU,
    TableSpec,
)
from aula.session import stored
from aula.sources.extracts import Extracts


# Both counts of a staff row are given, but their sum does not fit the teacher total.
STAFF_TOTAL_OUT_OF_RANGE = (
    "(docentititolarimaschi IS NOT NULL AND docentititolarifemmine IS NOT NULL"
    " AND try_cast(try_add(docentititolarimaschi, docentititolarifemmine) AS INT) IS NULL)"
)


def _conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename raw columns to the warehouse names and types of ``spec`` (one projection).

    Rows with a number that does not fit its column are rejected before; ``try_cast`` keeps
    one from failing the whole load should Spark convert it ahead of that filter.
    """
    present = set(df.columns)
    exprs = [
        f"try_cast(`{c.source}` AS {c.dtype}) AS `{c.name}`"
        if c.source is not None and c.source in present
        else f"CAST(NULL AS {c.dtype}) AS `{c.name}`"
        for c in spec.columns
    ]
    return df.selectExpr(*exprs, *[f"`{x}`" for x in df.columns if x.startswith("_")])


# ------------------------------------------------------------------ dimensions
def dim_tempo_rows(staff: DataFrame, enrolment: DataFrame) -> DataFrame:
    """Distinct non-NULL school years of both extracts, with start and end year."""
    years = (
        staff.select("annoscolastico")
        .unionByName(enrolment.select("annoscolastico"))
        .select(F.col("annoscolastico").try_cast("int").alias("anno_scolastico"))
        .dropna()
        .distinct()
    )
    start = school_year_start("anno_scolastico")
    return years.select("anno_scolastico", start.alias("anno_inizio"), (start + 1).alias("anno_fine"))


def dim_province_rows(staff: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per distinct staff province; region from the registry row with the
    smallest ``riga`` of that exact province ('Non specificata' when NULL or absent);
    macro area always derived from the region."""
    provinces = staff.select("provincia").dropna().distinct()
    first_region = (
        registry.filter(F.col("provincia").isNotNull())
        .groupBy("provincia")
        .agg(F.min_by("regione", "riga").alias("_regione"))
    )
    joined = provinces.join(first_region, "provincia", "left")
    region = F.coalesce(F.col("_regione"), F.lit(UNKNOWN_REGION))
    return joined.select(
        "provincia",
        region.alias("regione"),
        macro_area(region).alias("area_geografica"),
        F.lit(None).cast("string").alias("codice_istat_provincia"),
    )


def classify_registry(repaired: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Every row of the repaired registry with ``reason``: 'missing value' for a NULL
    code, 'duplicate code' for a row that is not the first (smallest ``riga``) of its
    exact code, 'too long' for a first row with a value over its limit, else NULL.

    The first row of each code listed more than once comes from an aggregation of these two
    columns, written aside. Such codes are few as a rule, so the wide rows are not shuffled.
    ``repeated`` gives these codes, with ``_first_riga`` and ``_listed``, where they are known already.
    """
    if repeated is None:
        firsts = (
            repaired.filter(F.col("codicescuola").isNotNull())
            .groupBy("codicescuola")
            .agg(F.min("riga").alias("_first_riga"), F.count(F.lit(1)).alias("_listed"))
            .filter("_listed > 1")
        )
        repeated = stored(firsts, "repeated-codes")
    joined = repaired.join(repeated, "codicescuola", "left")
    limits = source_limits(DIM_SCUOLE, repaired.columns)
    reason = first_reason([
        ("missing value", "codicescuola IS NULL"),
        ("duplicate code", "_listed > 1 AND NOT (riga <=> _first_riga)"),
        ("too long", too_long_any(limits)),
    ])
    return joined.withColumn("reason", reason).drop("_first_riga", "_listed")


def dim_scuole_rows(classified_registry: DataFrame) -> DataFrame:
    """Accepted registry rows in the school dimension's columns; the active flag is
    'NO' only for rows flagged 'NO'."""
    accepted = classified_registry.filter(F.col("reason").isNull())
    flag = F.when(F.col("scuola_attiva_2025") == F.lit(INACTIVE), F.lit(INACTIVE)).otherwise(F.lit(ACTIVE))
    conformed = _conform(accepted.withColumn("scuola_attiva_2025", flag), DIM_SCUOLE)
    return conformed.select(*[c.name for c in DIM_SCUOLE.columns])


# ------------------------------------------------------------------ facts
def _known_or_trusted(df: DataFrame, keys: DataFrame | None, on: str, key: str, flag: str) -> DataFrame:
    # ``keys`` None: the dimension was built from these same rows, so every non-NULL
    # value is in it and the membership join is skipped.
    if keys is None:
        return df.withColumn(flag, F.lit(True))
    mark = mark_known_of_many if key == "codice_scuola" else mark_known
    return mark(df, keys, on, key, flag)


def classify_staff(staff: DataFrame, years: DataFrame | None, provinces: DataFrame | None) -> DataFrame:
    """Staff rows with ``reason``: missing value, too long, out of range, unknown year,
    unknown province.

    Pass ``None`` for a dimension built from these same staff rows (its check cannot fail).
    """
    marked = _known_or_trusted(staff, years, "annoscolastico", "anno_scolastico", "_year_ok")
    marked = _known_or_trusted(marked, provinces, "provincia", "provincia", "_prov_ok")
    required = [c.source for c in FACT_PERSONALE.columns]
    reason = first_reason([
        ("missing value", missing_any(required)),
        ("too long", too_long_any(source_limits(FACT_PERSONALE, staff.columns))),
        ("out of range", out_of_range_any(FACT_PERSONALE, staff.columns)),
        ("out of range", STAFF_TOTAL_OUT_OF_RANGE),
        ("unknown year", "NOT _year_ok"),
        ("unknown province", "NOT _prov_ok"),
    ])
    return marked.withColumn("reason", reason).drop("_year_ok", "_prov_ok")


def fact_personale_rows(classified: DataFrame) -> DataFrame:
    """Accepted staff rows with the teacher total and the rounded female percentage
    (0 when the total is not positive)."""
    df = _conform(classified.filter(F.col("reason").isNull()), FACT_PERSONALE)
    total = F.col("docenti_maschi") + F.col("docenti_femmine")
    df = df.withColumn("totale_docenti", total)
    df = df.withColumn(
        "perc_femmine", percent_or_zero("docenti_femmine", "totale_docenti").cast("double")
    )
    return df.select(*[c.name for c in FACT_PERSONALE.columns], "totale_docenti", "perc_femmine")


def classify_enrolment(
    enrolment: DataFrame, years: DataFrame | None, schools: DataFrame | None, unknown: DataFrame | None = None
) -> DataFrame:
    """Enrolment rows with ``reason``: missing value, out of range, unknown year, unknown school.

    Pass ``None`` for ``years`` when the year dimension was built from these same rows, and
    for ``schools`` when the rows meet the school dimension later. ``unknown`` replaces
    ``schools`` where the distinct codes that the dimension lacks are known already.
    """
    marked = _known_or_trusted(enrolment, years, "annoscolastico", "anno_scolastico", "_year_ok")
    if unknown is None:
        marked = _known_or_trusted(marked, schools, "codicescuola", "codice_scuola", "_school_ok")
    else:
        marked = mark_all_but(marked, unknown, "codicescuola", "_school_ok")
    required = [c.source for c in FACT_ALUNNI.columns if c.required]
    reason = first_reason([
        ("missing value", missing_any(required)),
        ("out of range", out_of_range_any(FACT_ALUNNI, enrolment.columns)),
        ("unknown year", "NOT _year_ok"),
        ("unknown school", "NOT _school_ok"),
    ])
    return marked.withColumn("reason", reason).drop("_year_ok", "_school_ok")


def fact_alunni_rows(classified: DataFrame) -> DataFrame:
    df = _conform(classified.filter(F.col("reason").isNull()), FACT_ALUNNI)
    return df.select(*[c.name for c in FACT_ALUNNI.columns])


def _classify_funds(df: DataFrame, spec: TableSpec, school_col: str, schools: DataFrame | None, required: list[str]) -> DataFrame:
    marked = _known_or_trusted(df, schools, school_col, "codice_scuola", "_school_ok")
    checks: list[tuple[str, str]] = []
    if required:
        checks.append(("missing value", missing_any(required)))
    checks.append(("too long", too_long_any(source_limits(spec, df.columns))))
    checks.append(("out of range", out_of_range_any(spec, df.columns)))
    checks.append(("unknown school", f"`{school_col}` IS NOT NULL AND NOT _school_ok"))
    return marked.withColumn("reason", first_reason(checks)).drop("_school_ok")


def classify_projects(projects: DataFrame, schools: DataFrame | None) -> DataFrame:
    """Project rows with ``reason``: missing value (call year), too long, out of range, unknown school.

    Pass ``None`` for ``schools`` when the rows meet the school dimension later.
    """
    return _classify_funds(projects, FACT_PROGETTI_EU, "codiceistitutoattualizzato", schools, ["annoavviso"])


def fact_progetti_eu_rows(classified: DataFrame) -> DataFrame:
    """Accepted project rows with the paid and certified percentages of the authorised
    amount, rounded exactly (0 when the authorised amount is not positive)."""
    df = _conform(classified.filter(F.col("reason").isNull()), FACT_PROGETTI_EU)
    df = df.withColumn("perc_erogato", percent_or_zero("importo_erogato", "importo_autorizzato").cast("decimal(20,2)"))
    df = df.withColumn(
        "perc_certificato", percent_or_zero("importo_certificato", "importo_autorizzato").cast("decimal(20,2)")
    )
    return df.select(*[c.name for c in FACT_PROGETTI_EU.columns], "perc_erogato", "perc_certificato")


def classify_cost_items(items: DataFrame, schools: DataFrame, spec: TableSpec = FACT_IMPORTI_FESR) -> DataFrame:
    """Cost-item rows with ``reason``: too long, out of range or unknown school."""
    return _classify_funds(items, spec, "codiceistituto", schools, [])


def fact_importi_rows(classified: DataFrame, spec: TableSpec = FACT_IMPORTI_FESR) -> DataFrame:
    df = _conform(classified.filter(F.col("reason").isNull()), spec)
    return df.select(*[c.name for c in spec.columns])


# ------------------------------------------------------------------ the whole schema
@dataclass
class Star:
    """The star schema derived lazily from one delivery of raw extracts.

    The school dimension, which needs the registry and every enrolled code, is written to
    the shared folder once and read from there. All other frames are computed when used.
    """

    raw: Extracts

    @cached_property
    def repaired_registry(self) -> DataFrame:
        return repair_registry(self.raw.anagrafe_scuole, self.raw.iscrizioni)

    @cached_property
    def registry_classified(self) -> DataFrame:
        return classify_registry(self.repaired_registry)

    @cached_property
    def dim_tempo(self) -> DataFrame:
        return dim_tempo_rows(self.raw.personale, self.raw.iscrizioni)

    @cached_property
    def dim_province(self) -> DataFrame:
        return dim_province_rows(self.raw.personale, self.raw.anagrafe_scuole)

    @cached_property
    def dim_scuole(self) -> DataFrame:
        return stored(dim_scuole_rows(self.registry_classified), "dim-scuole")

    # The year and province dimensions of one delivery are built from its own staff and
    # enrolment rows, so those membership checks cannot fail here and are not joined;
    # a load into a warehouse checks against the dimensions as stored.
    @cached_property
    def staff_classified(self) -> DataFrame:
        return classify_staff(self.raw.personale, None, None)

    @cached_property
    def enrolment_classified(self) -> DataFrame:
        return classify_enrolment(self.raw.iscrizioni, None, self.dim_scuole)

    @cached_property
    def projects_classified(self) -> DataFrame:
        return classify_projects(self.raw.progetti_eu, self.dim_scuole)

    @cached_property
    def fesr_classified(self) -> DataFrame:
        return classify_cost_items(self.raw.importi_fesr, self.dim_scuole, FACT_IMPORTI_FESR)

    @cached_property
    def fse_classified(self) -> DataFrame:
        return classify_cost_items(self.raw.importi_fse, self.dim_scuole, FACT_IMPORTI_FSE)

    @cached_property
    def fact_personale(self) -> DataFrame:
        return fact_personale_rows(self.staff_classified)

    @cached_property
    def fact_alunni(self) -> DataFrame:
        return fact_alunni_rows(self.enrolment_classified)

    @cached_property
    def fact_progetti_eu(self) -> DataFrame:
        return fact_progetti_eu_rows(self.projects_classified)

    # For reports that join the school dimension or need only totals per school: an unknown
    # school drops out of that join, so raw rows need not be checked one by one.
    @cached_property
    def pupils(self) -> DataFrame:
        """Pupil fact rows, those of unknown schools included."""
        return fact_alunni_rows(classify_enrolment(self.raw.iscrizioni, None, None))

    @cached_property
    def projects(self) -> DataFrame:
        """Project fact rows, those of unknown schools included."""
        return fact_progetti_eu_rows(classify_projects(self.raw.progetti_eu, None))

    @cached_property
    def pupil_totals(self) -> DataFrame:
        """Pupils of known schools per school, year, level and grade."""
        keys = ["codice_scuola", "anno_scolastico", "ordine_scuola", "anno_corso"]
        totals = self.pupils.groupBy(*keys).agg(F.sum("numero_alunni").alias("numero_alunni"))
        return totals.join(self.dim_scuole.select("codice_scuola"), "codice_scuola", "left_semi")

    @cached_property
    def fact_importi_fesr(self) -> DataFrame:
        return fact_importi_rows(self.fesr_classified, FACT_IMPORTI_FESR)

    @cached_property
    def fact_importi_fse(self) -> DataFrame:
        return fact_importi_rows(self.fse_classified, FACT_IMPORTI_FSE)


# ---------------------------------------------------------------- reference SQL
# DuckDB common table expressions that restate the dimensions, the classification and
# the facts over the raw tables. Rounding is done on integers (hundredths), because
# DuckDB divides decimals in floating point.


def hundredths_sql(num: str, den: str) -> str:
    """``num / den`` in hundredths, rounded half away from zero, for integers, ``den > 0``."""
    n = f"CAST({num} AS HUGEINT)"
    return f"((CASE WHEN {n} < 0 THEN -1 ELSE 1 END) * ((200 * abs({n}) + ({den})) // (2 * ({den}))))"


def cents_sql(amount: str) -> str:
    return f"CAST({amount} * 100 AS HUGEINT)"


def _too_long_sql(spec: TableSpec) -> str:
    parts = [f"length({c.source}) > {c.max_len}" for c in spec.columns if c.max_len and c.source]
    return " OR ".join(parts) if parts else "FALSE"


def _missing_sql(columns) -> str:
    return " OR ".join(f"{c} IS NULL" for c in columns)


def _renamed_sql(spec: TableSpec) -> str:
    return ", ".join(f"CAST({c.source} AS {c.dtype.upper()}) AS {c.name}" for c in spec.columns if c.source)


def _percent_sql(part: str, whole: str) -> str:
    return (
        f"CASE WHEN {whole} > 0 THEN {hundredths_sql(f'100 * {cents_sql(part)}', cents_sql(whole))} "
        f"ELSE 0 END"
    )


def _star_sql() -> str:
    from aula.plans.registry import REPAIRED_REGISTRY_SQL, macro_area_sql

    dim_scuole_cols = ", ".join(
        f"{c.source} AS {c.name}" for c in DIM_SCUOLE.columns if c.name != "scuola_attiva_2025"
    )
    staff_required = [c.source for c in FACT_PERSONALE.columns]
    enrol_required = [c.source for c in FACT_ALUNNI.columns if c.required]
    region = "COALESCE(f.regione, 'Non specificata')"
    m, f = "docentititolarimaschi", "docentititolarifemmine"
    return f"""
repaired AS ({REPAIRED_REGISTRY_SQL}),
reg_class AS (
  SELECT r.*, CASE WHEN codicescuola IS NULL THEN 'missing value'
                   WHEN riga IS DISTINCT FROM min(riga) OVER (PARTITION BY codicescuola) THEN 'duplicate code'
                   WHEN {_too_long_sql(DIM_SCUOLE)} THEN 'too long' END AS reason
  FROM repaired r),
dim_scuole AS (
  SELECT {dim_scuole_cols}, CASE WHEN scuola_attiva_2025 = 'NO' THEN 'NO' ELSE 'SI' END AS scuola_attiva_2025
  FROM reg_class WHERE reason IS NULL),
dim_tempo AS (
  SELECT DISTINCT CAST(annoscolastico AS INTEGER) AS anno_scolastico,
         CAST(substr(CAST(annoscolastico AS VARCHAR), 1, 4) AS INTEGER) AS anno_inizio,
         CAST(substr(CAST(annoscolastico AS VARCHAR), 1, 4) AS INTEGER) + 1 AS anno_fine
  FROM (SELECT annoscolastico FROM personale UNION ALL SELECT annoscolastico FROM iscrizioni)
  WHERE annoscolastico IS NOT NULL),
first_region AS (
  SELECT a.provincia, a.regione FROM anagrafe_scuole a
  JOIN (SELECT provincia, min(riga) AS r FROM anagrafe_scuole WHERE provincia IS NOT NULL GROUP BY provincia) m
    ON a.provincia = m.provincia AND a.riga = m.r),
dim_province AS (
  SELECT p.provincia, {region} AS regione, {macro_area_sql(region)} AS area_geografica,
         CAST(NULL AS VARCHAR) AS codice_istat_provincia
  FROM (SELECT DISTINCT provincia FROM personale WHERE provincia IS NOT NULL) p
  LEFT JOIN first_region f ON f.provincia = p.provincia),
staff_class AS (
  SELECT s.*, CASE WHEN {_missing_sql(staff_required)} THEN 'missing value'
                   WHEN {_too_long_sql(FACT_PERSONALE)} THEN 'too long'
                   WHEN annoscolastico NOT IN (SELECT anno_scolastico FROM dim_tempo) THEN 'unknown year'
                   WHEN provincia NOT IN (SELECT provincia FROM dim_province) THEN 'unknown province' END AS reason
  FROM personale s),
fact_personale AS (
  SELECT {_renamed_sql(FACT_PERSONALE)}, CAST({m} + {f} AS INTEGER) AS totale_docenti,
         CASE WHEN {m} + {f} > 0 THEN {hundredths_sql(f'100 * {f}', f'{m} + {f}')} ELSE 0 END AS perc_h,
         CASE WHEN {m} + {f} > 0 THEN {hundredths_sql(f'100 * {f}', f'{m} + {f}')} ELSE 0 END / 100.0 AS perc_femmine
  FROM staff_class WHERE reason IS NULL),
enrol_class AS (
  SELECT e.*, CASE WHEN {_missing_sql(enrol_required)} THEN 'missing value'
                   WHEN annoscolastico NOT IN (SELECT anno_scolastico FROM dim_tempo) THEN 'unknown year'
                   WHEN codicescuola NOT IN (SELECT codice_scuola FROM dim_scuole) THEN 'unknown school' END AS reason
  FROM iscrizioni e),
fact_alunni AS (SELECT {_renamed_sql(FACT_ALUNNI)} FROM enrol_class WHERE reason IS NULL),
proj_class AS (
  SELECT p.*, CASE WHEN annoavviso IS NULL THEN 'missing value'
                   WHEN {_too_long_sql(FACT_PROGETTI_EU)} THEN 'too long'
                   WHEN codiceistitutoattualizzato IS NOT NULL AND codiceistitutoattualizzato NOT IN
                        (SELECT codice_scuola FROM dim_scuole) THEN 'unknown school' END AS reason
  FROM progetti_eu p),
fact_progetti_eu AS (
  SELECT {_renamed_sql(FACT_PROGETTI_EU)},
         {_percent_sql('importoerogato', 'importoautorizzato')} AS pe_h,
         {_percent_sql('importocertificato', 'importoautorizzato')} AS pc_h
  FROM proj_class WHERE reason IS NULL),
fesr_class AS (
  SELECT i.*, CASE WHEN {_too_long_sql(FACT_IMPORTI_FESR)} THEN 'too long'
                   WHEN codiceistituto IS NOT NULL AND codiceistituto NOT IN (SELECT codice_scuola FROM dim_scuole)
                   THEN 'unknown school' END AS reason
  FROM importi_fesr i),
fse_class AS (
  SELECT i.*, CASE WHEN {_too_long_sql(FACT_IMPORTI_FSE)} THEN 'too long'
                   WHEN codiceistituto IS NOT NULL AND codiceistituto NOT IN (SELECT codice_scuola FROM dim_scuole)
                   THEN 'unknown school' END AS reason
  FROM importi_fse i),
fact_importi_fesr AS (SELECT {_renamed_sql(FACT_IMPORTI_FESR)} FROM fesr_class WHERE reason IS NULL),
fact_importi_fse AS (SELECT {_renamed_sql(FACT_IMPORTI_FSE)} FROM fse_class WHERE reason IS NULL)
"""


STAR_SQL = _star_sql()

DIM_TEMPO_ROWS_SQL = f"WITH {STAR_SQL} SELECT * FROM dim_tempo"
DIM_PROVINCE_ROWS_SQL = f"WITH {STAR_SQL} SELECT * FROM dim_province"
DIM_SCUOLE_ROWS_SQL = f"WITH {STAR_SQL} SELECT * FROM dim_scuole"
FACT_PERSONALE_ROWS_SQL = f"WITH {STAR_SQL} SELECT * EXCLUDE (perc_h) FROM fact_personale"
FACT_ALUNNI_ROWS_SQL = f"WITH {STAR_SQL} SELECT * FROM fact_alunni"
FACT_PROGETTI_EU_ROWS_SQL = (
    f"WITH {STAR_SQL} SELECT * EXCLUDE (pe_h, pc_h), pe_h / 100.0 AS perc_erogato, pc_h / 100.0 AS perc_certificato "
    f"FROM fact_progetti_eu"
)
FACT_IMPORTI_FESR_ROWS_SQL = f"WITH {STAR_SQL} SELECT * FROM fact_importi_fesr"
FACT_IMPORTI_FSE_ROWS_SQL = f"WITH {STAR_SQL} SELECT * FROM fact_importi_fse"
