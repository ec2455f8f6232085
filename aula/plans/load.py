"""Loading the raw extracts into the warehouse, idempotently.

Order: create missing tables; repair the registry; insert new rows into the three
dimensions (existing rows and their ids are never touched); then load each fact
against the dimensions *as stored*, replacing the delivered years of the fact and of its
quarantine; other years stay. Running the load again, after a finished or an interrupted
load, converges on the state one uninterrupted load gives: dimensions gain only missing
keys, every delivered year is replaced rather than appended, and unchanged rows keep
their ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aula.operators.ids import assign_dense_ids
from aula.operators.quality import insert_if_absent
from aula.plans import views
from aula.plans.registry import add_placeholders, irregular_codes
from aula.plans.star import (
    classify_cost_items,
    classify_enrolment,
    classify_projects,
    classify_registry,
    classify_staff,
    dim_province_rows,
    dim_scuole_rows,
    dim_tempo_rows,
    fact_alunni_rows,
    fact_importi_rows,
    fact_personale_rows,
    fact_progetti_eu_rows,
)
from aula.schemas import (
    DIM_PROVINCE,
    DIM_SCUOLE,
    DIM_TEMPO,
    FACT_ALUNNI,
    FACT_IMPORTI_FESR,
    FACT_IMPORTI_FSE,
    FACT_PERSONALE,
    FACT_PROGETTI_EU,
    WAREHOUSE_TABLES,
    TableSpec,
)
from aula.session import stored
from aula.sources.extracts import Extracts
from aula.sources.warehouse import QUARANTINE_TABLE, STREAMED_IDS, Warehouse, run_concurrently

TABLE_ORDER = [spec.name for spec in WAREHOUSE_TABLES]
AUDIT_TARGETS = ("dim_scuole", "fact_personale", "fact_alunni", "fact_progetti_eu", "fact_importi_fesr", "fact_importi_fse")


def _add_missing(wh: Warehouse, spec: TableSpec, rows: DataFrame, fixed: bool = False) -> tuple[DataFrame, int]:
    """Append the rows whose key the stored dimension lacks, with ids continuing after the
    stored ones; returns the rows added and their number.

    They are written first and numbered as read back, so they stay fixed while they are
    counted and while the table they were compared with grows. A table that holds rows is
    compared by key alone: few keys are new then, and whole rows are not shuffled to find them.
    An empty table takes all rows; if these are ``fixed``, a selection from rows written before,
    they are not written again.
    """
    table, start = wh.table(spec.name), wh.next_id(spec)
    if start > 1:
        new_keys = stored(insert_if_absent(table, rows.select(*spec.keys), spec.keys), f"new-keys-{spec.name}")
        rows = rows.join(new_keys, list(spec.keys), "left_semi")
    new_rows = rows if fixed and start == 1 else stored(rows, f"new-{spec.name}")
    return new_rows, wh.append(assign_dense_ids(new_rows, spec.id_column, start), spec).rows


def insert_dimension(wh: Warehouse, spec: TableSpec, rows: DataFrame, fixed: bool = False) -> int:
    """Append the rows whose key the stored dimension lacks; returns their number. ``fixed``:
    they are a selection from rows written before."""
    return _add_missing(wh, spec, rows, fixed)[1]


def _load_fact(
    wh: Warehouse, spec: TableSpec, source: DataFrame, classified: DataFrame, rows: DataFrame
) -> tuple[int, int]:
    # The source is classified once for each of the two writes: both read it against small
    # stored dimensions, which costs less than keeping a second copy of a whole fact.
    year = next(c.source for c in spec.columns if c.name == spec.partition_by[0])
    delivered = source.select(F.col(year).cast("bigint"))
    written = wh.replace_fact_years(rows, spec, delivered).rows
    rejected = wh.replace_quarantine(classified.filter(F.col("reason").isNotNull()), spec.name, year, delivered).rows
    return written, rejected


def _fact_steps(wh: Warehouse, raw: Extracts) -> dict[str, Callable[[], tuple[int, int]]]:
    """Loaders of the five facts against the dimensions as stored."""
    years, provinces, schools = wh.table("dim_tempo"), wh.table("dim_province"), wh.table("dim_scuole")

    def staff() -> tuple[int, int]:
        classified = classify_staff(raw.personale, years, provinces)
        return _load_fact(wh, FACT_PERSONALE, raw.personale, classified, fact_personale_rows(classified))

    def enrolment() -> tuple[int, int]:
        classified = classify_enrolment(raw.iscrizioni, years, schools)
        return _load_fact(wh, FACT_ALUNNI, raw.iscrizioni, classified, fact_alunni_rows(classified))

    def projects() -> tuple[int, int]:
        classified = classify_projects(raw.progetti_eu, schools)
        return _load_fact(wh, FACT_PROGETTI_EU, raw.progetti_eu, classified, fact_progetti_eu_rows(classified))

    def cost_items(items: DataFrame, spec: TableSpec) -> tuple[int, int]:
        classified = classify_cost_items(items, schools, spec)
        return _load_fact(wh, spec, items, classified, fact_importi_rows(classified, spec))

    return {
        "fact_personale": staff,
        "fact_alunni": enrolment,
        "fact_progetti_eu": projects,
        "fact_importi_fesr": lambda: cost_items(raw.importi_fesr, FACT_IMPORTI_FESR),
        "fact_importi_fse": lambda: cost_items(raw.importi_fse, FACT_IMPORTI_FSE),
    }


def load_warehouse(wh: Warehouse, raw: Extracts, tables: list[str] | None = None) -> DataFrame:
    """Load one delivery into ``wh``; returns per table the rows it holds afterwards
    (``row_count``), the rows this run wrote (``inserted``) and the source rows it
    quarantined (``rejected``).

    ``tables`` restricts the load to some tables (default: all eight), which is also how
    an interrupted load is rehearsed. The three dimensions load as concurrent jobs and
    are complete before any fact is written; the five facts then load concurrently.
    """
    spark = wh.spark
    chosen = TABLE_ORDER if tables is None else [t for t in TABLE_ORDER if t in tables]
    wh.create_tables(chosen)
    inserted = {n: 0 for n in TABLE_ORDER}
    rejected = {n: 0 for n in TABLE_ORDER}

    def load_schools() -> tuple[int, int]:
        # A registry without an area column gets each real school's area from its region
        # before placeholders (with their own label) are appended.
        codes = stored(irregular_codes(raw.iscrizioni, raw.anagrafe_scuole), "irregular-codes")
        repaired = add_placeholders(raw.anagrafe_scuole, codes.filter("_listed = 0"), derive_area=True)
        registry = stored(classify_registry(repaired, codes.filter("_listed > 1")), "registry")
        added = insert_dimension(wh, DIM_SCUOLE, dim_scuole_rows(registry), fixed=True)
        return added, wh.replace_quarantine(registry.filter(F.col("reason").isNotNull()), DIM_SCUOLE.name).rows

    dimension_steps = {
        "dim_tempo": lambda: (insert_dimension(wh, DIM_TEMPO, dim_tempo_rows(raw.personale, raw.iscrizioni)), 0),
        "dim_province": lambda: (
            insert_dimension(wh, DIM_PROVINCE, dim_province_rows(raw.personale, raw.anagrafe_scuole)), 0
        ),
        "dim_scuole": load_schools,
    }
    for group in (dimension_steps, None):
        steps = group if group is not None else _fact_steps(wh, raw)
        names = [n for n in steps if n in chosen]
        for name, (written, bad) in zip(names, run_concurrently([steps[n] for n in names])):
            inserted[name], rejected[name] = written, bad

    counts = table_counts(wh)
    written = spark.createDataFrame(
        [(n, inserted[n], rejected[n]) for n in TABLE_ORDER], "table_name string, inserted bigint, rejected bigint"
    )
    return counts.join(written, "table_name", "inner").select("table_name", "row_count", "inserted", "rejected")


def table_counts(wh: Warehouse) -> DataFrame:
    """Rows each warehouse table holds, as one query over the eight tables."""
    parts = [
        wh.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in TABLE_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def year_counts(wh: Warehouse) -> DataFrame:
    """Stored and quarantined rows of the staff and pupil facts per source year, with the
    stored teachers or pupils."""
    none = F.lit(0).cast("bigint")
    parts = [
        wh.table(name).groupBy(F.col("anno_scolastico").cast("bigint").alias("anno_scolastico")).agg(
            F.count(F.lit(1)).alias("row_count"), F.sum(measure).cast("bigint").alias("totale")
        ).select(F.lit(name).alias("table_name"), "anno_scolastico", "row_count", none.alias("rejected"), "totale")
        for name, measure in (("fact_personale", "totale_docenti"), ("fact_alunni", "numero_alunni"))
    ]
    rejected = wh.quarantine().filter(F.col("tabella").isin("fact_personale", "fact_alunni")).groupBy("tabella", "anno").agg(
        F.count(F.lit(1)).alias("_n")
    )
    counts = parts[0].unionAll(parts[1]).unionAll(rejected.select("tabella", "anno", none, "_n", none))
    return counts.groupBy("table_name", "anno_scolastico").agg(
        *[F.sum(c).alias(c) for c in ("row_count", "rejected", "totale")]
    )


def load_audit(wh: Warehouse) -> DataFrame:
    """Source rows per target table and outcome after a load into a fresh warehouse:
    ``reason`` NULL counts the rows the table took, other reasons the quarantined rows."""
    accepted = [
        wh.table(n).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(n).alias("table_name"), F.lit(None).cast("string").alias("reason"), "rows"
        )
        for n in AUDIT_TARGETS
    ]
    out = accepted[0]
    for p in accepted[1:]:
        out = out.unionByName(p)
    quarantined = wh.quarantine().groupBy(F.col("tabella").alias("table_name"), "reason").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return out.unionByName(quarantined).filter(F.col("rows") > 0)


REPORT_VIEWS = (
    "view_docenti_per_provincia",
    "view_alunni_per_scuola",
    "view_fondi_eu_per_area",
    "view_ratio_studenti_docenti",
)


def report_views(wh: Warehouse) -> dict[str, DataFrame]:
    """The four report views over the stored warehouse tables."""
    t = wh.table
    return {
        "view_docenti_per_provincia": views.view_docenti_per_provincia(t("fact_personale"), t("dim_province")),
        "view_alunni_per_scuola": views.view_alunni_per_scuola(t("fact_alunni"), t("dim_scuole")),
        "view_fondi_eu_per_area": views.view_fondi_eu_per_area(t("fact_progetti_eu")),
        "view_ratio_studenti_docenti": views.view_ratio_studenti_docenti(
            t("fact_alunni"), t("dim_scuole"), t("fact_personale")
        ),
    }


def register_report_views(wh: Warehouse) -> DataFrame:
    """Create or replace the four views by name; returns each view's row count as
    returned when it is queried by name."""
    spark = wh.spark
    wh.register_tables()
    for name, df in report_views(wh).items():
        df.createOrReplaceTempView(name)
    parts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("view_name"), "row_count")
        for name in REPORT_VIEWS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_school_batch(wh: Warehouse, batch: DataFrame) -> DataFrame:
    """Merge a newer registry batch into the stored school dimension.

    The batch is validated like a full registry (first row per code within the batch,
    column limits); only codes the dimension lacks are appended, existing rows are
    never updated. Rejected rows are quarantined. Returns the rows added; merging the same
    batch again adds none.
    """
    return add_schools(wh, batch.withColumn("scuola_attiva_2025", F.lit("SI")))


def add_schools(wh: Warehouse, flagged: DataFrame) -> DataFrame:
    """Add the registry rows ``flagged`` whose code the school dimension lacks; returns the rows added."""
    registry = stored(classify_registry(flagged), "registry-batch")
    added, _ = _add_missing(wh, DIM_SCUOLE, dim_scuole_rows(registry), fixed=True)
    wh.add_quarantine(registry.filter(F.col("reason").isNotNull()), DIM_SCUOLE.name)
    return added


def pupils_by_origin(wh: Warehouse) -> DataFrame:
    """Pupils per school and year, and how many of them arrived as a stream."""
    streamed = F.col("id_alunni") >= STREAMED_IDS
    totals = wh.table("fact_alunni").groupBy("codice_scuola", "anno_scolastico").agg(
        F.sum("numero_alunni").alias("totale_alunni"),
        F.coalesce(F.sum(F.when(streamed, F.col("numero_alunni"))), F.lit(0)).cast("bigint").alias("da_flusso"),
    )
    schools = wh.table("dim_scuole").select("codice_scuola", "denominazione_scuola", "scuola_attiva_2025")
    return totals.join(schools, "codice_scuola").select(
        "codice_scuola", "anno_scolastico", "denominazione_scuola", "scuola_attiva_2025", "totale_alunni", "da_flusso"
    )


def new_warehouse(spark: SparkSession, root: str) -> Warehouse:
    wh = Warehouse(spark, root)
    wh.create_tables()
    return wh


__all__ = [
    "AUDIT_TARGETS",
    "QUARANTINE_TABLE",
    "REPORT_VIEWS",
    "add_schools",
    "insert_dimension",
    "load_audit",
    "load_warehouse",
    "merge_school_batch",
    "new_warehouse",
    "pupils_by_origin",
    "register_report_views",
    "report_views",
    "table_counts",
]


# ---------------------------------------------------------------- reference SQL
def _load_sql():
    from aula.plans.star import STAR_SQL
    from aula.plans.views import (
        VIEW_ALUNNI_PER_SCUOLA_SQL,
        VIEW_DOCENTI_PER_PROVINCIA_SQL,
        VIEW_FONDI_EU_PER_AREA_SQL,
        VIEW_RATIO_STUDENTI_DOCENTI_SQL,
    )

    rejected = {
        "dim_scuole": "reg_class", "fact_personale": "staff_class", "fact_alunni": "enrol_class",
        "fact_progetti_eu": "proj_class", "fact_importi_fesr": "fesr_class", "fact_importi_fse": "fse_class",
    }

    def rejects(table: str) -> str:
        source = rejected.get(table)
        return f"(SELECT count(*) FROM {source} WHERE reason IS NOT NULL)" if source else "CAST(0 AS BIGINT)"

    full = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, {rejects(t)} AS rejected"
        for t in TABLE_ORDER
    )
    rerun = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
        + ("CAST(0 AS BIGINT)" if t.startswith("dim_") else f"(SELECT count(*) FROM {t})")
        + " AS inserted"
        for t in TABLE_ORDER
    )
    views_sql = {
        "view_docenti_per_provincia": VIEW_DOCENTI_PER_PROVINCIA_SQL,
        "view_alunni_per_scuola": VIEW_ALUNNI_PER_SCUOLA_SQL,
        "view_fondi_eu_per_area": VIEW_FONDI_EU_PER_AREA_SQL,
        "view_ratio_studenti_docenti": VIEW_RATIO_STUDENTI_DOCENTI_SQL,
    }
    counted = " UNION ALL ".join(
        f"SELECT '{name}' AS view_name, (SELECT count(*) FROM ({sql})) AS row_count" for name, sql in views_sql.items()
    )
    return {
        "WAREHOUSE_FULL_LOAD_SQL": f"WITH {STAR_SQL} {full}",
        "WAREHOUSE_RERUN_SQL": f"WITH {STAR_SQL} {rerun}",
        "REGISTER_REPORT_VIEWS_SQL": counted,
    }


_REFERENCE = _load_sql()
WAREHOUSE_FULL_LOAD_SQL = _REFERENCE["WAREHOUSE_FULL_LOAD_SQL"]
WAREHOUSE_RERUN_SQL = _REFERENCE["WAREHOUSE_RERUN_SQL"]
REGISTER_REPORT_VIEWS_SQL = _REFERENCE["REGISTER_REPORT_VIEWS_SQL"]
