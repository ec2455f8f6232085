"""Named jobs: each takes a SparkSession and the folder holding the raw extracts
(``personale``, ``iscrizioni``, ``anagrafe_scuole``, ``progetti_eu``, ``importi_fesr``,
``importi_fse`` as Parquet) and returns the job's result as a lazy DataFrame.

Jobs that write (CSV exports, the warehouse loads) do their writes before returning and
put their output under a fresh folder inside ``spark.checkpoint.dir``, which must name
shared storage on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aula.operators.relational import head
from aula.plans import comparisons as comparison_plans
from aula.plans import constraints as constraint_plans
from aula.plans import enrolment as enrolment_plans
from aula.plans import exports as export_plans
from aula.plans import funds as fund_plans
from aula.plans import load as load_plans
from aula.plans import network as network_plans
from aula.plans import profile as profile_plans
from aula.plans import quarantine as quarantine_plans
from aula.plans import registry as registry_plans
from aula.plans import staff as staff_plans
from aula.plans import territory as territory_plans
from aula.plans import views as view_plans
from aula.plans.star import Star, classify_registry, dim_scuole_rows
from aula.schemas import RAW_TABLES, WAREHOUSE_TABLES
from aula.session import new_run_dir, tune_session
from aula.sources.extracts import Extracts, read_extract
from aula.sources.warehouse import Warehouse


def _staff(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_extract(spark, source_dir, "personale")


# ------------------------------------------------------------------ staff analyses
def national_gender_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return staff_plans.national_gender_totals(_staff(spark, source_dir))


def gender_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    return staff_plans.gender_by_level(_staff(spark, source_dir))


def gender_by_post_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return staff_plans.gender_by_post_type(_staff(spark, source_dir))


def gender_ratio_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return staff_plans.gender_ratio_by_age(_staff(spark, source_dir))


def gender_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    return staff_plans.gender_by_province(_staff(spark, source_dir))


def smallest_provinces(spark: SparkSession, source_dir: str) -> DataFrame:
    return staff_plans.smallest_provinces(_staff(spark, source_dir))


def largest_provinces(spark: SparkSession, source_dir: str) -> DataFrame:
    return staff_plans.largest_provinces(_staff(spark, source_dir))


def age_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return staff_plans.age_distribution(_staff(spark, source_dir))


def most_female_provinces(spark: SparkSession, source_dir: str) -> DataFrame:
    return staff_plans.most_female_provinces(_staff(spark, source_dir))


def least_female_provinces(spark: SparkSession, source_dir: str) -> DataFrame:
    return staff_plans.least_female_provinces(_staff(spark, source_dir))


def age_pyramid(spark: SparkSession, source_dir: str) -> DataFrame:
    return staff_plans.age_pyramid(_staff(spark, source_dir))


def age_band_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return staff_plans.age_band_shares(_staff(spark, source_dir))


def over54_share_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    return staff_plans.over54_share_by_province(_staff(spark, source_dir))


def support_post_share_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    return staff_plans.support_post_share_by_province(_staff(spark, source_dir))




def _star(spark: SparkSession, source_dir: str) -> Star:
    tune_session(spark)
    return Star(Extracts(spark, source_dir))


def _enrolment(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_extract(spark, source_dir, "iscrizioni")


def _registry(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_extract(spark, source_dir, "anagrafe_scuole")


# ------------------------------------------------------------------ staff, with the registry
def female_share_by_macro_area(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return view_plans.female_share_by_macro_area(star.raw.personale, star.dim_province)


# ------------------------------------------------------------------ enrolment analyses
def pupils_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrolment_plans.pupils_by_level(_enrolment(spark, source_dir))


def top_schools_by_pupils(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrolment_plans.top_schools_by_pupils(_enrolment(spark, source_dir))


def pupils_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrolment_plans.pupils_by_age_band(_enrolment(spark, source_dir))


def grade_age_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrolment_plans.grade_age_check(_enrolment(spark, source_dir))


def enrolment_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrolment_plans.value_counts(_enrolment(spark, source_dir))


# ------------------------------------------------------------------ registry reconciliation
def school_key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return registry_plans.school_key_coverage(_enrolment(spark, source_dir), _registry(spark, source_dir))


def orphan_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return registry_plans.orphan_impact(_enrolment(spark, source_dir), _registry(spark, source_dir))


def placeholder_schools(spark: SparkSession, source_dir: str) -> DataFrame:
    return registry_plans.placeholder_schools(_enrolment(spark, source_dir), _registry(spark, source_dir))


def verify_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return registry_plans.verify_integrity(star.raw.iscrizioni, star.repaired_registry)


def duplicate_school_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return registry_plans.duplicate_school_codes(_registry(spark, source_dir))


def region_label_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return registry_plans.region_label_conflicts(_registry(spark, source_dir))


def region_macro_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    return registry_plans.region_macro_areas(_registry(spark, source_dir))


# ------------------------------------------------------------------ dimensions and facts
# Each job loads its table, and the dimensions that the table refers to, into a fresh
# warehouse and returns the table as stored.
def _loaded(spark: SparkSession, source_dir: str, *tables: str) -> Warehouse:
    wh = _fresh_warehouse(spark)
    load_plans.load_warehouse(wh, Extracts(spark, source_dir), tables=list(tables))
    return wh


def build_dim_tempo(spark: SparkSession, source_dir: str) -> DataFrame:
    return _loaded(spark, source_dir, "dim_tempo").table("dim_tempo")


def build_dim_province(spark: SparkSession, source_dir: str) -> DataFrame:
    return _loaded(spark, source_dir, "dim_province").table("dim_province")


def build_dim_scuole(spark: SparkSession, source_dir: str) -> DataFrame:
    return _loaded(spark, source_dir, "dim_scuole").table("dim_scuole")


def load_fact_personale(spark: SparkSession, source_dir: str) -> DataFrame:
    return _loaded(spark, source_dir, "dim_tempo", "dim_province", "fact_personale").table("fact_personale")


def load_fact_alunni(spark: SparkSession, source_dir: str) -> DataFrame:
    return _loaded(spark, source_dir, "dim_tempo", "dim_scuole", "fact_alunni").table("fact_alunni")


def load_fact_progetti_eu(spark: SparkSession, source_dir: str) -> DataFrame:
    return _loaded(spark, source_dir, "dim_scuole", "fact_progetti_eu").table("fact_progetti_eu")


def load_fact_importi_fesr(spark: SparkSession, source_dir: str) -> DataFrame:
    return _loaded(spark, source_dir, "dim_scuole", "fact_importi_fesr").table("fact_importi_fesr")


def load_fact_importi_fse(spark: SparkSession, source_dir: str) -> DataFrame:
    return _loaded(spark, source_dir, "dim_scuole", "fact_importi_fse").table("fact_importi_fse")


# ------------------------------------------------------------------ quarantine
def quarantine_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarantine_plans.quarantine_registry(_loaded(spark, source_dir, "dim_scuole"))


def quarantine_enrolment(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarantine_plans.quarantine_enrolment(_loaded(spark, source_dir, "dim_tempo", "dim_scuole", "fact_alunni"))


def quarantine_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarantine_plans.quarantine_staff(_loaded(spark, source_dir, "dim_tempo", "dim_province", "fact_personale"))


def quarantine_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    funds = ("fact_progetti_eu", "fact_importi_fesr", "fact_importi_fse")
    return quarantine_plans.quarantine_projects(_loaded(spark, source_dir, "dim_scuole", *funds))


# ------------------------------------------------------------------ report views
def view_docenti_per_provincia(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return view_plans.view_docenti_per_provincia(star.fact_personale, star.dim_province)


def view_alunni_per_scuola(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return view_plans.view_alunni_per_scuola(star.pupils, star.dim_scuole)


def view_fondi_eu_per_area(spark: SparkSession, source_dir: str) -> DataFrame:
    return view_plans.view_fondi_eu_per_area(_star(spark, source_dir).fact_progetti_eu)


def view_ratio_studenti_docenti(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return view_plans.view_ratio_studenti_docenti(star.pupils, star.dim_scuole, star.fact_personale)


def top_areas_by_teachers(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return view_plans.top_areas_by_teachers(star.fact_personale, star.dim_province)


def top_levels_by_pupils(spark: SparkSession, source_dir: str) -> DataFrame:
    return view_plans.top_levels_by_pupils(_star(spark, source_dir).pupil_totals)


def top_provinces_by_teachers(spark: SparkSession, source_dir: str) -> DataFrame:
    return view_plans.top_provinces_by_teachers(view_docenti_per_provincia(spark, source_dir))


def pupils_by_macro_area(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return view_plans.pupils_by_macro_area(star.pupils, star.dim_scuole)


def eu_funds_by_macro_area(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return view_plans.eu_funds_by_macro_area(star.projects, star.dim_scuole)


def ratio_by_macro_area(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return view_plans.ratio_by_macro_area(star.pupils, star.dim_scuole, star.fact_personale, star.dim_province)


def inactive_school_pupils_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return view_plans.inactive_school_pupils_by_level(star.pupils, star.dim_scuole)


def pupils_by_level_and_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    return view_plans.pupils_by_level_and_grade(_star(spark, source_dir).pupil_totals)


def approx_school_size_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return view_plans.approx_school_size_quantiles(_star(spark, source_dir).pupil_totals)


def approx_distinct_schools_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return view_plans.approx_distinct_schools_by_province(star.pupils, star.dim_scuole)


# ------------------------------------------------------------------ EU funds
def eu_top_schools_by_funds(spark: SparkSession, source_dir: str) -> DataFrame:
    return fund_plans.eu_top_schools_by_funds(_star(spark, source_dir).fact_progetti_eu)


def eu_cost_items_by_voice(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir)
    return fund_plans.eu_cost_items_by_voice(star.fact_importi_fesr, star.fact_importi_fse)


def eu_project_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return fund_plans.eu_project_status_summary(read_extract(spark, source_dir, "progetti_eu"))


def eu_amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """EU projects whose amount lies far outside what their funding call gave to others."""
    return fund_plans.eu_amount_outliers(read_extract(spark, source_dir, "progetti_eu"))


# ------------------------------------------------------------------ profiling
def _raw_tables(spark: SparkSession, source_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {n: read_extract(spark, source_dir, n) for n in names}


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_plans.profile_columns(_raw_tables(spark, source_dir))


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_plans.describe_numeric(_raw_tables(spark, source_dir, ("personale", "iscrizioni")))


def distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_plans.distinct_counts(_raw_tables(spark, source_dir, ("personale", "iscrizioni")))


# ------------------------------------------------------------------ the warehouse load
def _fresh_warehouse(spark: SparkSession) -> Warehouse:
    tune_session(spark)
    return Warehouse(spark, new_run_dir(spark, "warehouse"))


def warehouse_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every extract into a fresh warehouse; rows held and rejected per table."""
    wh = _fresh_warehouse(spark)
    report = load_plans.load_warehouse(wh, Extracts(spark, source_dir))
    return report.select("table_name", "row_count", "rejected")


def warehouse_rerun_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the dimensions and the first two facts (a load interrupted there), run the
    whole load again, and report per table the rows held afterwards and the rows the
    second run wrote."""
    wh = _fresh_warehouse(spark)
    raw = Extracts(spark, source_dir)
    load_plans.load_warehouse(wh, raw, tables=["dim_tempo", "dim_province", "dim_scuole", "fact_personale", "fact_alunni"])
    report = load_plans.load_warehouse(wh, raw)
    return report.select("table_name", "row_count", "inserted")


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load into a fresh warehouse, then count source rows per target and outcome."""
    wh = _fresh_warehouse(spark)
    load_plans.load_warehouse(wh, Extracts(spark, source_dir))
    return load_plans.load_audit(wh)


def register_report_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load into a fresh warehouse and register the four report views by name."""
    wh = _fresh_warehouse(spark)
    load_plans.load_warehouse(wh, Extracts(spark, source_dir))
    return load_plans.register_report_views(wh)


# ------------------------------------------------------------------ CSV exports
def staff_clean_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaned staff rows as CSV under a fresh folder; returns the rows."""
    out = new_run_dir(spark, "staff-clean")
    return export_plans.export_clean_staff(_staff(spark, source_dir), out)


def staff_report_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the three staff gender reports as CSV; returns them together."""
    out = new_run_dir(spark, "staff-reports")
    return export_plans.export_staff_reports(_staff(spark, source_dir), out)


def registry_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair the registry with placeholder schools, check it and write it as CSV."""
    out = new_run_dir(spark, "registry-repair")
    result = export_plans.repair_and_export_registry(
        _registry(spark, source_dir), _enrolment(spark, source_dir), out
    )
    return result.registry


# ------------------------------------------------------------------ further reports
def over54_share_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of teachers over 54 per school level and post type."""
    return staff_plans.over54_share_by_level(_staff(spark, source_dir))


def eu_funds_per_pupil_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Authorised EU funding per enrolled pupil by registry province."""
    star = _star(spark, source_dir)
    return fund_plans.eu_funds_per_pupil_by_province(star.projects, star.pupils, star.dim_scuole)


def eu_paid_share_by_call_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid and certified shares of authorised EU funding per call year and fund."""
    return fund_plans.eu_paid_share_by_call_year(_star(spark, source_dir).fact_progetti_eu)


def orphan_pupils_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolment codes missing from the registry and their pupils, per school level."""
    return registry_plans.orphan_pupils_by_level(_enrolment(spark, source_dir), _registry(spark, source_dir))


def registry_first_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five registry rows in file order."""
    return head(_registry(spark, source_dir), 5, ["riga"])


def repeated_rows_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """What exact repeated rows add to the totals of each extract."""
    return comparison_plans.repeated_rows_impact(_raw_tables(spark, source_dir, comparison_plans.MEASURES))


def eu_call_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amounts per funding call in the project and in the cost-item extracts."""
    raw = Extracts(spark, source_dir)
    return comparison_plans.eu_call_reconciliation(raw.progetti_eu, raw.importi_fesr, raw.importi_fse)


def teachers_yearly_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change in teachers against the previous year, per province and level."""
    return comparison_plans.teachers_yearly_change(_star(spark, source_dir).fact_personale)


def school_types_by_macro_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schools per type and macro area, placeholder schools apart."""
    return network_plans.school_types_by_macro_area(_star(spark, source_dir).dim_scuole)


def pupils_by_reference_institute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pupils and school sites per reference institute and year."""
    star = _star(spark, source_dir)
    return network_plans.pupils_by_reference_institute(star.pupils, star.dim_scuole)


def territory_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teachers and pupils by province, macro area and country, for the dashboard's drill-down."""
    star = _star(spark, source_dir)
    return territory_plans.territory_dashboard(star.fact_personale, star.pupils, star.dim_province, star.dim_scuole)


def orphan_code_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry codes that enrolled codes missing from the registry may stand for."""
    projects = read_extract(spark, source_dir, "progetti_eu")
    return registry_plans.orphan_code_candidates(_enrolment(spark, source_dir), _registry(spark, source_dir), projects)


def warehouse_constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, and check its keys as they would be if the registry alone, without
    placeholder schools, replaced the school dimension."""
    wh = _fresh_warehouse(spark)
    raw = Extracts(spark, source_dir)
    load_plans.load_warehouse(wh, raw)
    tables = {spec.name: wh.table(spec.name) for spec in WAREHOUSE_TABLES}
    registry = raw.anagrafe_scuole.withColumn("scuola_attiva_2025", F.lit(registry_plans.ACTIVE))
    return constraint_plans.constraint_audit(tables | {"dim_scuole": dim_scuole_rows(classify_registry(registry))})
