"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from aula import jobs
from aula.plans import comparisons, constraints, enrolment, funds, network, profile, quarantine, registry, staff, star, territory, views
from tests.oracle import assert_same

CASES = {
    "national_gender_totals": (jobs.national_gender_totals, staff.NATIONAL_GENDER_TOTALS_SQL),
    "gender_by_level": (jobs.gender_by_level, staff.GENDER_BY_LEVEL_SQL),
    "gender_by_post_type": (jobs.gender_by_post_type, staff.GENDER_BY_POST_TYPE_SQL),
    "gender_ratio_by_age": (jobs.gender_ratio_by_age, staff.GENDER_RATIO_BY_AGE_SQL),
    "gender_by_province": (jobs.gender_by_province, staff.GENDER_BY_PROVINCE_SQL),
    "smallest_provinces": (jobs.smallest_provinces, staff.SMALLEST_PROVINCES_SQL),
    "largest_provinces": (jobs.largest_provinces, staff.LARGEST_PROVINCES_SQL),
    "age_distribution": (jobs.age_distribution, staff.AGE_DISTRIBUTION_SQL),
    "most_female_provinces": (jobs.most_female_provinces, staff.MOST_FEMALE_PROVINCES_SQL),
    "least_female_provinces": (jobs.least_female_provinces, staff.LEAST_FEMALE_PROVINCES_SQL),
    "age_pyramid": (jobs.age_pyramid, staff.AGE_PYRAMID_SQL),
    "age_band_shares": (jobs.age_band_shares, staff.AGE_BAND_SHARES_SQL),
    "over54_share_by_province": (jobs.over54_share_by_province, staff.OVER54_SHARE_BY_PROVINCE_SQL),
    "support_post_share_by_province": (jobs.support_post_share_by_province, staff.SUPPORT_POST_SHARE_BY_PROVINCE_SQL),
    "female_share_by_macro_area": (jobs.female_share_by_macro_area, views.FEMALE_SHARE_BY_MACRO_AREA_SQL),
    "pupils_by_level": (jobs.pupils_by_level, enrolment.PUPILS_BY_LEVEL_SQL),
    "top_schools_by_pupils": (jobs.top_schools_by_pupils, enrolment.TOP_SCHOOLS_BY_PUPILS_SQL),
    "pupils_by_age_band": (jobs.pupils_by_age_band, enrolment.PUPILS_BY_AGE_BAND_SQL),
    "grade_age_check": (jobs.grade_age_check, enrolment.GRADE_AGE_CHECK_SQL),
    "enrolment_value_counts": (jobs.enrolment_value_counts, enrolment.VALUE_COUNTS_SQL),
    "school_key_coverage": (jobs.school_key_coverage, registry.SCHOOL_KEY_COVERAGE_SQL),
    "orphan_impact": (jobs.orphan_impact, registry.ORPHAN_IMPACT_SQL),
    "placeholder_schools": (jobs.placeholder_schools, registry.PLACEHOLDER_SCHOOLS_SQL),
    "verify_integrity": (jobs.verify_integrity, registry.VERIFY_INTEGRITY_SQL),
    "duplicate_school_codes": (jobs.duplicate_school_codes, registry.DUPLICATE_SCHOOL_CODES_SQL),
    "region_label_conflicts": (jobs.region_label_conflicts, registry.REGION_LABEL_CONFLICTS_SQL),
    "region_macro_areas": (jobs.region_macro_areas, registry.REGION_MACRO_AREAS_SQL),
    "quarantine_registry": (jobs.quarantine_registry, quarantine.QUARANTINE_REGISTRY_SQL),
    "quarantine_enrolment": (jobs.quarantine_enrolment, quarantine.QUARANTINE_ENROLMENT_SQL),
    "quarantine_staff": (jobs.quarantine_staff, quarantine.QUARANTINE_STAFF_SQL),
    "quarantine_projects": (jobs.quarantine_projects, quarantine.QUARANTINE_PROJECTS_SQL),
    "view_docenti_per_provincia": (jobs.view_docenti_per_provincia, views.VIEW_DOCENTI_PER_PROVINCIA_SQL),
    "view_alunni_per_scuola": (jobs.view_alunni_per_scuola, views.VIEW_ALUNNI_PER_SCUOLA_SQL),
    "view_fondi_eu_per_area": (jobs.view_fondi_eu_per_area, views.VIEW_FONDI_EU_PER_AREA_SQL),
    "view_ratio_studenti_docenti": (jobs.view_ratio_studenti_docenti, views.VIEW_RATIO_STUDENTI_DOCENTI_SQL),
    "top_areas_by_teachers": (jobs.top_areas_by_teachers, views.TOP_AREAS_BY_TEACHERS_SQL),
    "top_levels_by_pupils": (jobs.top_levels_by_pupils, views.TOP_LEVELS_BY_PUPILS_SQL),
    "top_provinces_by_teachers": (jobs.top_provinces_by_teachers, views.TOP_PROVINCES_BY_TEACHERS_SQL),
    "pupils_by_macro_area": (jobs.pupils_by_macro_area, views.PUPILS_BY_MACRO_AREA_SQL),
    "eu_funds_by_macro_area": (jobs.eu_funds_by_macro_area, views.EU_FUNDS_BY_MACRO_AREA_SQL),
    "ratio_by_macro_area": (jobs.ratio_by_macro_area, views.RATIO_BY_MACRO_AREA_SQL),
    "inactive_school_pupils_by_level": (jobs.inactive_school_pupils_by_level, views.INACTIVE_SCHOOL_PUPILS_BY_LEVEL_SQL),
    "pupils_by_level_and_grade": (jobs.pupils_by_level_and_grade, views.PUPILS_BY_LEVEL_AND_GRADE_SQL),
    "eu_top_schools_by_funds": (jobs.eu_top_schools_by_funds, funds.EU_TOP_SCHOOLS_BY_FUNDS_SQL),
    "eu_cost_items_by_voice": (jobs.eu_cost_items_by_voice, funds.EU_COST_ITEMS_BY_VOICE_SQL),
    "eu_project_status_summary": (jobs.eu_project_status_summary, funds.EU_PROJECT_STATUS_SUMMARY_SQL),
    "over54_share_by_level": (jobs.over54_share_by_level, staff.OVER54_SHARE_BY_LEVEL_SQL),
    "eu_paid_share_by_call_year": (jobs.eu_paid_share_by_call_year, funds.EU_PAID_SHARE_BY_CALL_YEAR_SQL),
    "orphan_pupils_by_level": (jobs.orphan_pupils_by_level, registry.ORPHAN_PUPILS_BY_LEVEL_SQL),
    "profile_columns": (jobs.profile_columns, profile.PROFILE_COLUMNS_SQL),
    "describe_numeric": (jobs.describe_numeric, profile.DESCRIBE_NUMERIC_SQL),
    "distinct_counts": (jobs.distinct_counts, profile.DISTINCT_COUNTS_SQL),
    "eu_funds_per_pupil_by_province": (jobs.eu_funds_per_pupil_by_province, funds.EU_FUNDS_PER_PUPIL_BY_PROVINCE_SQL),
    "repeated_rows_impact": (jobs.repeated_rows_impact, comparisons.REPEATED_ROWS_IMPACT_SQL),
    "eu_call_reconciliation": (jobs.eu_call_reconciliation, comparisons.EU_CALL_RECONCILIATION_SQL),
    "teachers_yearly_change": (jobs.teachers_yearly_change, comparisons.TEACHERS_YEARLY_CHANGE_SQL),
    "school_types_by_macro_area": (jobs.school_types_by_macro_area, network.SCHOOL_TYPES_BY_MACRO_AREA_SQL),
    "pupils_by_reference_institute": (jobs.pupils_by_reference_institute, network.PUPILS_BY_REFERENCE_INSTITUTE_SQL),
    "territory_dashboard": (jobs.territory_dashboard, territory.TERRITORY_DASHBOARD_SQL),
    "orphan_code_candidates": (jobs.orphan_code_candidates, registry.ORPHAN_CODE_CANDIDATES_SQL),
    "warehouse_constraint_audit": (jobs.warehouse_constraint_audit, constraints.WAREHOUSE_CONSTRAINT_AUDIT_SQL),
    "eu_amount_outliers": (jobs.eu_amount_outliers, funds.EU_AMOUNT_OUTLIERS_SQL),
    "registry_first_rows": (jobs.registry_first_rows, "SELECT * FROM anagrafe_scuole ORDER BY riga LIMIT 5"),
}

# Dimension and fact builders: compared without their surrogate ids, whose values are free.
ROW_CASES = {
    "build_dim_tempo": (jobs.build_dim_tempo, star.DIM_TEMPO_ROWS_SQL),
    "build_dim_province": (jobs.build_dim_province, star.DIM_PROVINCE_ROWS_SQL),
    "build_dim_scuole": (jobs.build_dim_scuole, star.DIM_SCUOLE_ROWS_SQL),
    "load_fact_personale": (jobs.load_fact_personale, star.FACT_PERSONALE_ROWS_SQL),
    "load_fact_alunni": (jobs.load_fact_alunni, star.FACT_ALUNNI_ROWS_SQL),
    "load_fact_progetti_eu": (jobs.load_fact_progetti_eu, star.FACT_PROGETTI_EU_ROWS_SQL),
    "load_fact_importi_fesr": (jobs.load_fact_importi_fesr, star.FACT_IMPORTI_FESR_ROWS_SQL),
    "load_fact_importi_fse": (jobs.load_fact_importi_fse, star.FACT_IMPORTI_FSE_ROWS_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", FOLDERS)
def test_matches_reference_sql(spark, data_dir, name, folder):
    job, sql = CASES[name]
    source = f"{data_dir}/{folder}"
    assert_same(job(spark, source), source, sql)


@pytest.mark.parametrize("name", sorted(ROW_CASES))
@pytest.mark.parametrize("folder", FOLDERS)
def test_builder_rows_match_reference_sql(spark, data_dir, name, folder):
    job, sql = ROW_CASES[name]
    source = f"{data_dir}/{folder}"
    df = job(spark, source)
    ids = df.columns[0]
    assert df.select(ids).distinct().count() == df.count(), "surrogate ids must be unique"
    assert_same(df.drop(ids), source, sql)
