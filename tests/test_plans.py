"""Plan shape: no Python in the plans, pruned scans, top-k without a global sort, and
results that do not depend on the number of shuffle partitions."""

import inspect

import pytest

from aula import jobs

# Jobs that write tables or files first and return what they stored.
WRITING_JOBS = ("build_", "load_", "quarantine_", "warehouse_", "register_", "staff_clean", "staff_report", "registry_repair")
LAZY_JOBS = [
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == "aula.jobs" and not name.startswith(("_", *WRITING_JOBS))
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_udf_in_plan(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("name", ["top_schools_by_pupils", "top_levels_by_pupils", "eu_top_schools_by_funds"])
def test_top_k_is_planned_without_a_global_sort(spark, sf_small, name):
    df = getattr(jobs, name)(spark, sf_small)
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.gender_by_level(spark, sf_small))
    assert "ReadSchema: struct<ordinescuola:string,docentititolarimaschi:bigint,docentititolarifemmine:bigint>" in plan


@pytest.mark.parametrize("name", ["view_ratio_studenti_docenti", "quarantine_registry", "build_dim_scuole", "school_key_coverage"])
def test_results_do_not_depend_on_partition_count(spark, sf_small, name):
    def rows(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        df = getattr(jobs, name)(spark, sf_small)
        if name == "build_dim_scuole":
            df = df.drop("id_scuola")
        return sorted(map(str, df.collect()))

    try:
        assert rows(1) == rows(13)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize("name", ["top_levels_by_pupils", "view_alunni_per_scuola"])
def test_enrolment_is_summed_per_school_before_it_is_shuffled(spark, sf_small, name):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(getattr(jobs, name)(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Plans print from the result down to the scan.
    before_scan = plan[: plan.index("alunni:bigint")]
    assert plan.count("alunni:bigint") == 1
    assert "partial_sum" in before_scan[before_scan.rindex("Exchange"):]
