"""The warehouse load: idempotent dimensions, replaced fact years, resumable reruns."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from aula.operators.ids import carry_ids
from aula.plans import load
from aula.plans.load import load_warehouse
from aula.plans.quarantine import LOAD_AUDIT_SQL
from aula.plans.star import classify_enrolment
from aula.schemas import FACT_ALUNNI
from aula.sources.extracts import Extracts
from aula.sources.warehouse import Warehouse, _years
from tests.builders import cost_items, enrolment, projects, registry, staff
from tests.oracle import assert_same

TABLES = load.TABLE_ORDER


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda row: tuple((v is None, str(v)) for v in row))


def _snapshot(wh, ids=False):
    """Rows of every table, with or without their surrogate ids."""
    return {t: _sorted(wh.table(t).select(*wh.table(t).columns[0 if ids else 1:]).collect()) for t in TABLES}


@pytest.fixture(scope="module")
def loaded(spark, sf_small):
    import tempfile

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="aula-wh-"))
    report = load_warehouse(wh, Extracts(spark, sf_small))
    return wh, {r.table_name: r for r in report.collect()}


def test_full_load_matches_reference_counts(spark, sf_small, loaded):
    wh, report = loaded
    df = spark.createDataFrame([(t, report[t].row_count, report[t].rejected) for t in TABLES],
                               "table_name string, row_count bigint, rejected bigint")
    assert_same(df, sf_small, load.WAREHOUSE_FULL_LOAD_SQL)


def test_load_audit_reconciles_with_sources(spark, sf_small, loaded):
    wh, _ = loaded
    audit = load.load_audit(wh)
    assert_same(audit, sf_small, LOAD_AUDIT_SQL)
    per_target = {r.table_name: r.n for r in audit.groupBy("table_name").agg(F.sum("rows").alias("n")).collect()}
    raw = Extracts(spark, sf_small)
    assert per_target["fact_alunni"] == raw.iscrizioni.count()
    assert per_target["fact_importi_fse"] == raw.importi_fse.count()


def test_facts_are_partitioned_by_year(loaded):
    wh, _ = loaded
    import os

    folder = wh.path("fact_alunni").replace("file:", "")
    assert any(name.startswith("anno_scolastico=") for name in os.listdir(folder))


def test_rerun_of_a_finished_load_changes_nothing(spark, sf_small, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    raw = Extracts(spark, sf_small)
    load_warehouse(wh, raw)
    before, rejected = _snapshot(wh, ids=True), _snapshot_quarantine(wh)
    report = {r.table_name: r for r in load_warehouse(wh, raw).collect()}
    assert _snapshot(wh, ids=True) == before
    assert _snapshot_quarantine(wh) == rejected
    assert all(report[t].inserted == 0 for t in ("dim_tempo", "dim_province", "dim_scuole"))
    assert report["fact_alunni"].inserted == report["fact_alunni"].row_count
    fact_ids = wh.table("fact_alunni").select("id_alunni")
    assert fact_ids.distinct().count() == fact_ids.count()


@pytest.mark.parametrize(
    "done",
    [
        ["dim_tempo"],
        ["dim_tempo", "dim_province", "dim_scuole"],
        ["dim_tempo", "dim_province", "dim_scuole", "fact_alunni"],
        ["dim_tempo", "dim_province", "dim_scuole", "fact_personale", "fact_alunni", "fact_importi_fesr"],
    ],
)
def test_rerun_after_a_stop_reaches_the_same_state(spark, sf_small, scratch_dir, done):
    raw = Extracts(spark, sf_small)
    reference = Warehouse(spark, f"{scratch_dir}/reference")
    load_warehouse(reference, raw)
    wh = Warehouse(spark, f"{scratch_dir}/stopped")
    load_warehouse(wh, raw, tables=done)
    load_warehouse(wh, raw)
    assert _snapshot(wh) == _snapshot(reference)
    assert _snapshot_quarantine(wh) == _snapshot_quarantine(reference)


def _snapshot_quarantine(wh):
    return _sorted(wh.quarantine().collect())


def test_report_views_are_registered_by_name(spark, sf_small, loaded):
    wh, _ = loaded
    counts = load.register_report_views(wh)
    assert_same(counts, sf_small, load.REGISTER_REPORT_VIEWS_SQL)
    again = {r.view_name: r.row_count for r in load.register_report_views(wh).collect()}
    assert again == {r.view_name: r.row_count for r in counts.collect()}
    assert spark.table("view_fondi_eu_per_area").count() == again["view_fondi_eu_per_area"]


def test_merging_a_registry_batch_adds_only_new_codes(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/merge")
    wh.create_tables()
    first = registry(spark, [{"riga": 1, "codicescuola": "A1", "denominazionescuola": "Old"}])
    added = load.merge_school_batch(wh, first)
    assert [r.codice_scuola for r in added.collect()] == ["A1"]
    batch = registry(spark, [
        {"riga": 5, "codicescuola": "A1", "denominazionescuola": "New name"},
        {"riga": 6, "codicescuola": "B2", "denominazionescuola": "Second"},
        {"riga": 7, "codicescuola": "B2", "denominazionescuola": "Later"},
        {"riga": 8, "codicescuola": "C3", "indicazionesededirettivo": "TOOLONG"},
    ])
    added = load.merge_school_batch(wh, batch)
    assert sorted((r.codice_scuola, r.denominazione_scuola) for r in added.collect()) == [("B2", "Second")]
    assert [(r.tabella, r.reason) for r in wh.quarantine().orderBy("reason").collect()] == [
        ("dim_scuole", "duplicate code"), ("dim_scuole", "too long")
    ]
    assert load.merge_school_batch(wh, batch).count() == 0
    assert wh.quarantine().count() == 2
    names = {r.codice_scuola: r.denominazione_scuola for r in wh.table("dim_scuole").collect()}
    assert names == {"A1": "Old", "B2": "Second"}
    ids = [r.id_scuola for r in wh.table("dim_scuole").collect()]
    assert sorted(ids) == [1, 2]


class Delivery:
    """A delivery whose only rows that matter are pupils."""

    def __init__(self, spark, pupils):
        years = {year for year, *_ in pupils if year is not None}
        self.personale = staff(spark, [(y, "P", "L", "NORMALE", "OLTRE 54", 1, 1) for y in years])
        self.iscrizioni = enrolment(spark, pupils)
        self.anagrafe_scuole = registry(spark, [{"riga": 1, "codicescuola": "A1", "provincia": "P"}])
        self.progetti_eu = projects(spark, [])
        self.importi_fesr = cost_items(spark, [])
        self.importi_fse = cost_items(spark, [])


PUPIL_TABLES = ["dim_tempo", "dim_scuole", "fact_alunni"]


def _pupils(wh):
    return sorted((r.anno_scolastico, r.numero_alunni) for r in wh.table("fact_alunni").collect())


def _rejected_years(wh):
    return sorted(str(r.anno) for r in wh.quarantine().filter("tabella = 'fact_alunni'").collect())


def test_a_delivery_replaces_only_its_own_years(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/years")
    row = ("A1", "L", 1, "6 ANNI")
    load_warehouse(wh, Delivery(spark, [
        (202223, *row, 10), (202223, *row, None), (202324, *row, 20), (202324, *row, None), (None, *row, 7),
    ]), PUPIL_TABLES)
    load_warehouse(wh, Delivery(spark, [(202324, *row, 25), (202324, *row, 5)]), PUPIL_TABLES)
    assert _pupils(wh) == [(202223, 10), (202324, 5), (202324, 25)]
    assert _rejected_years(wh) == ["202223", "None"]
    assert wh.table("dim_scuole").count() == 1


def test_a_year_delivered_again_with_only_rejected_rows_is_emptied(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/emptied")
    row = ("A1", "L", 1, "6 ANNI")
    load_warehouse(wh, Delivery(spark, [(202223, *row, 10), (202324, *row, 20)]), PUPIL_TABLES)
    for _ in range(2):
        load_warehouse(wh, Delivery(spark, [(202324, *row, 3_000_000_000)]), PUPIL_TABLES)
        assert _pupils(wh) == [(202223, 10)]
        assert _rejected_years(wh) == ["202324"]


def test_a_stop_before_the_quarantine_is_written_is_made_good(spark, scratch_dir, monkeypatch):
    wh = Warehouse(spark, f"{scratch_dir}/stopped")
    row = ("A1", "L", 1, "6 ANNI")
    load_warehouse(wh, Delivery(spark, [(202324, *row, 20), (202324, *row, None)]), PUPIL_TABLES)
    again = Delivery(spark, [(202324, *row, 20), (202324, *row, 21)])

    def stop(self, rejected, table, *years):
        if table == "fact_alunni":
            raise InterruptedError("stopped")
        return replace(self, rejected, table, *years)

    replace = Warehouse.replace_quarantine
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "replace_quarantine", stop)
        with pytest.raises(InterruptedError):
            load_warehouse(wh, again, PUPIL_TABLES)
    load_warehouse(wh, again, PUPIL_TABLES)
    assert _pupils(wh) == [(202324, 20), (202324, 21)]
    assert _rejected_years(wh) == []


@pytest.mark.parametrize(("stored", "arriving"), [(3, 3), (300, 7), (2, 5), (1, 0), (0, 4)])
def test_repeated_rows_keep_their_ids_one_to_one(spark, stored, arriving):
    old = spark.range(10, 10 + stored).selectExpr("id", "'x' AS a", "CAST(NULL AS INT) AS b")
    old = old.unionAll(spark.sql("SELECT 5L, 'y', 1"))
    new = spark.range(arriving).selectExpr("'x' AS a", "CAST(NULL AS INT) AS b").unionAll(spark.sql("SELECT 'y', 1"))
    rows = carry_ids(old, new, "id", 1000).collect()
    ids = [r.id for r in rows if r.a == "x"]
    assert [r.id for r in rows if r.a == "y"] == [5]
    assert len(ids) == len(set(ids)) == arriving
    assert sum(i < 1000 for i in ids) == min(stored, arriving)


@pytest.mark.parametrize("arrived", [False, True])
def test_a_stop_while_a_year_is_replaced_loses_neither_rows_nor_ids(spark, scratch_dir, monkeypatch, arrived):
    wh = Warehouse(spark, f"{scratch_dir}/halfway")
    rows = [(y, "A1", "L", grade, "6 ANNI", 10 + grade) for y in (202223, 202324) for grade in (1, 2, 3)]
    load_warehouse(wh, Delivery(spark, rows), PUPIL_TABLES)
    ids = {tuple(r)[1:]: r.id_alunni for r in wh.table("fact_alunni").collect()}
    again = [r for r in rows if r[0] == 202324 and r[3] < 3] + [(202324, "A1", "L", 4, "6 ANNI", 14)]

    def stop(self, df, path, column, years):
        if path.endswith("fact_alunni"):
            if arrived:
                replace(self, df, path, column, years)
            else:  # the old files are gone, the new ones have not come
                spark.createDataFrame([], df.drop(column).schema).write.mode("overwrite").parquet(f"{path}/{column}=202324")
            raise InterruptedError("stopped")
        return replace(self, df, path, column, years)

    replace = Warehouse._replace_years
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_replace_years", stop)
        with pytest.raises(InterruptedError):
            load_warehouse(wh, Delivery(spark, again), PUPIL_TABLES)
    for _ in range(2):
        load_warehouse(wh, Delivery(spark, again), PUPIL_TABLES)
        after = {tuple(r)[1:]: r.id_alunni for r in wh.table("fact_alunni").collect()}
        assert sorted(k[-1] for k in after) == [11, 11, 12, 12, 13, 14]
        assert all(after[k] == i for k, i in ids.items() if k in after)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_years_are_compared_without_gathering_a_years_rows(spark, monkeypatch):
    compared = []
    collect = DataFrame.collect
    monkeypatch.setattr(DataFrame, "collect", lambda df: compared.append(df) or collect(df))
    years = spark.range(1000).selectExpr("IF(id = 0, NULL, 202223 + 101 * (id % 2)) AS y")
    assert set(_years(years, years.filter("y IS NULL OR y = 202324"))) == {None, 202324}
    assert compared and not any("Join" in _plan(df) for df in compared)


def test_unknown_schools_are_found_without_shuffling_the_fact(spark, scratch_dir):
    """Also when the dimension is too large to broadcast."""
    spark.range(20000).selectExpr("concat('S', id) AS codice_scuola").write.parquet(f"{scratch_dir}/schools")
    row = (202324, "L", 1, "6 ANNI", 1)
    pupils = enrolment(spark, [(row[0], code, *row[1:]) for code in ["S5"] * 50 + ["S7", "s5", "X", None]])
    pupils.write.parquet(f"{scratch_dir}/pupils")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        classified = classify_enrolment(spark.read.parquet(f"{scratch_dir}/pupils"), None, spark.read.parquet(f"{scratch_dir}/schools"))
        assert "SortMergeJoin" not in _plan(classified)
        found = {(r.codicescuola, r.reason) for r in classified.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == {("S5", None), ("S7", None), ("s5", "unknown school"), ("X", "unknown school"), (None, "missing value")}


def test_files_of_a_year_follow_the_size_of_its_rows(spark, scratch_dir):
    named = {"id_alunni": F.col("id"), "anno_scolastico": F.lit(202324), "codice_scuola": F.concat(F.lit("S"), F.col("id") % 50)}
    rows = lambda parts: spark.range(0, 1000, 1, parts).select(
        *[named.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in FACT_ALUNNI.struct.fields]
    )
    files = lambda wh: wh.table("fact_alunni").select(F.input_file_name()).distinct().count()
    few = Warehouse(spark, f"{scratch_dir}/few")
    assert few.append(rows(8), FACT_ALUNNI).rows == 1000 and files(few) == 1
    # One large part is not sorted by one task.
    joined = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(joined)
    spark.conf.set(joined, "false")
    try:
        many = Warehouse(spark, f"{scratch_dir}/many")
        assert many.append(rows(1), FACT_ALUNNI).rows == 1000 and files(many) > 1
    finally:
        spark.conf.set(joined, before)
