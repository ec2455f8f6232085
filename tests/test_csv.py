"""CSV sources and sinks: typed reads bound by header name, exact round trips."""

from aula.plans.exports import export_clean_staff, export_staff_reports, repair_and_export_registry
from tests.builders import  GOLDEN_STAFF, registry, staff


def _write_text(path, text):
    import os

    os.makedirs(path, exist_ok=True)
    with open(f"{path}/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write(text)


def test_staff_reports_are_written_key_first(spark, scratch_dir):
    export_staff_reports(staff(spark, GOLDEN_STAFF), f"{scratch_dir}/reports")
    level = spark.read.option("header", True).csv(f"{scratch_dir}/reports/ordinescuola")
    assert level.columns == ["ordinescuola", "maschi", "femmine", "totale", "perc_femm"]
    assert sorted(r.ordinescuola for r in level.collect()) == ["PRIMARIA", "SECONDARIA"]
