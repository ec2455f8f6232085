"""Jobs that publish CSV files: the cleaned staff extract, the staff reports and the
repaired registry."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aula.plans.registry import (
    orphan_impact,
    repair_registry,
    school_key_coverage,
    verify_integrity,
)
from aula.plans.staff import REPORT_KEYS, clean_staff, staff_reports
from aula.sources.csv import write_csv
from aula.sources.warehouse import run_concurrently


def export_clean_staff(staff: DataFrame, out_dir: str) -> DataFrame:
    """Write every staff row with its total and female share as CSV; returns the rows."""
    cleaned = clean_staff(staff)
    write_csv(cleaned, out_dir)
    return cleaned


def export_staff_reports(staff: DataFrame, out_dir: str) -> DataFrame:
    """Write the level, age-band and province reports as three CSV folders
    (``<out_dir>/<key>``, key column first); returns the three reports together.

    The reports come from one aggregation; its small result is kept for the three
    writes instead of being recomputed for each.
    """
    reports = staff_reports(staff).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for key in REPORT_KEYS:
            one = reports.filter(F.col("report") == key).select(
                F.col("chiave").alias(key), "maschi", "femmine", "totale", "perc_femm"
            )
            write_csv(one, f"{out_dir.rstrip('/')}/{key}")
    finally:
        reports.unpersist()
    return staff_reports(staff)


@dataclass
class RepairResult:
    """The repaired registry and the checks around the repair (one row each)."""

    registry: DataFrame
    coverage_before: DataFrame
    impact: DataFrame
    integrity: DataFrame


class RepairFailed(RuntimeError):
    pass


def repair_and_export_registry(registry: DataFrame, enrolment: DataFrame, out_dir: str) -> RepairResult:
    """Reconcile the registry with the enrolment codes and publish the repaired registry.

    Reports key coverage before the repair and the pupils affected, checks that no
    enrolled code is left without a registry row (raising ``RepairFailed`` otherwise),
    and writes the repaired registry as CSV: real rows in file order, then the
    placeholders by code. The checks are written beside it as small CSV reports.
    """
    repaired = repair_registry(registry, enrolment)
    coverage = school_key_coverage(enrolment, registry)
    impact = orphan_impact(enrolment, registry)
    integrity = verify_integrity(enrolment, repaired)
    base = out_dir.rstrip("/")
    checked = {}

    def check() -> None:
        row = integrity.first()
        checked.update(row.asDict())
        write_csv(integrity, f"{base}/integrity")

    # The three one-row reports are independent small jobs; they run side by side.
    run_concurrently([
        lambda: write_csv(
            coverage.withColumn("esempi_mancanti", F.array_join("esempi_mancanti", " ")), f"{base}/key_coverage"
        ),
        lambda: write_csv(impact, f"{base}/orphan_impact"),
        check,
    ])
    if checked["esito"] != "PASS":
        raise RepairFailed(f"{checked['mancanti']} enrolment codes still lack a registry row")
    ordered = repaired.orderBy(F.col("riga").asc_nulls_last(), F.col("codicescuola").asc_nulls_last())
    write_csv(ordered, f"{base}/anagrafe_scuole")
    return RepairResult(repaired, coverage, impact, integrity)
