"""Streaming ingest and running totals: same result as the batch jobs, whatever the
micro-batch boundaries, across a stop and restart."""

from types import SimpleNamespace

import pytest

from aula.plans.enrolment import pupils_by_level_and_year
from aula.plans.load import load_warehouse, pupils_by_origin
from aula.sources.extracts import Extracts
from aula.sources.warehouse import Warehouse
from aula.streaming.enrolment import current_totals, start_enrolment_ingest, start_enrolment_totals
from tests.builders import enrolment

TABLES = ["dim_tempo", "dim_province", "dim_scuole", "fact_personale", "fact_alunni"]

# Made-up enrolment rows: repeats, NULL level, NULL year, a late earlier-year row.
FIRST = [
    (202324, "A1", "PRIMARIA", 1, "6 ANNI", 10),
    (202324, "A1", "PRIMARIA", 1, "6 ANNI", 10),
    (202324, "B2", None, 2, "7 ANNI", 5),
    (None, "B2", "PRIMARIA", 2, "7 ANNI", 4),
]
SECOND = [
    (202223, "A1", "PRIMARIA", 3, None, 7),
    (202324, "C3", "INFANZIA", None, "INFERIORE A 6", None),
    (202324, "A1", "PRIMARIA", 2, "7 ANNI", -1),
]


def _deliver(spark, feed, rows):
    enrolment(spark, rows).repartition(2).write.mode("append").parquet(feed)


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_running_totals_survive_a_restart(spark, scratch_dir, files_per_batch):
    feed, out = f"{scratch_dir}/feed", f"{scratch_dir}/totals"
    for rows in (FIRST, SECOND):
        _deliver(spark, feed, rows)
        start_enrolment_totals(spark, feed, f"{out}/log", f"{out}/cp", max_files_per_trigger=files_per_batch).awaitTermination()
    got = sorted(map(tuple, current_totals(spark, f"{out}/log").collect()), key=str)
    want = sorted(map(tuple, pupils_by_level_and_year(enrolment(spark, FIRST + SECOND)).collect()), key=str)
    assert got == want


def _content(wh):
    """Facts and quarantine without ids and batch names."""
    facts = sorted(str(tuple(r)[1:]) for r in wh.table("fact_alunni").collect())
    rejected = sorted((r.reason, str(r.anno)) for r in wh.quarantine().filter("tabella = 'fact_alunni'").collect())
    return facts, rejected, sorted(r.codice_scuola for r in wh.table("dim_scuole").collect())


def test_streamed_rows_join_the_loaded_ones(spark, odd_dir, scratch_dir, monkeypatch):
    raw = Extracts(spark, odd_dir)
    whole = Warehouse(spark, f"{scratch_dir}/whole")
    load_warehouse(whole, raw, TABLES)
    parts = raw.iscrizioni.randomSplit([0.3, 0.4, 0.3], seed=3)
    wh, feed = Warehouse(spark, f"{scratch_dir}/wh"), f"{scratch_dir}/feed"
    load_warehouse(wh, SimpleNamespace(personale=raw.personale, anagrafe_scuole=raw.anagrafe_scuole, iscrizioni=parts[0]), TABLES)

    def ingest():
        start_enrolment_ingest(wh, feed, raw.anagrafe_scuole, f"{scratch_dir}/cp", max_files_per_trigger=1).awaitTermination()

    # Stops before a batch's rows arrive, and between them and its rejected rows.
    for part, method in zip(parts[1:], ("append", "add_quarantine"), strict=True):
        part.coalesce(1).write.mode("append").parquet(feed)

        def stop(self, rows, table, *more, **known):
            if getattr(table, "name", table) == "fact_alunni":
                raise InterruptedError("stopped")
            return kept(self, rows, table, *more, **known)

        kept = getattr(Warehouse, method)
        with monkeypatch.context() as patch:
            patch.setattr(Warehouse, method, stop)
            with pytest.raises(Exception, match="stopped"):
                ingest()
        ingest()
    ingest()  # nothing new arrives
    assert _content(wh) == _content(whole)
    ids = wh.table("fact_alunni").select("id_alunni")
    assert ids.distinct().count() == ids.count()
    loaded = {(r.codice_scuola, r.anno_scolastico): r.totale_alunni for r in pupils_by_origin(whole).collect()}
    both = pupils_by_origin(wh).collect()
    assert {(r.codice_scuola, r.anno_scolastico): r.totale_alunni for r in both} == loaded
    assert any(r.da_flusso for r in both) and all(r.da_flusso == 0 for r in pupils_by_origin(whole).collect())


def test_half_added_batch_is_completed_and_kept_once(spark, odd_dir, scratch_dir, monkeypatch):
    raw = Extracts(spark, odd_dir)
    whole = Warehouse(spark, f"{scratch_dir}/whole")
    load_warehouse(whole, raw, TABLES)
    wh, feed = Warehouse(spark, f"{scratch_dir}/wh"), f"{scratch_dir}/feed"
    none = SimpleNamespace(personale=raw.personale, anagrafe_scuole=raw.anagrafe_scuole, iscrizioni=raw.iscrizioni.limit(0))
    load_warehouse(wh, none, TABLES)
    raw.iscrizioni.unionAll(raw.iscrizioni.limit(5)).write.parquet(feed)
    append = Warehouse.append

    def stop(self, rows, table, *more):
        if table.name != "fact_alunni":
            return append(self, rows, table, *more)
        append(self, rows.limit(20), table, *more)
        raise InterruptedError("stopped")

    def ingest():
        start_enrolment_ingest(wh, feed, raw.anagrafe_scuole, f"{scratch_dir}/cp").awaitTermination()

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "append", stop)
        with pytest.raises(Exception, match="stopped"):
            ingest()
    assert wh.table("fact_alunni").count() == 20
    ingest()
    load_warehouse(whole, SimpleNamespace(personale=raw.personale, anagrafe_scuole=raw.anagrafe_scuole, iscrizioni=spark.read.parquet(feed)), TABLES)
    assert _content(wh) == _content(whole)
    # The accepted rows are in the fact alone; a second copy would double what a batch writes.
    aside = spark.read.option("recursiveFileLookup", "true").parquet(f"{wh.root}/streamed").count()
    assert aside < wh.table("fact_alunni").count()
