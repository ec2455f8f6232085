"""Enrolment rows arriving as a stream of Parquet files.

``start_enrolment_ingest`` adds every micro-batch to a loaded warehouse, so that its reports
show the streamed pupils: school years and schools that only the stream brings come first,
then the accepted rows go to the pupil fact and the others, with their reason, to the
quarantine. Before a batch is added, its first id, its unknown schools and its rejected rows are
noted aside; Spark replays a batch that was stopped midway, and the replay adds only the rows
that are still missing.

``start_enrolment_totals`` keeps running pupil totals per level and year in Spark's
checkpointed state store. Each micro-batch writes all totals under its batch id (a replayed
batch overwrites its own), and ``current_totals`` reads the latest batch alone. Late rows of an
earlier year simply update that year's key; no watermark drops them, and the state holds one
row per level and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aula.operators.quality import unknown_keys
from aula.plans.load import add_schools, insert_dimension
from aula.plans.registry import ACTIVE, repair_registry
from aula.plans.star import classify_enrolment, dim_tempo_rows, fact_alunni_rows
from aula.schemas import DIM_TEMPO, FACT_ALUNNI, ISCRIZIONI_COLUMNS, ISCRIZIONI_SCHEMA
from aula.session import remove_own, stored
from aula.sources.warehouse import Warehouse, path_exists


def enrolment_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of the enrolment Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(ISCRIZIONI_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _add_keys(wh: Warehouse, batch: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the years and placeholder schools that ``batch`` needs; returns the codes that stay unknown.

    The batch is reduced to its distinct keys first, and only the codes that the school
    dimension lacks, few as a rule, meet the registry.
    """
    keys = stored(batch.select("annoscolastico", "codicescuola").distinct(), "batch-keys")
    insert_dimension(wh, DIM_TEMPO, dim_tempo_rows(keys, keys))
    lacking = unknown_keys(keys, wh.table("dim_scuole"), "codicescuola", "codice_scuola")
    listed = registry.join(lacking, "codicescuola", "left_semi")
    repaired = repair_registry(listed, lacking.withColumn("alunni", F.lit(None).cast("bigint")))
    added = add_schools(wh, stored(repaired.filter(F.col("scuola_attiva_2025") != ACTIVE), "placeholders"))
    return lacking.join(added.select(F.col("codice_scuola").alias("codicescuola")), "codicescuola", "left_anti")


def add_enrolment_batch(wh: Warehouse, batch: DataFrame, registry: DataFrame, name: str) -> str:
    """Add the batch called ``name`` to the warehouse; adding it again completes it.

    Codes that neither ``registry`` nor the warehouse has become placeholder schools. Returns
    the folder of what was noted about the batch, which a replay of it needs. A batch that was
    stopped must be completed before other rows are streamed into the warehouse: the rows from
    its first id on count as its own.
    """
    wh.finish_replacement(FACT_ALUNNI)
    spark, aside = wh.spark, f"{wh.path('streamed')}/{name}"
    replayed = path_exists(spark, f"{aside}/begun/_SUCCESS")
    if not replayed:
        _add_keys(wh, batch, registry).write.mode("overwrite").parquet(f"{aside}/unknown")
    unknown = spark.read.schema("codicescuola string").parquet(f"{aside}/unknown")
    classified = classify_enrolment(batch, None, None, unknown)
    first_id = wh.next_id(FACT_ALUNNI, streamed=True)
    if not replayed:
        # The name and number tell equal rejected rows apart, so a replay repeats none.
        place = F.concat(F.lit(f"{name}/"), F.monotonically_increasing_id())
        rejected = classified.filter(F.col("reason").isNotNull()).select(*ISCRIZIONI_COLUMNS, place.alias("lotto"), "reason")
        rejected.write.mode("overwrite").parquet(f"{aside}/rejected")
        spark.createDataFrame([(first_id,)], "id bigint").coalesce(1).write.mode("overwrite").parquet(f"{aside}/begun")
    rows = fact_alunni_rows(classified)
    if replayed:
        own = F.col(FACT_ALUNNI.id_column) >= spark.read.schema("id bigint").parquet(f"{aside}/begun").first()[0]
        rows = rows.exceptAll(wh.table(FACT_ALUNNI.name).filter(own).select(*rows.columns))
    wh.append(rows, FACT_ALUNNI, first_id)
    wh.add_quarantine(spark.read.parquet(f"{aside}/rejected"), FACT_ALUNNI.name, "annoscolastico", known=replayed)
    return aside


def start_enrolment_ingest(
    wh: Warehouse,
    source_dir: str,
    registry: DataFrame,
    checkpoint_dir: str,
    name: str = "iscrizioni",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream into the warehouse; ``name`` tells it from other streams into it.

    With ``available_now`` the query processes every file present and stops; otherwise it
    keeps running until stopped. The same checkpoint resumes it. Only one stream or load
    may write to the pupil fact at a time.
    """
    added: list[str] = []

    def add(batch: DataFrame, batch_id: int) -> None:
        if added:  # its offsets are committed, so it will not be replayed
            remove_own(wh.spark, added.pop())
        added.append(add_enrolment_batch(wh, batch, registry, f"{name}-{batch_id}"))

    writer = enrolment_stream(wh.spark, source_dir, max_files_per_trigger).writeStream
    writer = writer.option("checkpointLocation", checkpoint_dir).foreachBatch(add)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def running_totals(stream: DataFrame) -> DataFrame:
    """Pupils (NULLs skipped, 0 if all NULL) and rows per non-NULL level and year."""
    return (
        stream.filter(F.col("ordinescuola").isNotNull())
        .groupBy("ordinescuola", "annoscolastico")
        .agg(
            F.coalesce(F.sum("alunni"), F.lit(0)).cast("bigint").alias("alunni"),
            F.count(F.lit(1)).alias("righe"),
        )
    )


def start_enrolment_totals(
    spark: SparkSession,
    source_dir: str,
    changelog_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the running-totals query; each batch writes all totals, one row per level and year."""
    totals = running_totals(enrolment_stream(spark, source_dir, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("lotto", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("lotto")
            .parquet(changelog_dir)
        )

    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_totals(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """The total of every level and year after the latest batch; no earlier one is read."""
    log = spark.read.schema(
        "ordinescuola string, annoscolastico bigint, alunni bigint, righe bigint, lotto bigint"
    ).parquet(changelog_dir)
    latest = log.agg(F.max("lotto")).first()[0]
    return log.filter(F.col("lotto") == latest).drop("lotto")
