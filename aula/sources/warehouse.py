"""The warehouse: eight typed Parquet tables and a quarantine table under one root.

Tables are plain Parquet folders, so any Spark, Trino or DuckDB client can read them;
SQL and BI clients get them by name through views (``register_tables``). Facts are
partitioned by their year column and the quarantine by target and source year, so a
delivery replaces exactly its own years and readers prune years from the folder layout.

Writes go through Spark's file commit protocol: a task lost with its executor is
retried and a job that fails leaves no partial table contents behind. Replacing years
removes their old files before the new ones arrive, so new rows are first written aside
and noted; if a stop falls between the two, the next load finishes the replacement.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aula.operators.ids import assign_sparse_ids, carry_ids
from aula.schemas import QUARANTINE, SPECS, WAREHOUSE_TABLES, TableSpec
from aula.session import file_system, remove_own

QUARANTINE_TABLE = "quarantine"
#: Folder of the fact rows that replace stored years, written before these are touched.
REPLACEMENTS = "replacements"
REPLACEMENT_LOG = "righe string, anni array<int>, conclusa boolean"
#: Fact rows that arrived as a stream have ids from here on.
STREAMED_IDS = 1 << 62
# Rows of a year are sorted by these columns within files, for narrow statistics.
CLUSTERED_BY = ("codice_scuola", "codice_istituto_attualizzato", "codice_istituto", "provincia")
SHARES = 16


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def _years(stored: DataFrame, delivered: DataFrame | None = None) -> list[int | None]:
    """The distinct years of a one-column frame of stored years, one per partition folder;
    with ``delivered``, those that this frame of years holds too.

    Each side is reduced to its few years by itself, so no task gathers the rows of a year.
    """
    years = [row[0] for row in stored.distinct().collect()]
    if delivered is None or not years:
        return years
    year = F.col(delivered.columns[0])
    there = year.isin([y for y in years if y is not None])
    again = delivered.filter(there | year.isNull() if None in years else there)
    return [row[0] for row in again.distinct().collect()]


def _placed(rows: DataFrame, year: str) -> DataFrame:
    """``rows`` as they are written: rebalanced by year and sorted within each file.

    Files, and the rows that a task sorts, then follow the size of the data, not the number
    or size of the parts in which it arrived. A year is dealt out in SHARES by school, since
    Spark never divides what one part of the input holds of a share.
    """
    within = [c for c in CLUSTERED_BY if c in rows.columns]
    share = F.pmod(F.xxhash64(*(within or rows.columns)), F.lit(SHARES))
    dealt = rows.withColumn("_share", share).hint("rebalance", F.col(year), F.col("_share"))
    return dealt.drop("_share").sortWithinPartitions(year, *within)


@dataclass
class WriteResult:
    table: str
    rows: int


@dataclass
class Warehouse:
    """A warehouse rooted at ``root`` (any Hadoop-compatible URI)."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    # ------------------------------------------------------------ creation
    def create_tables(self, names: Iterable[str] | None = None) -> DataFrame:
        """Create every warehouse table (or those in ``names``) that does not exist yet,
        as an empty typed table; the small writes run as concurrent Spark jobs.

        Existing tables are left as they are, so creating is safe to repeat; a fresh
        load starts from a fresh root. Returns one row per table with its layout.
        """
        wanted = set(names) if names is not None else {spec.name for spec in WAREHOUSE_TABLES}
        specs = [spec for spec in WAREHOUSE_TABLES if spec.name in wanted and not self.exists(spec.name)]

        def create(spec: TableSpec) -> None:
            empty = self.spark.createDataFrame([], spec.struct)
            empty.write.mode("errorifexists").partitionBy(*spec.partition_by).parquet(self.path(spec.name))

        run_concurrently([lambda s=spec: create(s) for spec in specs])
        return self.describe_tables()

    def describe_tables(self) -> DataFrame:
        """One row per warehouse table: column count, partition column and typed schema."""
        rows = [
            (spec.name, len(spec.column_names), ",".join(spec.partition_by) or None, spec.struct.simpleString())
            for spec in WAREHOUSE_TABLES
        ]
        return self.spark.createDataFrame(rows, "table_name string, columns int, partitioned_by string, schema string")

    # ------------------------------------------------------------ reading
    def table(self, name: str) -> DataFrame:
        """A warehouse table read with its declared schema, columns in the spec's order."""
        if name == QUARANTINE_TABLE:
            return self.quarantine()
        spec = SPECS[name]
        if not self.exists(name):
            return self.spark.createDataFrame([], spec.struct)
        df = self.spark.read.schema(spec.struct).parquet(self.path(name))
        return df.select(*spec.column_names)

    def quarantine(self) -> DataFrame:
        """Quarantined rows of every target (a sub-folder per target table and source year)."""
        if not self.exists(QUARANTINE_TABLE):
            return self.spark.createDataFrame([], QUARANTINE)
        return self.spark.read.schema(QUARANTINE).option("basePath", self.path(QUARANTINE_TABLE)).parquet(
            self.path(QUARANTINE_TABLE)
        )

    def next_id(self, spec: TableSpec, streamed: bool = False) -> int:
        """The id after the largest of a table's loaded or streamed rows: one single-column aggregate."""
        own = F.col(spec.id_column) >= STREAMED_IDS
        top = self.table(spec.name).filter(own if streamed else ~own).agg(F.max(spec.id_column)).first()[0]
        return (STREAMED_IDS if streamed else 1) if top is None else int(top) + 1

    # ------------------------------------------------------------ writing
    def _conformed(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType) for f in spec.struct.fields])

    def _without_ids(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType) for f in spec.struct.fields if f.name != spec.id_column])

    def append(self, df: DataFrame, spec: TableSpec, first_id: int | None = None) -> WriteResult:
        """Append rows to a table; returns the rows written.

        They carry their ids already or, with ``first_id``, are numbered from it after they are
        placed, so the ids are not shuffled.
        """
        obs = Observation(f"append_{spec.name}")
        rows = self._conformed(df, spec) if first_id is None else self._without_ids(df, spec)
        for column in spec.partition_by:
            rows = _placed(rows, column)
        if first_id is not None:
            rows = assign_sparse_ids(rows, spec.id_column, first_id)
        out = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
        out.write.mode("append").partitionBy(*spec.partition_by).parquet(self.path(spec.name))
        return WriteResult(spec.name, int(obs.get["rows"]))

    def _replace_years(
        self, df: DataFrame, path: str, column: str, again: list[int | None], ids: tuple[str, int] | None = None
    ) -> int:
        """Write ``df`` so that each year it holds replaces that year's earlier rows. Of the
        stored years ``again``, those that it does not hold end without rows; others are kept.

        With ``ids``, a column name and a first id, the rows are numbered after they are placed,
        so the ids are not shuffled.
        """
        obs = Observation()
        held = [F.count_if(F.col(column).eqNullSafe(F.lit(year))).alias(f"year_{i}") for i, year in enumerate(again)]
        placed = _placed(df, column)
        (
            (assign_sparse_ids(placed, *ids) if ids else placed)
            .observe(obs, F.count(F.lit(1)).alias("rows"), *held)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(column)
            .parquet(path)
        )
        nothing = self.spark.createDataFrame([], StructType([f for f in df.schema if f.name != column]))
        for i, year in enumerate(again):
            if not obs.get[f"year_{i}"]:
                folder = "__HIVE_DEFAULT_PARTITION__" if year is None else year
                nothing.write.mode("overwrite").parquet(f"{path}/{column}={folder}")
        return int(obs.get["rows"])

    def replace_fact_years(self, rows: DataFrame, spec: TableSpec, delivered: DataFrame) -> WriteResult:
        """Replace the rows of every year in ``delivered`` (one column of years) by ``rows``
        (without ids). A year whose rows were all rejected keeps none.

        A row equal to one stored before keeps its id. ``rows`` is evaluated once.
        """
        self.finish_replacement(spec)
        (year,) = spec.partition_by
        rows = self._without_ids(rows, spec)
        stored = self.table(spec.name)
        again = _years(stored.select(F.col(year).cast("bigint")), delivered)
        if not again:
            ids = (spec.id_column, self.next_id(spec))
            return WriteResult(spec.name, self._replace_years(rows, self.path(spec.name), year, [], ids))
        in_year = F.col(year).isin([y for y in again if y is not None])
        old = stored.filter(in_year | F.col(year).isNull() if None in again else in_year)
        aside = f"{self.path(REPLACEMENTS)}/{spec.name}/{uuid.uuid4().hex}"
        carry_ids(old, rows, spec.id_column, self.next_id(spec)).write.parquet(aside)
        self._note_replacement(spec, aside, again, False)
        written = self._publish(spec, aside, again)
        remove_own(self.spark, aside)
        return WriteResult(spec.name, written)

    def finish_replacement(self, spec: TableSpec) -> None:
        """Complete a replacement of years that was stopped after its rows were written aside."""
        log = f"{self.path(REPLACEMENTS)}/{spec.name}/log"
        if path_exists(self.spark, log):
            noted = self.spark.read.schema(REPLACEMENT_LOG).parquet(log)
            noted = noted.groupBy("righe").agg(F.first("anni").alias("anni"), F.bool_or("conclusa").alias("conclusa"))
            for row in noted.filter("NOT conclusa").collect():
                self._publish(spec, row.righe, row.anni)

    def _publish(self, spec: TableSpec, aside: str, again: list[int | None]) -> int:
        rows = self.spark.read.schema(spec.struct).parquet(aside)
        written = self._replace_years(rows, self.path(spec.name), spec.partition_by[0], again)
        self._note_replacement(spec, aside, again, True)
        return written

    def _note_replacement(self, spec: TableSpec, aside: str, again: list[int | None], done: bool) -> None:
        note = self.spark.createDataFrame([(aside, again, done)], REPLACEMENT_LOG)
        note.coalesce(1).write.mode("append").parquet(f"{self.path(REPLACEMENTS)}/{spec.name}/log")

    def _quarantined(self, rejected: DataFrame, year: str | None) -> DataFrame:
        source_cols = [c for c in rejected.columns if c != "reason"]
        return rejected.select(
            "reason",
            F.to_json(F.struct(*source_cols)).alias("riga_sorgente"),
            (F.col(year) if year else F.lit(None)).cast("bigint").alias("anno"),
        )

    def replace_quarantine(
        self, rejected: DataFrame, table: str, year: str | None = None, delivered: DataFrame | None = None
    ) -> WriteResult:
        """Replace the quarantined rows of one target table and the years ``delivered``.

        ``rejected`` holds source rows with a ``reason`` column; each is stored with the
        target's name, its reason, the whole source row as JSON and its year, column
        ``year``. Targets without a year are replaced whole.
        """
        rows = self._quarantined(rejected, year)
        # Each target owns its folder, so loads of different targets can write their
        # quarantine at the same time.
        folder = f"{self.path(QUARANTINE_TABLE)}/tabella={table}"
        again = []
        if path_exists(self.spark, folder):
            stored = self.quarantine().filter(F.col("tabella") == table).select("anno")
            again = _years(stored, delivered)
        return WriteResult(table, self._replace_years(rows, folder, "anno", again))

    def add_quarantine(self, rejected: DataFrame, table: str, year: str | None = None, known: bool = True) -> None:
        """Add rejected rows of a target, unless they are there already (``known`` False: none is)."""
        rows = self._quarantined(rejected, year)
        if known:
            there = self.quarantine().filter(F.col("tabella") == table).select("reason", "riga_sorgente")
            rows = rows.join(there, ["reason", "riga_sorgente"], "left_anti")
        rows.select("reason", "riga_sorgente", "anno").write.mode("append").partitionBy("anno").parquet(
            f"{self.path(QUARANTINE_TABLE)}/tabella={table}"
        )

    # ------------------------------------------------------------ catalog
    def register_tables(self, prefix: str = "") -> list[str]:
        """Create or replace one temporary view per table, named after the table."""
        names = []
        for spec in WAREHOUSE_TABLES:
            self.table(spec.name).createOrReplaceTempView(prefix + spec.name)
            names.append(prefix + spec.name)
        self.quarantine().createOrReplaceTempView(prefix + QUARANTINE_TABLE)
        return names


def run_concurrently(steps: list[Callable[[], object]]) -> list[object]:
    """Run independent Spark actions as concurrent jobs (one driver thread each), so
    that small jobs share the cluster instead of queueing; the first failure is raised."""
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
