"""Reading the raw extracts from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aula.schemas import RAW_SCHEMAS


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table, stored as ``<source_dir>/<name>.parquet``.

    The six extracts are read with their declared schema, so no job is spent reading
    file footers to infer one and columns the extract does not declare are never read.
    Other tables are read with the schema stored in their files. The scan is lazy:
    later filters and projections are pushed into the Parquet reader.
    """
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Extracts:
    """The six raw extracts of one delivery, read lazily from ``source_dir``."""

    spark: SparkSession
    source_dir: str

    def table(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.source_dir, name)

    @cached_property
    def personale(self) -> DataFrame:
        return self.table("personale")

    @cached_property
    def iscrizioni(self) -> DataFrame:
        return self.table("iscrizioni")

    @cached_property
    def anagrafe_scuole(self) -> DataFrame:
        return self.table("anagrafe_scuole")

    @cached_property
    def progetti_eu(self) -> DataFrame:
        return self.table("progetti_eu")

    @cached_property
    def importi_fesr(self) -> DataFrame:
        return self.table("importi_fesr")

    @cached_property
    def importi_fse(self) -> DataFrame:
        return self.table("importi_fse")
