"""Publishing warehouse tables to a relational database, and reading them back.

Writes use Spark's JDBC sink with a batch size (rows per round trip) and one connection
per partition; reads split the table into ranges of a numeric column so that several
tasks read in parallel. The database, its URL and its driver jar are the caller's.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from aula.sources.warehouse import Warehouse


def jdbc_write(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 5000,
    mode: str = "append",
    max_connections: int | None = None,
) -> None:
    """Write ``df`` to ``table`` in batches of ``batch_size`` rows per statement.

    ``max_connections`` caps the number of partitions writing at once, so a large table
    does not open one connection per Spark partition.
    """
    out = df.coalesce(max_connections) if max_connections else df
    writer = out.write.mode(mode).option("batchsize", str(batch_size))
    writer.jdbc(url, table, properties=dict(properties or {}))


def jdbc_read(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read ``table``; with a numeric ``partition_column`` and bounds, in parallel ranges."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )


def publish_warehouse(wh: Warehouse, url: str, properties: Mapping[str, str] | None = None, batch_size: int = 5000) -> None:
    """Publish the eight warehouse tables, dimensions first, each under its own name."""
    from aula.schemas import WAREHOUSE_TABLES

    for spec in WAREHOUSE_TABLES:
        jdbc_write(wh.table(spec.name), url, spec.name, properties, batch_size, mode="overwrite")
