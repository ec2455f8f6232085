"""Arrow batches in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

#: Text bytes that a Python worker handles at a time; one longer text makes a piece of its own.
PIECE_BYTES = 4 << 20
#: Rows that Spark hands to a Python worker at a time: about one piece of ordinary documents.
BATCH_ROWS = 1500


def limit_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batches to BATCH_ROWS rows at most.

    Spark's usual 10,000 rows of whole texts are held several times over, in the executor and in
    each of its Python workers, which keep that memory for the steps that follow.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = int(spark.conf.get(name))
    if not 0 < rows <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))


def pieces(source: Iterator[pa.RecordBatch], column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` (string or binary) holds at most ``most`` bytes."""
    for batch in source:
        start, held = 0, 0
        for row, value in enumerate(batch.column(column).cast(pa.binary())):
            size = value.as_buffer().size if value.is_valid else 0
            if held and held + size > most:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)
