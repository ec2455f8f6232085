"""Surrogate ids that are unique and continue after the ids a table already holds.

Neither variant sorts or shuffles the data, and neither funnels rows through one task.

* ``assign_dense_ids`` numbers rows ``start, start + 1, ...`` without gaps. It counts
  the rows of every input partition (a table of one row per partition, broadcast
  back), so the input is evaluated twice; use it on dimensions, or checkpoint first.
* ``assign_sparse_ids`` is one pass: ``start + monotonically_increasing_id()``, which
  is unique but leaves gaps between partitions. Use it on facts.

``carry_ids`` gives rows delivered again the ids they had before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aula.session import stored

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits
_SLICES = 64


def assign_sparse_ids(df: DataFrame, name: str, start: Column | int = 1) -> DataFrame:
    """Unique increasing ids from ``start``, in one pass."""
    start_col = start if isinstance(start, Column) else F.lit(start).cast("bigint")
    return df.select((start_col + F.monotonically_increasing_id()).alias(name), *df.columns)


def assign_dense_ids(df: DataFrame, name: str, start: Column | int = 1) -> DataFrame:
    """Ids ``start, start + 1, ...`` without gaps, unique across all partitions."""
    start_col = start if isinstance(start, Column) else F.lit(start).cast("bigint")
    tagged = df.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_mid"), _ROW_BITS)
    )
    # One row per non-empty input partition: its row count and the rows before it.
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, ["_before"])
    row_in_part = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return tagged.join(F.broadcast(offsets), "_part").select(
        (start_col + F.col("_before") + row_in_part).alias(name), *df.columns
    )


def carry_ids(held: DataFrame, rows: DataFrame, name: str, start: Column | int = 1) -> DataFrame:
    """``rows`` with ids: a row equal in every column (NULL equal to NULL) to one of
    ``held`` takes over its id, repeats one to one; all others get new ids from ``start``.

    Repeats are counted, not listed, so a row repeated very often is one row in the
    shuffle. Only rows whose number of copies changed are written aside: all other held rows
    stay as they are, without meeting ``rows`` again. Where fewer copies arrive than are held,
    those with the smallest ids within each of 64 slices of the ids stay, so no task orders
    all copies of a row.
    """
    row = F.struct(*rows.columns).alias("_row")
    old = held.select(F.col(name).alias("_id"), row)
    counts = (
        rows.select(row, F.lit(1).alias("_new"), F.lit(0).alias("_old"))
        .unionAll(old.select("_row", F.lit(0), F.lit(1)))
        .groupBy("_row")
        .agg(F.sum("_new").alias("_new"), F.sum("_old").alias("_old"))
    )
    changed = stored(counts.filter("_new <> _old"), "changed-rows")
    fewer_copies = changed.filter("_old > _new")
    all_stay = old.join(fewer_copies, "_row", "left_anti").select("_id", "_row")

    fewer = old.join(fewer_copies.filter("_new > 0").select("_row", "_new"), "_row")
    fewer = fewer.withColumn("_slice", F.pmod("_id", F.lit(_SLICES)))
    earlier = Window.partitionBy("_row").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    quota = (
        fewer.groupBy("_row", "_slice", "_new").agg(F.count(F.lit(1)).alias("_n"))
        .select("_row", "_slice", (F.col("_new") - F.coalesce(F.sum("_n").over(earlier), F.lit(0))).alias("_take"))
    )
    place = F.row_number().over(Window.partitionBy("_row", "_slice").orderBy("_id"))
    some_stay = (
        fewer.select("_id", "_row", "_slice", place.alias("_place"))
        .join(quota, ["_row", "_slice"])
        .filter("_place <= _take")
        .select("_id", "_row")
    )

    # One row per further copy, in blocks that keep the generated arrays short.
    further = changed.filter("_new > _old").select("_row", (F.col("_new") - F.col("_old")).alias("_n"))
    blocks = further.select("_row", "_n", F.explode(F.expr("sequence(0, (_n - 1) div 10000)")).alias("_b"))
    copies = blocks.select("_row", F.explode(F.expr("sequence(1, least(10000, _n - _b * 10000))")).alias("_c"))
    added = assign_sparse_ids(copies.select("_row"), "_id", start)
    return all_stay.unionAll(some_stay).unionAll(added).select(F.col("_id").alias(name), "_row.*")


def next_id(table: DataFrame, id_column: str) -> Column:
    """``max(id) + 1`` of ``table`` (1 when empty) as a scalar-subquery Column.

    Spark runs the subquery once per query; it reads a single column.
    """
    return F.coalesce(table.agg(F.max(id_column)).scalar(), F.lit(0).cast("bigint")) + 1
