"""Thin, schema-independent relational building blocks.

Rankings use a window without partitioning only on results already aggregated to a
categorical key (levels, age bands, provinces, areas); results keyed by a school code
use ``top_k`` instead, which Spark plans as a per-partition top-k plus a final merge
(``TakeOrderedAndProject``) and never sorts the whole input.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Append frames by column name, filling missing columns with NULL, keeping repeats."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def distinct_keys(df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Distinct non-NULL key tuples of ``df``."""
    cols = [on] if isinstance(on, str) else list(on)
    return df.select(*cols).dropna().distinct()


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "posizione") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (ties must be broken by ``order`` itself).

    Meant for results aggregated to a categorical key; see the module note.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "posizione") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position; no global sort of the input."""
    return rank_rows(df.orderBy(*order).limit(k), order, name)


def with_total(df: DataFrame, measure: str, name: str) -> DataFrame:
    """Add the grand total of ``measure`` over all rows, for share-of-total columns."""
    return df.withColumn(name, F.sum(measure).over(Window.partitionBy()))


def labelled_frame(spark: SparkSession, labels: Sequence[str], key: str, position: str = "posizione") -> DataFrame:
    """A small literal frame ``(position, key)`` for a fixed, ordered list of labels."""
    return spark.createDataFrame(
        [(i + 1, label) for i, label in enumerate(labels)], f"{position} int, {key} string"
    )


def reindex(df: DataFrame, key: str, labels_frame: DataFrame) -> DataFrame:
    """One row per label of ``labels_frame`` in its order; absent labels give NULLs and
    labels not listed are dropped. Filter ``df`` to the labels before aggregating it, so
    both sides stay as small as the label list."""
    return labels_frame.join(df, key, "left")


# ---------------------------------------------------------------- aggregation helpers
def total(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row: the sum of each measure (NULLs skipped, 0 when all are NULL) and ``righe``."""
    return df.agg(
        *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures], F.count(F.lit(1)).alias("righe")
    )


def group_sum(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    drop_null_keys: bool = True,
    zero_when_all_null: bool = True,
) -> DataFrame:
    """Sums of ``measures`` per key tuple, combined map-side before the shuffle.

    Two conventions exist and both are offered: report style drops rows whose key is
    NULL and sums an all-NULL group to 0; SQL view style keeps the NULL group and
    returns NULL for an all-NULL sum (``drop_null_keys=False, zero_when_all_null=False``).
    """
    source = df.dropna(subset=list(keys)) if drop_null_keys else df

    def summed(m: str) -> Column:
        s = F.sum(m)
        return (F.coalesce(s, F.lit(0)) if zero_when_all_null else s).alias(m)

    return source.groupBy(*keys).agg(*[summed(m) for m in measures])


def group_mean(df: DataFrame, keys: Sequence[str], measure: str, scale: int = 2) -> DataFrame:
    """Plain mean of ``measure`` per key (NULLs ignored), rounded half away from zero
    to ``scale`` places on the exact sum and count; NULL for a group without values.
    ``measure`` must be exact (integer or decimal)."""
    from aula.functions.numeric import rounded_ratio_sql

    grouped = df.groupBy(*keys).agg(F.sum(measure).alias("_s"), F.count(measure).alias("_n"))
    mean = F.expr(f"CAST({rounded_ratio_sql('_s', '_n', scale)} AS DOUBLE)")
    return grouped.select(*keys, mean.alias(f"media_{measure}"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-NULL value of ``column``, most frequent first (ties by value)."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("righe"))
    return rank_rows(counts, [F.desc("righe"), F.asc(column)])


def share_of_total(df: DataFrame, measure: str, name: str) -> DataFrame:
    """Each row's unrounded percentage of the grand total of ``measure`` (NULL when the
    total is 0). For results aggregated to a small key; see the module note."""
    from aula.functions import percent

    return with_total(df, measure, "_grand").withColumn(name, percent(measure, "_grand")).drop("_grand")


# ---------------------------------------------------------------- rows and order
def fill_defaults(df: DataFrame, on_null: dict | None = None, on_absent: dict | None = None) -> DataFrame:
    """Replace NULLs of present columns (``on_null``) and add columns the input lacks
    with a constant (``on_absent``). A column listed only in ``on_absent`` keeps its
    NULLs when present, as a database DEFAULT does."""
    out = df
    for c, v in (on_null or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v))) if c in out.columns else out.withColumn(c, F.lit(v))
    for c, v in (on_absent or {}).items():
        if c not in out.columns:
            out = out.withColumn(c, F.lit(v))
    return out


def filter_threshold(df: DataFrame, measure: str, above: float | None = None, below: float | None = None) -> DataFrame:
    """Rows whose ``measure`` is strictly above ``above`` and/or strictly below ``below``;
    NULL passes neither test."""
    cond = F.lit(True)
    if above is not None:
        cond = cond & (F.col(measure) > F.lit(above))
    if below is not None:
        cond = cond & (F.col(measure) < F.lit(below))
    return df.filter(cond)


def sort_by(df: DataFrame, measure: str, ascending: bool = True, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Full sort with NULL measures last in both directions and ties broken by keys."""
    first = F.asc_nulls_last(measure) if ascending else F.desc_nulls_last(measure)
    return df.orderBy(first, *[F.asc(k) for k in tiebreak])


def head(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in the order of ``order`` (for example a file-order column)."""
    return df.orderBy(*order).limit(n)


def dedup_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The first row per key by ``order`` (ties by nothing else: ``order`` must be unique
    within a key). Built as an aggregation of ``min(order)`` per key joined back, so a key
    holding a large share of the rows never forms a single window partition; rows with a
    NULL key are dropped."""
    firsts = df.dropna(subset=list(keys)).groupBy(*keys).agg(F.min(order).alias("_first"))
    joined = df.join(firsts, list(keys), "inner")
    return joined.filter(F.col(order) == F.col("_first")).drop("_first")


def lookup_aggregate(outer: DataFrame, inner: DataFrame, on: Sequence[str], measure: str, name: str) -> DataFrame:
    """Add to each ``outer`` row the sum of ``inner.measure`` over rows with equal keys,
    NULL when none match: a correlated SUM subquery as one aggregation and one join."""
    sums = inner.groupBy(*on).agg(F.sum(measure).alias(name))
    return outer.join(sums, list(on), "left")
