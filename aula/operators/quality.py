"""Data-quality operators: key reconciliation, row validation and idempotent inserts.

Key sets are never collected: membership is a join against distinct keys, and a fact
is pre-aggregated to one row per key before it meets the key set, so a hot key (one
school holding a large share of the rows) is combined map-side instead of landing in
a single join task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aula.schemas import TableSpec
from aula.session import stored


def first_reason(checks: Sequence[tuple[str, str]]) -> Column:
    """The reason of the first check that holds, or NULL when the row passes them all.

    Each check is ``(reason, SQL condition)``; the whole ladder is one CASE expression.
    """
    branches = " ".join(f"WHEN {cond} THEN '{reason}'" for reason, cond in checks)
    return F.expr(f"CASE {branches} END")


def missing_any(columns: Sequence[str]) -> str:
    """SQL condition: any of ``columns`` is NULL."""
    return "(" + " OR ".join(f"`{c}` IS NULL" for c in columns) + ")" if columns else "FALSE"


def too_long_any(limits: Sequence[tuple[str, int]]) -> str:
    """SQL condition: any column holds more characters than its limit."""
    if not limits:
        return "FALSE"
    return "(" + " OR ".join(f"coalesce(char_length(`{c}`) > {n}, FALSE)" for c, n in limits) + ")"


def source_limits(spec: TableSpec, present: Sequence[str]) -> list[tuple[str, int]]:
    """``(raw column, limit)`` for every limited column of ``spec`` the input has."""
    return [
        (c.source, c.max_len)
        for c in spec.columns
        if c.max_len is not None and c.source is not None and c.source in present
    ]


def out_of_range_any(spec: TableSpec, present: Sequence[str]) -> str:
    """SQL condition: a number does not fit the integer column of ``spec`` that takes it."""
    checks = [
        f"(`{c.source}` IS NOT NULL AND try_cast(`{c.source}` AS INT) IS NULL)"
        for c in spec.columns
        if c.dtype == "int" and c.source in present
    ]
    return "(" + " OR ".join(checks) + ")" if checks else "FALSE"


def mark_known(df: DataFrame, keys: DataFrame, on: str, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[on]`` equals, exactly, a value of ``keys[key]``.

    ``keys`` is reduced to its distinct non-NULL values first, so the join never fans out.
    """
    marks = keys.select(F.col(key).alias("_k")).dropna().distinct().withColumn(flag, F.lit(True))
    joined = df.join(marks, df[on] == marks["_k"], "left").drop("_k")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def unknown_keys(df: DataFrame, keys: DataFrame, on: str, key: str) -> DataFrame:
    """The distinct non-NULL values of ``df[on]`` that ``keys[key]`` lacks, written aside."""
    used = df.select(on).dropna().distinct()
    return stored(used.join(keys.select(F.col(key).alias(on)), on, "left_anti"), "unknown-keys")


def mark_all_but(df: DataFrame, unknown: DataFrame, on: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[on]`` is neither NULL nor one of the distinct values ``unknown[on]``."""
    unknown = unknown.select(F.col(on).alias("_k"), F.lit(False).alias(flag))
    joined = df.join(unknown, df[on] == unknown["_k"], "left").drop("_k")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.col(on).isNotNull()))


def mark_known_of_many(df: DataFrame, keys: DataFrame, on: str, key: str, flag: str) -> DataFrame:
    """``mark_known`` for a key set too large to broadcast.

    The values of ``df[on]`` that ``keys`` lacks are found first, from that column alone, and
    written aside. Few are lacking as a rule, so they are broadcast, and the rows of ``df``
    are neither shuffled nor gathered by a value that many of them share.
    """
    return mark_all_but(df, unknown_keys(df, keys, on, key), on, flag)


def key_membership(a: DataFrame, a_key: str, b: DataFrame, b_key: str) -> DataFrame:
    """One row per distinct non-NULL key of either frame with flags ``in_a`` and ``in_b``.

    Built as one union and one aggregation (map-side combined), not two distincts and a
    full outer join.
    """
    tagged = a.select(F.col(a_key).alias("key"), F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(F.col(b_key).alias("key"), F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    return (
        tagged.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max("_a").alias("in_a"), F.max("_b").alias("in_b"))
    )


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key tuples that occur on more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("righe")).filter(F.col("righe") > 1)


def insert_if_absent(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key ``existing`` lacks; existing rows are never updated."""
    return incoming.join(existing.select(*keys).dropna().distinct(), list(keys), "left_anti")


def validate_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` (raw columns) with ``reason``: 'missing value' when a required column is
    NULL, else 'too long' when a value exceeds its column's limit, else 'out of range' when
    a number does not fit its column, else NULL. A bad row is labelled, never raised, so one bad row does not stop a load."""
    required = [c.source for c in spec.columns if c.required and c.source in df.columns]
    return df.withColumn(
        "reason",
        first_reason([
            ("missing value", missing_any(required)),
            ("too long", too_long_any(source_limits(spec, df.columns))),
            ("out of range", out_of_range_any(spec, df.columns)),
        ]),
    )


def enforce_foreign_keys(df: DataFrame, references: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Label rows whose non-NULL key is unknown to its dimension.

    ``references`` holds ``(column, dimension, dimension key, reason)``; an existing
    ``reason`` is kept (earlier checks win), and a NULL key is accepted, as a nullable
    foreign key is.
    """
    out = df if "reason" in df.columns else df.withColumn("reason", F.lit(None).cast("string"))
    for i, (column, dim, key, reason) in enumerate(references):
        flag = f"_known_{i}"
        out = mark_known(out, dim, column, key, flag)
        out = out.withColumn(
            "reason",
            F.expr(f"coalesce(reason, CASE WHEN `{column}` IS NOT NULL AND NOT {flag} THEN '{reason}' END)"),
        ).drop(flag)
    return out
