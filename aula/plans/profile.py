"""Column profiles of the raw extracts: types and fill, summary statistics, cardinality.

Each table is profiled by one aggregation that computes every column's figures at
once; the one wide result row is then reshaped to one row per column with
``inline``, so the data is scanned once per table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType


def _reshape(wide: DataFrame, table: str, rows: list) -> DataFrame:
    return wide.select(F.inline(F.array(*rows))).select(F.lit(table).alias("tabella"), "*")


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """Per column: place, Spark SQL type name, non-NULL count and the table's row count."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("colonna"),
            F.lit(i + 1).alias("posizione"),
            F.lit(dtype).alias("tipo"),
            F.col(f"_nn{i}").alias("non_null"),
            F.col("_rows").alias("righe"),
        )
        for i, (name, dtype) in enumerate(df.dtypes)
    ]
    return _reshape(wide, table, rows)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profiles of several tables, one row per table and column."""
    out = None
    for name, df in tables.items():
        part = profile_table(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def _integer_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (LongType, IntegerType, ShortType, ByteType))]


def describe_table(df: DataFrame, table: str, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample standard deviation, min, linear quartiles and max of every
    integer column over its non-NULL values; all NULL when there are none.

    Exact quartiles use Spark's ``percentile``, which holds one counter per distinct
    value of the column: right for counts and years. For high-cardinality columns pass
    ``exact=False`` to use ``percentile_approx`` (a bounded sketch, rank error about
    ``1 / accuracy``; it returns values present in the data, without interpolation).
    """
    cols = _integer_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(F.col(c)).alias(f"_n{i}"),
            F.avg(x).alias(f"_mean{i}"),
            F.stddev_samp(x).alias(f"_sd{i}"),
            F.min(x).alias(f"_min{i}"),
            (
                F.percentile(F.col(c), [0.25, 0.5, 0.75])
                if exact
                else F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy)
            ).alias(f"_q{i}"),
            F.max(x).alias(f"_max{i}"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        some = F.col(f"_n{i}") > 0
        q = F.col(f"_q{i}")
        rows.append(
            F.struct(
                F.lit(c).alias("colonna"),
                F.col(f"_n{i}").alias("conteggio"),
                F.when(some, F.col(f"_mean{i}")).alias("media"),
                F.when(F.col(f"_n{i}") > 1, F.col(f"_sd{i}")).alias("dev_std"),
                F.when(some, F.col(f"_min{i}")).alias("minimo"),
                F.when(some, q[0]).alias("q1"),
                F.when(some, q[1]).alias("mediana"),
                F.when(some, q[2]).alias("q3"),
                F.when(some, F.col(f"_max{i}")).alias("massimo"),
            )
        )
    return _reshape(wide, table, rows)


def describe_numeric(tables: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = describe_table(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def distinct_table(df: DataFrame, table: str) -> DataFrame:
    """Exact distinct non-NULL values and NULL presence for every column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs += [F.count_distinct(F.col(c)).alias(f"_d{i}"), F.count(F.col(c)).alias(f"_nn{i}")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("colonna"),
            F.col(f"_d{i}").alias("distinti"),
            (F.col(f"_nn{i}") < F.col("_rows")).alias("ha_null"),
        )
        for i, c in enumerate(df.columns)
    ]
    return _reshape(wide, table, rows)


def distinct_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = distinct_table(df, name)
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- reference SQL
def _profile_sql() -> dict[str, str]:
    from aula.schemas import RAW_SCHEMAS

    profile, describe, distinct = [], [], []
    for table, schema in RAW_SCHEMAS.items():
        for i, field in enumerate(schema.fields):
            c, tipo = field.name, field.dataType.simpleString()
            profile.append(
                f"SELECT '{table}' AS tabella, '{c}' AS colonna, {i + 1} AS posizione, '{tipo}' AS tipo, "
                f"count({c}) AS non_null, count(*) AS righe FROM {table}"
            )
            if table in ("personale", "iscrizioni"):
                distinct.append(
                    f"SELECT '{table}' AS tabella, '{c}' AS colonna, count(DISTINCT {c}) AS distinti, "
                    f"count({c}) < count(*) AS ha_null FROM {table}"
                )
                if tipo == "bigint":
                    describe.append(
                        f"SELECT '{table}' AS tabella, '{c}' AS colonna, count({c}) AS conteggio, "
                        f"avg({c}) AS media, CASE WHEN count({c}) > 1 THEN stddev_samp({c}) END AS dev_std, "
                        f"CAST(min({c}) AS DOUBLE) AS minimo, quantile_cont({c}, 0.25) AS q1, "
                        f"quantile_cont({c}, 0.5) AS mediana, quantile_cont({c}, 0.75) AS q3, "
                        f"CAST(max({c}) AS DOUBLE) AS massimo FROM {table}"
                    )
    return {
        "PROFILE_COLUMNS_SQL": " UNION ALL ".join(profile),
        "DESCRIBE_NUMERIC_SQL": " UNION ALL ".join(describe),
        "DISTINCT_COUNTS_SQL": " UNION ALL ".join(distinct),
    }


_REFERENCE = _profile_sql()
PROFILE_COLUMNS_SQL = _REFERENCE["PROFILE_COLUMNS_SQL"]
DESCRIBE_NUMERIC_SQL = _REFERENCE["DESCRIBE_NUMERIC_SQL"]
DISTINCT_COUNTS_SQL = _REFERENCE["DISTINCT_COUNTS_SQL"]
