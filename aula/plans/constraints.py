"""Foreign and unique keys of the warehouse, which plain files do not enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aula.plans.registry import ACTIVE
from aula.plans.star import STAR_SQL
from aula.schemas import DIMENSIONS, FACTS, REFERENCES


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Broken foreign and unique keys of the warehouse ``tables``, one row per constraint.

    Every table is read once, whatever its number of keys, and reduced to a count per value
    before it is shuffled. The values of a fact meet those of its dimensions in one
    aggregation, so no key set is broadcast or joined.
    """
    none = F.lit(0).cast("bigint")

    def values(table: str, columns: dict[str, str]) -> DataFrame:
        """(table, column, dimension, value, used, kept) of the given columns, by dimension."""
        named = [F.struct(F.lit(c).alias("column_name"), F.lit(d).alias("dimension"), F.col(c).cast("string").alias("value")) for c, d in columns.items()]
        rows = tables[table].select(F.explode(F.array(*named)).alias("_v")).select(F.lit(table).alias("table_name"), "_v.*")
        return rows.groupBy("table_name", "column_name", "dimension", "value").agg(F.count(F.lit(1)).alias("used"))

    uses = [values(fact.name, REFERENCES[fact.name]) for fact in FACTS]
    keys = [values(dim.name, {dim.keys[0]: dim.name}) for dim in DIMENSIONS]
    unique = reduce(DataFrame.unionAll, keys)
    known = unique.select(none.alias("used"), "used", F.lit(None).cast("string"), F.lit(None).cast("string"), "dimension", "value")
    given = reduce(DataFrame.unionAll, uses).select("used", none.alias("held"), "table_name", "column_name", "dimension", "value")
    use = F.struct("table_name", "column_name", "used")
    # One row per dimension and value: which columns use it, and whether the dimension has it.
    met = given.unionAll(known).groupBy("dimension", "value").agg(
        F.sum("held").alias("held"), F.collect_list(F.when(F.col("table_name").isNotNull(), use)).alias("uses")
    )
    used = met.select("value", "held", F.inline("uses"))
    lost = F.col("value").isNotNull() & (F.col("held") == 0)
    more = F.when(F.col("value").isNotNull(), F.col("used") - 1).otherwise(0)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    foreign = used.groupBy("table_name", "column_name").agg(
        total("used").alias("righe"), total(F.when(lost, F.col("used"))).alias("violazioni"), F.count_if(lost).alias("chiavi")
    )
    repeated = unique.groupBy("table_name", "column_name").agg(
        total("used").alias("righe"), total(more).alias("violazioni"), F.count_if(more > 0).alias("chiavi")
    )
    found = foreign.withColumn("tipo", F.lit("foreign key")).unionByName(repeated.withColumn("tipo", F.lit("unique")))
    # An empty table has its constraints too.
    listed = [(f.name, c, "foreign key") for f in FACTS for c in REFERENCES[f.name]] + [(d.name, d.keys[0], "unique") for d in DIMENSIONS]
    names = found.sparkSession.createDataFrame(listed, "table_name string, column_name string, tipo string")
    return names.join(found, ["table_name", "column_name", "tipo"], "left").fillna(0, ["righe", "violazioni", "chiavi"]).select(
        "table_name", "column_name", "tipo", "righe", "violazioni", "chiavi"
    )


# ---------------------------------------------------------------- reference SQL
def _audit_sql() -> str:
    dims = {d.name: d.keys[0] for d in DIMENSIONS}
    foreign = [
        f"""SELECT '{fact.name}' AS table_name, '{column}' AS column_name, 'foreign key' AS tipo, count(*) AS righe,
        count(*) FILTER (WHERE {column} IS NOT NULL AND k IS NULL) AS violazioni,
        count(DISTINCT {column}) FILTER (WHERE k IS NULL) AS chiavi
        FROM {fact.name} LEFT JOIN (SELECT DISTINCT {dims[dim]} AS k FROM kept_{dim}) x ON {column} = k"""
        for fact in FACTS for column, dim in REFERENCES[fact.name].items()
    ]
    unique = [
        f"""SELECT '{dim}' AS table_name, '{key}' AS column_name, 'unique' AS tipo, CAST(COALESCE(sum(n), 0) AS BIGINT) AS righe,
        CAST(COALESCE(sum(n - 1), 0) AS BIGINT) AS violazioni, count(*) FILTER (WHERE n > 1) AS chiavi
        FROM (SELECT {key}, count(*) AS n FROM kept_{dim} GROUP BY {key}) x"""
        for dim, key in dims.items()
    ]
    kept = f"""kept_dim_tempo AS (SELECT * FROM dim_tempo), kept_dim_province AS (SELECT * FROM dim_province),
kept_dim_scuole AS (SELECT * FROM dim_scuole WHERE scuola_attiva_2025 = '{ACTIVE}')"""
    return f"WITH {STAR_SQL}, {kept} " + " UNION ALL ".join(foreign + unique)


#: Keys after the schools without a registry row have left the school dimension.
WAREHOUSE_CONSTRAINT_AUDIT_SQL = _audit_sql()
