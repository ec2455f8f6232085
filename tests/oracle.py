"""Compare a Spark job with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("personale", "iscrizioni", "anagrafe_scuole", "progetti_eu", "importi_fesr", "importi_fse")


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6) if abs(f) < 1e9 else float(f"{f:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same(spark_df, source_dir: str, sql: str) -> None:
    cols, expected = duck_rows(source_dir, sql)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    got = normalised(tuple(r) for r in spark_df.collect())
    want = normalised(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows only in SQL, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:3]}"
    )
