"""Numeric Column expressions: safe coercion, percentages and exact rounding.

Three zero-denominator rules coexist in the reports and are kept apart:
``percent`` gives NULL, ``percent_or_zero`` gives 0 and ``ratio_or_null`` gives NULL.
Rounding is half away from zero on exact decimal or integer values, never on a
binary double, so 1.005 rounds to 1.01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trunc(x: Column) -> Column:
    # Toward zero, staying in decimal (no conversion to a 64-bit integer on the way).
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x))


def to_int(c: Column | str, target: str = "bigint") -> Column:
    """Coerce text or numbers to an integer, truncating any fraction toward zero.

    ``"3.0"`` and ``"3.9"`` give 3, ``"-2.5"`` gives -2; text that is not a number, or a
    number out of the target's range, gives NULL instead of failing the job.
    """
    as_decimal = F.trim(_col(c).cast("string")).try_cast("decimal(38,10)")
    return _trunc(as_decimal).try_cast(target)


def school_year_start(year: Column | str) -> Column:
    """First calendar year of a school year written as 202324 (gives 2023)."""
    return F.substring(_col(year).cast("string"), 1, 4).try_cast("int")


def percent(part: Column | str, whole: Column | str) -> Column:
    """Unrounded ``100 * part / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))


# The rounding helpers below take SQL expressions (a column name or any expression
# over columns) and return one Column parsed from SQL text: a wide expression is
# then built in one call instead of one call per operator. Rounding is exact: the
# rounded decimal quotient is only a candidate, checked against the operands.


def _exact_units_sql(num: str, den: str, factor: int) -> str:
    """round(num * factor / den) half away from zero, in exact decimal arithmetic.

    The decimal quotient (rounded at six places) gives a candidate within one unit of
    the answer; two exact comparisons of ``2|n|`` with ``(2c -/+ 1)|d|`` correct it.
    """
    n = f"abs(CAST(({num}) AS DECIMAL(38,6)) * {factor})"
    d = f"abs(CAST(({den}) AS DECIMAL(38,6)))"
    c = f"floor({n} / {d} + 0.5)"
    r = (
        f"({c} - CASE WHEN 2 * {n} < (2 * {c} - 1) * {d} THEN 1 ELSE 0 END"
        f" + CASE WHEN 2 * {n} >= (2 * {c} + 1) * {d} THEN 1 ELSE 0 END)"
    )
    negative = f"(({num}) < 0) <> (({den}) < 0)"
    return f"(CASE WHEN {negative} THEN -{r} ELSE {r} END)"


def rounded_ratio_sql(num: str, den: str, scale: int = 2) -> str:
    """SQL text of ``num / den`` rounded half away from zero to ``scale`` places, exactly.

    The expression is kept small so that a projection using it stays in generated code.
    """
    factor = 10 ** scale
    units = f"CASE WHEN ({den}) = 0 THEN NULL ELSE {_exact_units_sql(num, den, factor)} END"
    return f"CAST(CAST(({units}) AS DECIMAL(38,0)) / CAST({factor} AS DECIMAL(20,0)) AS DECIMAL(38,{scale}))"


def rounded_ratio(num: str, den: str, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    ``num`` and ``den`` are SQL expressions over exact values (integers or decimals with
    at most six places). NULL when ``den`` is 0 or either is NULL; a ``decimal(38, scale)``.
    """
    return F.expr(rounded_ratio_sql(num, den, scale))


def percent_or_zero(part: str, whole: str, scale: int = 2) -> Column:
    """``part * 100 / whole`` rounded exactly when ``whole > 0``; 0 when ``whole`` is
    NULL, zero or negative; NULL when ``part`` is NULL over a positive ``whole``."""
    rounded = rounded_ratio_sql(f"CAST(({part}) AS DECIMAL(38,6)) * 100", whole, scale)
    return F.expr(f"CASE WHEN ({whole}) > 0 THEN {rounded} ELSE CAST(0 AS DECIMAL(38,{scale})) END")


def ratio_or_null(num: str, den: str, scale: int = 2) -> Column:
    """``num / den`` rounded exactly when ``den > 0``, else NULL."""
    return F.expr(f"CASE WHEN ({den}) > 0 THEN {rounded_ratio_sql(num, den, scale)} END")


def share_or_null(part: str, whole: str, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded exactly when ``whole > 0``, else NULL."""
    return ratio_or_null(f"CAST(({part}) AS DECIMAL(38,6)) * 100", whole, scale)
