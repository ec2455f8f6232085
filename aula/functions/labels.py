"""Label normalisation and the region-to-macro-area mapping, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Region spellings of each Italian macro area, matched after upper-casing and
# stripping surrounding white space. Anything else, NULL included, is unknown.
NORD = [
    "PIEMONTE", "VALLE D'AOSTA", "VALLE DAOSTA", "LOMBARDIA",
    "TRENTINO-ALTO ADIGE", "TRENTINO ALTO ADIGE", "VENETO",
    "FRIULI-VENEZIA GIULIA", "FRIULI VENEZIA GIULIA", "LIGURIA",
    "EMILIA-ROMAGNA", "EMILIA ROMAGNA",
]
CENTRO = ["TOSCANA", "UMBRIA", "MARCHE", "LAZIO"]
SUD = ["ABRUZZO", "MOLISE", "CAMPANIA", "PUGLIA", "BASILICATA", "CALABRIA"]
ISOLE = ["SICILIA", "SARDEGNA"]

# The three "unknown" labels of the warehouse: a province whose region is not
# known, an unmapped macro area, and the fields of a placeholder school.
UNKNOWN_REGION = "Non specificata"
UNKNOWN_AREA = "Non specificato"
NOT_AVAILABLE = "NON DISPONIBILE"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_label(c: Column | str) -> Column:
    """Upper-case and strip surrounding white space (tabs and line breaks included)."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def _sql_list(names: list[str]) -> str:
    return ", ".join("'" + n.replace("'", "\\'") + "'" for n in names)


def macro_area_sql(region: str) -> str:
    """SQL text of :func:`macro_area` for a SQL expression ``region``."""
    key = f"upper(regexp_replace(({region}), '^\\\\s+|\\\\s+$', ''))"
    return (
        f"CASE WHEN {key} IN ({_sql_list(NORD)}) THEN 'Nord' "
        f"WHEN {key} IN ({_sql_list(CENTRO)}) THEN 'Centro' "
        f"WHEN {key} IN ({_sql_list(SUD)}) THEN 'Sud' "
        f"WHEN {key} IN ({_sql_list(ISOLE)}) THEN 'Isole' "
        f"ELSE '{UNKNOWN_AREA}' END"
    )


def macro_area(region: Column | str) -> Column:
    """Map a region label to 'Nord', 'Centro', 'Sud', 'Isole' or 'Non specificato'.

    A string is taken as a SQL expression (usually a column name); a Column is mapped
    with the same rule built from Column operations.
    """
    if isinstance(region, str):
        return F.expr(macro_area_sql(region))
    key = normalize_label(region)
    return (
        F.when(key.isin(NORD), F.lit("Nord"))
        .when(key.isin(CENTRO), F.lit("Centro"))
        .when(key.isin(SUD), F.lit("Sud"))
        .when(key.isin(ISOLE), F.lit("Isole"))
        .otherwise(F.lit(UNKNOWN_AREA))
    )
