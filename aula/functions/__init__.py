"""Column expressions shared by every job."""

from aula.functions.labels import (
    NOT_AVAILABLE,
    UNKNOWN_AREA,
    UNKNOWN_REGION,
    macro_area,
    normalize_label,
)
from aula.functions.numeric import (
    percent,
    percent_or_zero,
    ratio_or_null,
    rounded_ratio,
    school_year_start,
    share_or_null,
    to_int,
)

__all__ = [
    "NOT_AVAILABLE",
    "UNKNOWN_AREA",
    "UNKNOWN_REGION",
    "macro_area",
    "normalize_label",
    "percent",
    "percent_or_zero",
    "ratio_or_null",
    "rounded_ratio",
    "school_year_start",
    "share_or_null",
    "to_int",
]
