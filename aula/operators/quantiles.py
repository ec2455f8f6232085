"""Exact quantiles per group, however many rows and distinct values a group has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aula.session import stored

#: Bits of a value that one round of counting settles: at most 2**BITS counts per group and quantile.
BITS = 12


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, shares: Sequence[float]) -> DataFrame:
    """Quantiles of the bigint column ``value`` for every group of ``by``.

    Returns ``by``, share, lower and upper (the two values that the quantile lies between) and
    fraction (how far from lower to upper it is, as in linear interpolation). NULL values are
    skipped, and so are groups whose keys hold a NULL.

    Each round counts values by their leading bits, which Spark combines before the shuffle,
    and keeps the range that holds the wanted place. So no task sorts or holds a group, and
    the column is read once for every BITS bits of its largest value.
    """
    by = list(by)
    rows = df.select(*by, F.col(value).alias("_v")).dropna()
    groups = stored(rows.groupBy(*by).agg(F.count("_v").alias("_n"), F.max(F.greatest("_v", -F.col("_v") - 1)).alias("_top")), "group-sizes")
    top = groups.agg(F.max("_top")).first()[0] or 0
    place = (F.col("_n") - 1) * F.col("share")
    found = groups.select(*by, "_n", F.explode(F.array(*[F.lit(float(s)) for s in shares])).alias("share")).select(
        *by, "share", (place - F.floor(place)).alias("fraction"), F.explode(F.array(F.floor(place), F.ceil(place))).alias("_place")
    ).select("*", F.col("_place").alias("_rank"), F.lit(0).cast("bigint").alias("_range"))
    shifts = list(range(0, max(1, int(top).bit_length()), BITS))[::-1]
    for before, shift in zip([None, *shifts], shifts, strict=False):
        inside = F.shiftright("_v", before) if before is not None else F.lit(0).cast("bigint")
        counted = rows.select(*by, inside.alias("_range"), F.shiftright("_v", shift).alias("_part"))
        if before is not None:
            counted = counted.join(found.select(*by, "_range").distinct(), [*by, "_range"], "left_semi")
        counts = counted.groupBy(*by, "_range", "_part").agg(F.count("*").alias("_c"))
        until = F.sum("_c").over(Window.partitionBy(*by, "_range").orderBy("_part"))
        counts = counts.withColumn("_until", until)
        here = (F.col("_rank") < F.col("_until")) & (F.col("_rank") >= F.col("_until") - F.col("_c"))
        found = found.join(counts, [*by, "_range"]).filter(here).select(
            *by, "share", "fraction", "_place", (F.col("_rank") - F.col("_until") + F.col("_c")).alias("_rank"), F.col("_part").alias("_range")
        )
        found = stored(found, "quantile-ranges")
    return found.groupBy(*by, "share", "fraction").agg(F.min("_range").alias("lower"), F.max("_range").alias("upper"))
