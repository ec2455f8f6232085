"""Mix sources to target weights by thresholds on a hash of each document.

Only DataFrame operations: word counts, histograms, joins and filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aula.llm.storage import stored

WORD = "[^ \\t-\\r]+"
#: A source is repeated this often at most.
MOST_REPEATS = 3
#: Hash bits that one histogram resolves, histograms until a threshold is set, and how often
#: the budget that one threshold leaves is offered to the documents that still fit in it.
BUCKET_BITS, LEVELS, FILLS = 12, 3, 3


def sized(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, slot): words of each text, and a hash that places the document."""
    return docs.select("doc_id", "source", *_sized_columns())


def _sized_columns() -> list[Column]:
    slot = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - BUCKET_BITS * LEVELS)
    return [F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), slot.alias("slot")]


def targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target): shares of all words by weight 1, 2, 3, 1 ... in the
    sources' code-point order, null last, none above ``MOST_REPEATS`` times its source.

    Uncapped sources get the same multiple of their weight. Assume that the sources with
    the smallest cap for their weight are capped: the multiple left for the others is
    largest exactly where the assumption holds, so the maximum over all cuts is the answer.
    The windows are over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sources.withColumn("weight", (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3 + 1)
    cap = F.lit(float(MOST_REPEATS)) * F.col("source_size")
    order = Window.orderBy(cap / F.col("weight"), "weight", F.asc_nulls_last("source"))
    before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        ranked.withColumns({"before": before, "rest": rest, "total": F.sum("source_size").over(everything)})
        .withColumn("multiple", F.max((F.col("total") - F.col("before")) / F.col("rest")).over(everything))
        .select("source", "source_size", F.least(cap, F.col("multiple") * F.col("weight")).alias("target"))
    )


def _threshold(rows: DataFrame) -> DataFrame:
    """(source, upto, filled): documents with a slot under ``upto`` hold ``filled`` words, no
    more than the budget. ``rows`` holds source, size, slot and the source's budget.

    Words are summed by source and hash bucket; the bucket in which the budget ends is the
    only one that the next, finer histogram looks at.
    """
    found = None
    for level in range(1, LEVELS + 1):
        width = BUCKET_BITS * (LEVELS - level)
        if found is None:
            inside = rows.withColumns({"base": F.lit(0).cast("long"), "upto": F.lit(0).cast("long")})
        else:
            lower = F.shiftright("slot", width + BUCKET_BITS) == F.shiftright("upto", width + BUCKET_BITS)
            inside = rows.join(found.withColumnRenamed("source", "at"), F.col("source").eqNullSafe(F.col("at"))).filter(lower)
        buckets = inside.groupBy("source", F.shiftright("slot", width).alias("bucket")).agg(
            F.sum("size").alias("words"), F.first("budget").alias("budget"), F.first("base").alias("base")
        )
        upto_here = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) + F.col("base")
        fits = F.col("total") <= F.col("budget")
        after = F.shiftleft(F.col("bucket") + 1, width)
        step = (
            buckets.withColumn("total", upto_here)
            .groupBy("source")
            .agg(
                F.min(F.when(~fits, F.shiftleft("bucket", width))).alias("ends_in"),
                F.max(after).alias("end"),
                F.coalesce(F.max(F.when(fits, F.col("total"))), F.max("base")).alias("base"),
            )
            .select("source", F.coalesce("ends_in", "end").alias("upto"), "base")
        )
        # A source whose documents all fit has no boundary bucket left to refine.
        found = step if found is None else found.withColumnsRenamed({"source": "at", "upto": "old", "base": "held"}).join(
            step, F.col("at").eqNullSafe(F.col("source")), "left"
        ).select(F.col("at").alias("source"), F.coalesce("upto", "old").alias("upto"), F.coalesce("base", "held").alias("base"))
    return found.withColumnRenamed("base", "filled")


def mix(docs: DataFrame) -> DataFrame:
    """How much of every document the mix takes.

    Returns doc_id, size (words), source_size, target (words wanted of its source) and
    taken (words taken, repeats counted). Each document of a source is taken whole as often
    as its target holds the source; the rest of the target goes to the documents below a
    hash threshold, then, within what is left, to further documents that fit. Whatever the
    order or layout of the rows, the same documents are taken. Repeated rows share a hash and are taken
    or left together; a null text has size 0.
    """
    sizes = stored(sized(docs), "sizes")
    plan, times = _plan(sizes)
    return _with(sizes, plan).select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix (see ``mix``): each row of ``docs`` as often as it is taken."""
    plan, times = _plan(stored(sized(docs), "sizes"))
    doc = F.struct(*docs.columns)
    rows = _with(docs.select(doc.alias("doc"), "source", *_sized_columns()), plan).withColumn("times", times).filter("times > 0 and size > 0")
    return rows.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times")))).select("doc.*")


def _plan(sizes: DataFrame) -> tuple[DataFrame, Column]:
    """A row of thresholds for each source, and how often they take a document."""
    sources = stored(targets(sizes), "targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0).cast("long"))
    plan = sources.withColumns({"whole": whole, "budget": F.col("target") - whole * F.col("source_size")})
    extra = F.lit(False)
    for fill in range(FILLS):
        budget, upto = f"budget{fill}", f"upto{fill}"
        plan = plan.withColumnRenamed("budget", budget)
        open_rows = _with(sizes, plan).filter(~extra & (F.col("size") <= F.col(budget)) & (F.col("size") > 0))
        limits = _threshold(open_rows.select("source", "size", "slot", F.col(budget).alias("budget")))
        left = F.col(budget) - F.coalesce("filled", F.lit(0))
        plan = stored(_with(plan, limits).withColumns({upto: F.coalesce("upto", F.lit(0).cast("long")), "budget": left}).drop("filled", "upto"), "plan")
        extra = extra | ((F.col("size") <= F.col(budget)) & (F.col("slot") < F.col(upto)))
    return plan, F.col("whole") + extra.cast("long")


def _with(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """Left join on the source, null matching null."""
    other = by_source.withColumnRenamed("source", "at")
    return rows.join(other, F.col("source").eqNullSafe(F.col("at")), "left").drop("at")
