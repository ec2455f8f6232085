"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aula.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b: comparable ids) with its component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). A step links the neighbours of a node to
    the smallest of them; it aggregates only a minimum per node, so a hub's neighbours are
    never gathered. Returns (node, component), without nodes that have no edge to another.
    """
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        large = _relinked(both, "v > a")
        edges = stored(_relinked(large, "true", own=True), "edges")
        previous, state = state, _state(edges)
        if state == previous:
            break
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))


def _relinked(edges: DataFrame, keep: str, own: bool = False) -> DataFrame:
    """Link each neighbour of a node, and with ``own`` the node itself, to the smallest of all."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = edges.withColumnRenamed("b", "v").join(smallest, "a").filter(keep).select(F.col("v").alias("a"), F.col("m").alias("b"))
    if own:
        linked = linked.union(smallest.select("a", F.col("m").alias("b")))
    return linked.filter("a <> b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
