"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b: longs that are hash values).

    Each round merges every node into the smallest of itself and its neighbours and
    keeps only the links between merged nodes. As ids are hash values, a constant
    share of the nodes disappears per round however long the chains are. Aggregates
    combine before they shuffle, and joins meet one row per node, so a node with very
    many links is no single task's work. `component` is a node of the component.
    """
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = stored(links, "links")
    labels = None
    while labels is None or not links.isEmpty():
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        parents = stored(ends.groupBy(F.col("e.a").alias("node")).agg(F.least(F.col("node"), F.min("e.b")).alias("component")), "parents")
        if labels is None:
            labels = parents
        else:
            above = parents.select(F.col("node").alias("component"), F.col("component").alias("above"))
            labels = stored(labels.join(above, "component", "left").select("node", F.coalesce("above", "component").alias("component")), "labels")
        to_a = parents.select(F.col("node").alias("a"), F.col("component").alias("x"))
        to_b = parents.select(F.col("node").alias("b"), F.col("component").alias("y"))
        merged = links.join(to_a, "a").join(to_b, "b").where("x <> y")
        links = stored(merged.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    return labels
