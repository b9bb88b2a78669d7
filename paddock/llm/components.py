"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import written


def components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of ``links(a, b)``; ``component`` is its smallest node.

    Each pass orders the nodes by a new hash and merges every node into its
    first neighbour, so a constant share of the nodes goes whatever the shape
    of the graph (a chain included). Only per-node minima are taken; no
    node's neighbours are ever gathered in one place. Links with a null end
    and links of a node to itself are ignored. A table without links gives
    an empty result.
    """
    edges = links.select("a", "b").where("a <> b")
    placed: DataFrame | None = None
    for turn in range(64):
        both = edges.union(edges.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("h"), F.col(c).alias("n"))
        into = written(
            both.groupBy("a").agg(F.min(order("b")).alias("other"))
            .select(F.col("a").alias("node"), F.least(order("a"), F.col("other"))["n"].alias("into")),
            "merged-nodes",
        )
        if into.isEmpty():
            break
        placed = into if placed is None else written(
            placed.join(into.select(F.col("node").alias("into"), F.col("into").alias("next")), "into", "left")
            .select("node", F.coalesce("next", "into").alias("into")),
            "placed-nodes",
        )
        ends = lambda c: into.select(F.col("node").alias(c), F.col("into").alias(f"{c}_into"))
        edges = written(
            edges.join(ends("a"), "a").join(ends("b"), "b").where("a_into <> b_into")
            .select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b")).distinct(),
            "merged-links",
        )
    if placed is None:
        return into.select("node", F.col("into").alias("component"))
    smallest = placed.groupBy("into").agg(F.min("node").alias("component"))
    return placed.join(smallest, "into").select("node", "component")
