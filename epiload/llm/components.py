"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiload.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``, no nulls).

    Alternates large-star and small-star steps: each node's neighbours are
    linked to the smallest of them instead, which keeps the graph connected and
    makes every component a star after a number of rounds that grows with the
    logarithm of its width.  Minima are combined before they are shuffled, and
    joins split skewed nodes, so hubs are no hot keys.
    """
    def star(pairs: DataFrame, keep_larger_only: bool) -> DataFrame:
        """Link the neighbours ``v`` of each ``u`` to the smallest node among them and ``u``."""
        least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        linked = pairs.join(least, "u")
        links = linked.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")) if keep_larger_only else \
            linked.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
        return links.where("a <> b").distinct()

    current = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        # rows and a sum of hashes tell whether a round has changed anything
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
        both = current.select(F.col("a").alias("u"), F.col("b").alias("v")).union(current.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = star(both, True)
        current = stored(star(large.select(F.col("a").alias("u"), F.col("b").alias("v")), False), "components")
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
