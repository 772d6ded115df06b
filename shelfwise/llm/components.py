"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfwise.llm.rows import settle


def _roots(up: DataFrame) -> DataFrame:
    """Follow ``node -> up`` pointers to their ends by doubling the step each time."""
    while True:
        ahead = up.select(F.col("node").alias("up"), F.col("up").alias("further"))
        longer = settle(up.join(ahead, "up", "left").select(
            "node", F.coalesce("further", "up").alias("up"), (F.col("further") != F.col("up")).alias("moved")))
        up = longer.select("node", "up")
        if longer.where("moved").isEmpty():
            return up


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; root is the smallest node reachable.

    Each round points every node at its smallest neighbour, follows the pointers to their
    ends and keeps only links between different ends. Every round at least halves the number
    of nodes still linked, so the rounds grow with the logarithm of the longest chain. Minima are
    combined before each shuffle, so a node with very many links is no bottleneck.
    """
    links = settle(links.select("a", "b").where("a != b").distinct())
    found = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = _roots(settle(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                           .select("node", F.least("node", "low").alias("up"))))
        if found is None:
            found = up
        else:
            found = settle(found.join(up.select(F.col("node").alias("up"), F.col("up").alias("further")), "up", "left")
                           .select("node", F.coalesce("further", "up").alias("up")))
        links = settle(
            links.join(up.select(F.col("node").alias("a"), F.col("up").alias("ua")), "a")
            .join(up.select(F.col("node").alias("b"), F.col("up").alias("ub")), "b")
            .select(F.col("ua").alias("a"), F.col("ub").alias("b")).where("a != b").distinct())
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return found.select("node", F.col("up").alias("root"))
