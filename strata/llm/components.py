"""Distributed union-find: the connected components of a table of links.

Every link ends up pointing from a node to the smallest node of its component. Each round
makes two passes: every node hands the smallest node it knows first to its larger neighbours,
then to its smaller ones. Paths shorten by a factor in each round, so long chains
take a logarithmic number of rounds. A node with very many links is pre-aggregated by
its minimum and never collects its neighbours in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root, release_shuffles


def _pass_on(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node to the smallest one it knows."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    known = down.union(down.select("b", "a")) if larger else down
    least = known.groupBy("a").agg(F.min("b").alias("_least")).select(
        "a", F.least("a", "_least").alias("_least"))
    joined = known.join(least, "a")
    if larger:
        out = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"),
                                                            F.col("_least").alias("b"))
    else:
        out = joined.select("b", "_least").union(least.select("a", "_least")).toDF("a", "b")
    return out.filter(F.col("a") != F.col("b")).distinct()


def union_find(links: DataFrame) -> DataFrame:
    """(node, root) for every node that is linked to a smaller one, from links (a, b).

    ``root`` is the smallest node of the component. Nodes that are their own root have no row.
    The links are checkpointed at the start and once a round, so whatever makes them runs once.
    """
    checkpoint_root(links.sparkSession)
    links, state = links.checkpoint(), None
    release_shuffles(links.sparkSession)
    while True:
        links = _pass_on(_pass_on(links, larger=True), larger=False).checkpoint()
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
