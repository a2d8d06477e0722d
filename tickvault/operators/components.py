"""Connected components of a graph of any diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.session import checkpoint_root


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Each linked node's smallest reachable node: ``edges`` (``a``, ``b``) to ``node, component``.

    Every round points the neighbours of a node at the smallest of them, first
    those above the node and then those below it, until each component is a
    star around its smallest node.  Rounds grow with the logarithm of the longest
    chain.  Minima are combined before the shuffle, so a node may have any number
    of neighbours.  Edges with a null end or from a node to itself do not count.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links, before = links.distinct().checkpoint(), None
    while True:
        digest = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if digest == before:
            return (
                links.select(F.col("high").alias("node"), F.col("low").alias("component"))
                .union(links.select("low", "low")).distinct()
            )
        before = digest
        near = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
        least = near.groupBy("node").agg(F.min("other").alias("least"))
        up = (
            near.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
        )
        least = up.groupBy("high").agg(F.min("low").alias("least"))
        down = up.join(least, "high")
        links = (
            down.select("high", F.col("least").alias("low"))
            .union(down.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low")))
            .distinct().checkpoint()
        )
