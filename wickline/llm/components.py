"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``; self-links, repeats and nulls
    don't matter.  Returns ``node`` and ``component`` for every node that is
    not the smallest of its component.  Nodes without links are not listed.

    Links are replaced round by round with links to the smallest neighbour:
    first for all larger neighbours of each node, then for all smaller ones.
    Every component so shrinks to a star around its smallest node in a few
    rounds, also if it is a long chain.  Each round is a minimum per node and
    a join; no task ever holds a component.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    edges, before = edges.checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u")
                 .select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
                 .select(F.col("e.v").alias("u"), F.col("e.m").alias("v")).where("u != v").distinct())
        edges = small.checkpoint()
