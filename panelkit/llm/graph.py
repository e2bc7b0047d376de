"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.sources.workspace import brief_shuffles, ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """``(id, root)`` for every node of ``edges(a, b)``; the root is the component's smallest id.

    Alternating large-star and small-star steps: each node links its larger
    neighbours, then its smaller ones, to the smallest neighbour.  The number
    of steps grows with the logarithm of the longest chain.  A node's links
    are joined with its minimum, never gathered, so a node may have any
    number of links.  Each step's links are checkpointed.  Edges with a null
    end are left out.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    with brief_shuffles(edges.sparkSession):
        links = edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        links, before = links.distinct().checkpoint(), None
        while (state := links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()) != before:
            before = state
            both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
            nearest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
            large = both.join(nearest, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
            nearest = large.groupBy("hi").agg(F.min("lo").alias("m"))
            small = large.join(nearest, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            links = small.union(nearest).distinct().checkpoint()
    return links.select(F.col("hi").alias("id"), F.col("lo").alias("root")).union(links.select("lo", "lo").distinct())
