"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, group) for every node of the links (a, b); the group is its smallest node.

    Each round points every node at the smallest node it knows of, first from
    its larger neighbours and then from its smaller ones, until all links form
    stars.  Long chains halve with each round.  Rounds are stored, and a node
    with many links is reduced by partial aggregation.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("u"),
                                               F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m"))
        edges = both.join(low, "u").where("v > u").select(
            F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = saved(edges.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .unionByName(low.select("u", F.col("m").alias("v"))).distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("group")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("group")).distinct())
