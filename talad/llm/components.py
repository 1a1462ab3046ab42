"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talad.llm.durable import durable


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Map every node of `edges` (src, dst) to the smallest node it can reach: node, component.

    Alternates large-star and small-star steps: each node points its larger neighbours, then its
    smaller ones, at the smallest node it knows. A step keeps at most as many edges as there were, minima are
    pre-aggregated before the shuffle, and the number of rounds grows with the logarithm of the
    longest path. Ends when an edge table repeats; raises if `max_rounds` do not suffice.
    """
    edges = durable(edges.where("src <> dst").selectExpr("greatest(src, dst) src", "least(src, dst) dst").distinct())
    state = None
    for _ in range(max_rounds):
        both = edges.union(edges.select("dst", "src"))
        lowest = both.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
        large = both.join(lowest, "src").where("dst > src and dst <> low").selectExpr("dst src", "low dst").distinct()
        lowest = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = large.join(lowest, "src")
        edges = durable(
            small.where("dst <> low").selectExpr("dst src", "low dst").union(lowest.selectExpr("src", "low dst")).distinct()
        )
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if found == state:
            nodes = edges.selectExpr("src node", "dst component")
            return nodes.union(edges.selectExpr("dst", "dst").distinct())
        state = found
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
