"""Connected sets of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from talad.operators.ordinals import stable


def connected_sets(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (a, b) to the smallest node that it can reach: node, root.

    In each round a node takes the smallest root among its neighbours, and then that root's own root, so that a long
    chain needs few rounds. No set is ever gathered in one task.
    """
    both = stable(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = stable(both.select(F.col("a").alias("node")).distinct().withColumn("root", F.col("node")))
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("_near"))
        lower = roots.join(near, F.col("node") == F.col("a")).select("node", F.col("root").alias("_old"), F.least("root", "_near").alias("_new"))
        above = roots.select(F.col("node").alias("_new"), F.col("root").alias("_above"))
        lower = stable(lower.join(above, "_new").select("node", "_old", F.least("_new", "_above").alias("root")))
        roots = lower.select("node", "root")
        if lower.filter("_old <> root").isEmpty():
            return roots
