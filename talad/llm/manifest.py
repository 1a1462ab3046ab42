"""Merkle manifest of a dataset: one digest that vouches for every row, and a proof for each row.

Rows form one tree per group, such as a source, and the groups' roots form a tree on top. A level is a table of
nodes. Each node finds the others of its run by joining the level with itself on their computed places (an XOR if runs have
two nodes, the place shifted by slots otherwise), and the first node of each run then writes the parent. No run, group or level
is ever held by one task, and a level has a fraction of the rows of the one below.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talad.llm.durable import written
from talad.operators.ordinals import global_ordinal

PROOF = "array<struct<slot:int,siblings:array<string>>>"


def digest(parts: Column) -> Column:
    """Lowercase hex SHA-256 of an array of texts, one behind the other."""
    return F.sha2(F.array_join(parts, ""), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values; each is written with its length, so that no two rows read the same, and null apart."""
    texts = [value.cast("string") for value in values]
    return digest(F.array(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""

    def parent(node: Column, step: Column) -> Column:
        before = F.slice(step["siblings"], F.lit(1), step["slot"])
        after = F.slice(step["siblings"], step["slot"] + 1, F.size(step["siblings"]))
        return digest(F.concat(before, F.array(node), after))

    return F.aggregate(proof, leaf, parent)


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf's level to the root's."""
    return digest(F.flatten(F.transform(proof, lambda step: step["siblings"])))


def manifest(rows: DataFrame, arity: int = 3) -> DataFrame:
    """Prove every row: row (all columns of the input), subroot, root and proof.

    A proof has a step per level: the node's slot in its run and its siblings. `rows` has the columns tree (the row's group),
    key (its place in the group, ascending) and leaf (its digest); it may have any others. A run has up to `arity` nodes.
    Trees are ordered by name. Null trees and keys come first; rows with equal keys are ordered by leaf, and equal rows get
    proofs of their own; a tree of one row has that row's leaf as its root. An empty table stays empty.
    """
    carried = F.struct(*[name for name in rows.columns if name not in ("tree", "leaf")]).alias("row")
    leaves = _placed(rows.select("tree", F.col("leaf").alias("node"), carried), [F.col("row.key").asc_nulls_first(), F.col("node")])
    levels = _grow(leaves, arity)
    subroots = reduce(DataFrame.unionByName, [_finished(level) for level in levels])
    one_tree = subroots.select(F.lit("").alias("tree"), "node", F.struct("tree").alias("row"))
    top_levels = _grow(_placed(one_tree, [F.col("row.tree").asc_nulls_first()]), arity)
    root = _finished(top_levels[-1]).select("tree", F.lit("").alias("subroot"), F.col("node").alias("root"))
    above = _descend(top_levels, root.withColumn("proof", F.array().cast(PROOF)))
    proven = _descend(levels, written(above.select("row.tree", F.col("node").alias("subroot"), "root", "proof")))
    own = {"tree": F.col("tree"), "leaf": F.col("node")}
    row = F.struct(*[own.get(name, F.col("row")[name]).alias(name) for name in rows.columns])
    return proven.select(row.alias("row"), "subroot", "root", "proof")


def _placed(nodes: DataFrame, order: list[Column]) -> DataFrame:
    """Add place (from 0, within the tree) and width (nodes of the tree)."""
    numbered = global_ordinal(nodes, [F.col("tree").asc_nulls_first(), *order], "place")
    trees = numbered.groupBy(F.col("tree").alias("own")).agg(F.min("place").alias("first"), F.count("*").alias("width"))
    placed = numbered.join(trees, F.col("tree").eqNullSafe(F.col("own")))
    return placed.withColumn("place", F.col("place") - F.col("first")).drop("own", "first")


def _grow(nodes: DataFrame, arity: int) -> list[DataFrame]:
    """All levels of the trees from `nodes` up, each with the siblings of its nodes."""
    levels = []
    while True:
        level = written(_with_siblings(nodes, arity))
        levels.append(level)
        if level.where("width > 1").isEmpty():
            return levels
        run = F.concat(F.array("node"), F.col("siblings"))
        nodes = level.where("width > 1 and slot = 0").select(
            "tree", digest(run).alias("node"), F.col("run").alias("place"), F.ceil(F.col("width") / arity).alias("width")
        )


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add run, slot (place in the run) and siblings (the run's other nodes, in order)."""
    slot = F.col("place") % arity
    found = nodes.withColumn("run", F.floor(F.col("place") / arity)).withColumn("slot", slot.cast("int"))
    others = []
    for shift in range(1, arity):
        place = F.col("place").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("place") - slot + (slot + shift) % arity
        other = nodes.select(F.col("tree").alias("its_tree"), F.col("place").alias("its_place"), F.col("node").alias(f"node_{shift}"))
        at = F.col("tree").eqNullSafe(F.col("its_tree")) & (place == F.col("its_place"))
        found = found.join(other, at, "left").drop("its_tree", "its_place")
        others.append(F.struct(((F.col("slot") + shift) % arity).alias("slot"), F.col(f"node_{shift}").alias("node")))
    present = F.filter(F.array_sort(F.array(*others)), lambda other: other["node"].isNotNull())
    siblings = F.transform(present, lambda other: other["node"])
    return found.withColumn("siblings", siblings).drop(*[f"node_{shift}" for shift in range(1, arity)])


def _finished(level: DataFrame) -> DataFrame:
    """Roots of the trees that end at a level."""
    return level.where("width = 1").select("tree", "node")


def _descend(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Hand subroot, root and proof from the `roots` of the trees down to the nodes of the lowest level."""
    above = None
    for level in reversed(levels):
        known = roots.select(F.col("tree").alias("its_tree"), "subroot", "root", "proof")
        ends = level.where("width = 1").join(known, F.col("tree").eqNullSafe(F.col("its_tree"))).drop("its_tree")
        if above is not None:
            parents = above.select(F.col("tree").alias("its_tree"), F.col("place").alias("its_place"), "subroot", "root", "proof")
            at = F.col("tree").eqNullSafe(F.col("its_tree")) & (F.col("run") == F.col("its_place"))
            step = F.array(F.struct("slot", "siblings")).cast(PROOF)
            inner = level.where("width > 1").join(parents, at).drop("its_tree", "its_place")
            ends = ends.unionByName(inner.withColumn("proof", F.concat(step, "proof")))
        above = ends
    return above
