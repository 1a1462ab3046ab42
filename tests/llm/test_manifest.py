import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from talad.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes, arity):
    """Root of a list of digests, and the steps from each of them to it."""
    steps, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            slot = place % arity
            run = nodes[place - slot : place - slot + arity]
            steps[leaf].append((slot, run[:slot] + run[slot + 1 :]))
            places[leaf] = place // arity
        nodes = [digest(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0], steps


def plain_manifest(rows, arity):
    trees = defaultdict(list)
    for tree, key, leaf in rows:
        trees[tree].append((key is not None, key or 0, leaf))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    grown = [plain_tree([leaf for *_, leaf in sorted(trees[name])], arity) for name in names]
    root, tops = plain_tree([subroot for subroot, _ in grown], arity)
    return sorted(
        (repr(name), leaf, subroot, root, own + top)
        for name, (subroot, steps), top in zip(names, grown, tops, strict=True)
        for (*_, leaf), own in zip(sorted(trees[name]), steps, strict=True)
    )


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_proofs_equal_a_plain_tree(spark, arity):
    sizes = {None: 4, "": 1, "a": 28, "é": 3, "z": 9, "Z": 10}
    rows = [(tree, i, digest(str(tree), str(i))) for tree, size in sizes.items() for i in range(size)]
    rows += [("a", None, digest("x")), ("a", 3, digest("y")), ("a", 3, digest("y"))]
    frame = spark.createDataFrame(rows, "tree string, key long, leaf string").repartition(5).withColumn("root", F.lit("own"))
    found = manifest.manifest(frame, arity).withColumn("folded", manifest.fold(F.col("row.leaf"), F.col("proof"))).collect()
    got = [(repr(r["row"]["tree"]), r["row"]["leaf"], r["subroot"], r["root"], [(s["slot"], s["siblings"]) for s in r["proof"]]) for r in found]
    assert sorted(got) == plain_manifest(rows, arity)
    assert all(r["folded"] == r["root"] and r["row"]["root"] == "own" for r in found)


def test_one_row_and_no_row(spark):
    frame = spark.createDataFrame([("a", 1, "leaf")], "tree string, key long, leaf string")
    row = manifest.manifest(frame).first()
    assert (row["subroot"], row["root"], row["proof"]) == ("leaf", "leaf", [])
    assert manifest.manifest(frame.limit(0)).count() == 0


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.createDataFrame([("s", i, f"line {i}\nline" if i else None) for i in range(7)], "tree string, key long, text string")
    rows = docs.withColumn("leaf", manifest.leaf_digest(F.col("key"), F.col("text")))
    seen = manifest.leaf_digest(F.col("row.key"), F.replace("row.text", F.lit("\n"), F.lit("")))
    found = manifest.manifest(rows).select("row.key", (manifest.fold(seen, F.col("proof")) == F.col("root")).alias("same")).collect()
    assert {r["key"]: r["same"] for r in found} == {i: i == 0 for i in range(7)}


def test_leaves_tell_values_apart(spark):
    pairs = [("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("", None), (None, ""), ("é", "")]
    frame = spark.createDataFrame(pairs, "a string, b string").select(manifest.leaf_digest(F.col("a"), F.col("b")).alias("leaf"))
    leaves = [r["leaf"] for r in frame.collect()]
    assert len(set(leaves)) == len(pairs)
    assert leaves[0] == digest("2:ab1:c") and leaves[3] == digest("1:--") and leaves[6] == digest("2:é0:")
