"""SpotSigs document fingerprints: short chains of content words that follow common words.

Common words stand evenly in running text but hardly in menus and lists, so the chains after them mark what a
document says. Only column functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talad.llm.columns import with_value

#: Common words of English, German, French and Spanish, after which a chain begins.
COMMON = (
    "the of and to in that is was for it with as be on not he by are this at from but have an they which or we a i "
    "der die und das den von zu mit sich des auf ist im dem nicht ein eine als auch es an werden aus er hat dass "
    "le la les de des du et un une en est que qui dans pour pas au sur ne se plus par ce avec sont il ou mais "
    "el los las y del se una por con no su para al lo como más o pero sus"
)
CHAIN_WORDS = 2
#: With fewer common words than one in so many, a text is in another language or a list, and each of its words begins a chain.
SPARSE = 20


def fingerprint(text: Column) -> Column:
    """The text's set of chains, as sorted 8-digit hexadecimal hashes joined into one string.

    Case and marks around words do not count. The start of the text counts as a common word. Where common words are
    rare, every word begins a chain, so that the whole text counts. A text without any chain gets its own hash. Null counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    common = sorted(set(COMMON.split()))
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def chains(runs: Column) -> Column:
        # A run of other words begins after a common word; its chain may go on into the next run.
        following = F.transform(runs, lambda run, i: F.concat(run, F.coalesce(F.get(runs, i + 1), F.lit(""))))
        return F.filter(F.transform(following, lambda c: F.substring_index(c, " ", CHAIN_WORDS)), lambda c: c != "")

    def spread(words: Column) -> Column:
        marked = F.transform(words, lambda w: F.when(w.isin(common), "^ ").otherwise(F.concat(w, F.lit(" "))))
        runs = F.split(F.array_join(marked, ""), r"(?:\^ )+")
        every = F.transform(words, lambda w, i: F.array_join(F.slice(words, i + 1, CHAIN_WORDS), " "))
        sparse = F.size(F.filter(words, lambda w: w.isin(common))) * SPARSE < F.size(words)
        return F.when(sparse, every).otherwise(with_value(runs, chains))

    found = with_value(with_value(words, spread), lambda c: F.when(F.size(c) > 0, c).otherwise(F.array(text)))
    hashes = F.transform(found, lambda c: F.lpad(F.lower(F.hex(F.xxhash64(c).bitwiseAND(0xFFFFFFFF))), 8, "0"))
    return F.array_join(F.array_sort(F.array_distinct(hashes)), "")


def chain_set(print_: Column) -> Column:
    """The hashes of a fingerprint."""
    return F.regexp_extract_all(print_, F.lit(".{8}"), F.lit(0))


def likeness(left: Column, right: Column, at_least: float = 0.0) -> Column:
    """Jaccard likeness of two fingerprints, 0 to 1.

    Sets whose sizes alone rule out `at_least` are not compared and count as 0.
    """
    small, large = F.least(F.length(left), F.length(right)), F.greatest(F.length(left), F.length(right))
    shared = F.size(F.array_intersect(chain_set(left), chain_set(right)))
    value = with_value(shared, lambda n: n / ((F.length(left) + F.length(right)) / 8 - n))
    return F.when(left == right, 1.0).when(small < at_least * large, 0.0).otherwise(value)


def add_fingerprint(docs: DataFrame, text_column: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add every whole text's fingerprint as column `name`; equal texts have equal fingerprints."""
    return docs.withColumn(name, fingerprint(F.col(text_column)))


def text_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per fingerprint: class_id (the smallest id that has it; null if none has an id), fingerprint, members."""
    found = add_fingerprint(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")))
    return found.groupBy("fingerprint").agg(F.min("id").alias("class_id"), F.count("*").alias("members"))


def similar_classes(classes: DataFrame, at_least: float = 0.8) -> DataFrame:
    """All pairs of fingerprints with a Jaccard likeness of `at_least`: left, right (the fingerprints), likeness.

    Takes the rows of `text_classes`, so copies are compared once. Sets are partitioned by length so that similar ones lie in the same or in
    neighbouring partitions. Similar sets share one of their rarest chains, as they differ in too few to miss them all, so
    only those few chains are join keys, and no common chain ever brings sets together. Pairs whose lengths differ too much are
    dropped before the sets are compared. Every pair is found; an empty table gives none.
    """
    size = F.length("fingerprint") / 8
    prints = classes.select("fingerprint", size.alias("size"), F.explode(chain_set(F.col("fingerprint"))).alias("chain"))
    rarity = prints.groupBy("chain").agg(F.count("*").alias("sets"))
    chains = prints.join(rarity, "chain").groupBy("fingerprint", "size").agg(F.array_sort(F.collect_list(F.struct("sets", "chain"))).alias("chains"))
    # Rounding must not make a key too few or move a length over two borders.
    least = at_least - 1e-9
    few = (F.col("size") - F.ceil(F.col("size") * least) + 1).cast("int")
    part = F.floor(F.log("size") / -math.log(least * 0.999)) if least < 1 else F.col("size").cast("long")
    keys = chains.select("fingerprint", "size", part.alias("part"), F.explode(F.slice("chains", F.lit(1), few)).alias("key"))
    small = keys.select(F.col("fingerprint").alias("left"), F.col("size").alias("left_size"), "key.chain", F.explode(F.array("part", F.col("part") + 1)).alias("part"))
    large = keys.select(F.col("fingerprint").alias("right"), F.col("size").alias("right_size"), "key.chain", "part")
    ordered = F.struct("left_size", "left") < F.struct("right_size", "right")
    pairs = small.join(large, ["chain", "part"]).where(ordered & (F.col("left_size") >= F.col("right_size") * least)).select("left", "right").distinct()
    return pairs.withColumn("likeness", likeness(F.col("left"), F.col("right"), least)).where(F.col("likeness") >= least)
