"""Distributed row numbering.

``row_number()`` over a window without a partition, or partitioned by a hot key
such as the flagship market, sends every row to one task. These helpers number
rows after a range-partitioned sort instead: each partition counts its rows,
the (small) per-partition counts become offsets, and a row's ordinal is its
partition offset plus its position inside the partition. Only the count table,
one row per partition, is combined in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from talad.sources.outputs import shared_folder

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def stable(df: DataFrame) -> DataFrame:
    """Write the frame once and read that, so that every later read sees the same partitions.

    Without it the sort behind each read could sample other range borders, and numbers would clash.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def global_ordinal(df: DataFrame, order: list[Column], name: str = "ordinal", num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (include a unique key) for a deterministic result.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    sorted_df = stable(sorted_df.withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _POS_BITS)
    sorted_df = sorted_df.withColumn("_part", part).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_part"), _POS_BITS))
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_part", "_off")
    return (
        sorted_df.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_off") + F.col("_pos") + 1)
        .drop("_mid", "_part", "_pos", "_off")
    )


def ordinal_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based position of each row within its ``keys`` group, in ``order``.

    Works for groups of any size: the global ordinal is computed on a range
    partitioning over (keys, order), then shifted by the first ordinal of the group.
    """
    full_order = [F.col(k).asc_nulls_first() for k in keys] + order
    numbered = global_ordinal(df, full_order, "_g")
    firsts = numbered.groupBy(*keys).agg(F.min("_g").alias("_g0")).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_g0")
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    out = numbered.join(firsts, cond)
    out = out.withColumn(name, F.col("_g") - F.col("_g0") + 1)
    return out.drop("_g", "_g0", *[f"_k{i}" for i in range(len(keys))])


def next_ids(rows: DataFrame, order: list[str], table: DataFrame) -> DataFrame:
    """Add ``new_id``: numbers after the table's highest id, in the given order."""
    highest = table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_highest"))
    numbered = global_ordinal(rows, [F.col(c) for c in order], "_n").join(F.broadcast(highest))
    return numbered.withColumn("new_id", F.col("_highest") + F.col("_n")).drop("_highest", "_n")
