"""Row numbers of large groups and requests that arrive late."""

import datetime as dt

from pyspark.sql import functions as F

from talad.operators.ordinals import ordinal_within
from talad.sources.sheets import activity_id_ms


def test_large_groups_are_numbered_without_gaps(spark):
    rows = spark.range(2_000_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("x"), "id")
    numbered = ordinal_within(rows, ["g"], [F.col("x"), F.col("id")])
    for row in numbered.groupBy("g").agg(F.min("rank").alias("a"), F.max("rank").alias("b"), F.count_distinct("rank").alias("n"), F.count("*").alias("m")).collect():
        assert row["a"] == 1 and row["b"] == row["n"] == row["m"]


def test_ids_are_read_whole(spark):
    ids = spark.createDataFrame([("AC1760000000000",), ("AC" + "0" * 40 + "17",), ("AC17x",)], "id string")
    assert [r[0] for r in ids.select(activity_id_ms(F.col("id"))).collect()] == [1760000000000, 17, None]
