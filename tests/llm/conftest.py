import pytest


@pytest.fixture
def rows(spark):
    """A documents table of (doc_id, text) pairs, with columns whose names operators might use themselves."""

    def make(pairs):
        from pyspark.sql import functions as F

        frame = spark.createDataFrame(pairs, "doc_id long, text string")
        return frame.withColumn("score", F.lit("own")).withColumn("grp", F.lit(1)).withColumn("spans", F.lit("own"))

    return make
