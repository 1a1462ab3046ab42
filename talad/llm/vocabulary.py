"""Vocabulary files of tokenizers."""

from __future__ import annotations

from pyspark import Broadcast
from pyspark.sql import SparkSession


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """The bytes of a vocabulary file, read where the job starts and sent to all executors.

    Such a file has a few megabytes, whatever the size of the corpus.
    """
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())
