"""Tables that jobs write: new folders below a given one, or below the session's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    It is the one in ``spark.checkpoint.dir``. Only a session that names none, such as a local test, gets a new
    temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """The name of a shared folder that does not exist yet."""
    return f"{shared_folder(spark)}/tables-{uuid.uuid4()}"


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str | None = None) -> dict[str, DataFrame]:
    """Write each table as ``<folder>/<name>.parquet`` and return what was written.

    The folder is ``out_dir``, which must not hold these tables yet, or a new shared one.
    """
    folder = out_dir or new_folder(spark)
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in tables}
