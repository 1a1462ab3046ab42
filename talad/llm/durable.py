"""Cut a plan's lineage with files that outlive executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from talad.sources.outputs import shared_folder


def durable(frame: DataFrame) -> DataFrame:
    """Compute `frame` once and read it back from a checkpoint in the shared folder."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame) -> DataFrame:
    """Write `frame` as a new Parquet table in the shared folder and read that."""
    path = f"{shared_folder(frame.sparkSession)}/table-{uuid.uuid4()}"
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
