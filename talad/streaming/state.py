"""Starting streams that keep keyed state, and reading what they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_updates(updates: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Write each micro-batch of a stateful stream to its own folder until all that has arrived is read.

    The folder is named by the batch and overwritten if the batch runs again, so a restart repeats nothing.
    """
    spark, store = updates.sparkSession, "spark.sql.streaming.stateStore.providerClass"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch={batch_id:09d}")

    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch)
    before = spark.conf.get(store)
    spark.conf.set(store, STATE_STORE)
    try:
        return writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    finally:
        spark.conf.set(store, before)


def read_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/updates")


def latest_updates(updates: DataFrame, *keys: str) -> DataFrame:
    """The last update of each key; a batch holds at most one."""
    last = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return updates.withColumn("_n", F.row_number().over(last)).filter("_n = 1").drop("_n", "batch")
