"""From raw documents to training sequences: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talad.llm import decontaminate, jobs, private_data, quality, simhash
from talad.llm.durable import written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. A missing text is judged as an empty one."""
    model = jobs.quality_model(docs, jobs.table(spark, sf_dir, "labels"))
    name = "_".join(["quality", *docs.columns])  # no column of the documents has this name
    return quality.score_quality(docs, model, name).where(F.col(name) >= jobs.GOOD_QUALITY).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    return simhash.one_per_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    return decontaminate.without_leaks(docs, jobs.table(spark, sf_dir, "benchmark"))


def hide_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind; a column n_chars follows the new text."""
    hidden = private_data.redact(private_data.find_private_data(docs.select("text", F.struct("*").alias("row"))))
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return hidden.select(*[new.get(f.name, F.col("row")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return jobs.packed_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_leaks),
    ("private_data", hide_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; between stages the documents are written and read again."""
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
