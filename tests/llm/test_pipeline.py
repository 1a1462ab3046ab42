import random

import corpus_pipeline
from pyspark.sql import functions as F

WORDS = ["".join(random.Random(i).choices("abcdefghij", k=3 + i % 5)) for i in range(400)]


def prose(seed, n=80):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def write(spark, folder, documents, benchmark):
    docs = spark.createDataFrame(documents, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    docs.withColumns({"score": F.lit("own"), "spans": F.lit("own")}).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_every_stage_takes_effect(spark, tmp_path):
    """Made-up documents: a copy, a benchmark passage and an address, without any labels."""
    documents = [(1, prose(1)), (2, prose(1)), (3, prose(3) + " " + prose(9, 30)), (4, "write to ann@mail.example.com " + prose(4)), (5, None), (6, prose(6))]
    write(spark, str(tmp_path), documents, [(1, prose(9, 30))])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert set(kept) == {1, 4, 5, 6} and docs.columns == ["doc_id", "text", "n_chars", "score", "spans"]
    assert kept[4]["text"].startswith("write to <email> ") and kept[4]["n_chars"] == len(kept[4]["text"])
    assert kept[1]["text"] == prose(1) and {(r["score"], r["spans"]) for r in kept.values()} == {("own", "own")}
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} == set(kept)
    assert all(sum(r["length"] for r in pieces if r["doc_id"] == p["doc_id"]) == p["doc_tokens"] for p in pieces)


def test_empty_tables_give_no_sequences(spark, tmp_path):
    write(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
