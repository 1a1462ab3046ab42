"""Jobs over a folder of tables: each reads `<folder>/<table>.parquet` and returns one row per document, page or piece."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talad.llm import decontaminate, language_model, main_text, manifest, packing, private_data, quality, repeats
from talad.llm import sentence_pieces, simhash, tokenizer_alignment
from talad.llm.durable import written

#: Documents held out from learning have this remainder of their id's checksum.
QUALITY_FOLDS, QUALITY_HELD_OUT = 4, 2
GOOD_QUALITY = 0.7
#: Strings that the byte-level vocabulary reads as one token of their own.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold for holding out, from the checksum of its id written as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def vocabulary_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, with counts by format."""
    found = private_data.find_private_data(table(spark, folder, "documents").select("doc_id", "text"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base_spans"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Learn quality from the labelled documents that are not held out."""
    learnt = labels.where(fold(F.col("doc_id"), QUALITY_FOLDS) != QUALITY_HELD_OUT)
    return quality.train_on_sample(docs, learnt.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document and whether it is good enough."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(docs, table(spark, folder, "labels")))
    held_out = (fold(F.col("doc_id"), QUALITY_FOLDS) == QUALITY_HELD_OUT).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed_documents(table(spark, folder, "documents"))


def packed_documents(docs: DataFrame) -> DataFrame:
    """Pieces of documents that the byte-level vocabulary encodes."""
    return packed_pieces(packing.pack(docs, vocabulary_file(), special=SPECIAL_TOKENS))


def packed_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum in place of their ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item and the length of the passage."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    pages = main_text.extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of each document and the smallest document id of its group."""
    groups = simhash.near_duplicate_documents(table(spark, folder, "documents"))
    written = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", written.alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and a digest of what is left."""
    found = repeats.repeated_spans(table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    spans = F.size("spans").cast("long").alias("n_spans")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), spans, F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model of nine tenths of the corpus."""
    held_out = fold(F.col("doc_id"), 10) == 0
    scores = language_model.score_documents(table(spark, folder, "documents"), "crc32(cast(cast(doc_id as string) as binary)) % 10 <> 0")
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and a digest of the text that they decode to."""
    model = vocabulary_file(PIECE_MODEL)
    decoded = sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(table(spark, folder, "documents"), model), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Where two tokenizers' tokens end together in each document, and how common the tokens that meet there are."""
    files = vocabulary_file(), vocabulary_file(PIECE_MODEL)
    aligned = tokenizer_alignment.align_tokens(table(spark, folder, "documents"), *files)
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    counted = tokenizer_alignment.count_links(written(aligned.select("doc_id", "n_a", "n_b", "n_groups", groups, "links")), *files)
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of each document, its proof up to the dataset's root, and whether a changed text is found out.

    Half of the documents are checked as if they had lost their line breaks.
    """

    def leaf(text: Column) -> Column:
        return manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    changed = F.when(fold(F.col("doc_id"), 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    docs = table(spark, folder, "documents")
    leaves = leaf(F.col("text")).alias("leaf"), leaf(changed).alias("seen")
    rows = docs.select(F.col("source").alias("tree"), F.col("doc_id").alias("key"), *leaves)
    proven = manifest.manifest(rows).withColumn("folded_root", manifest.fold(F.col("row.seen"), F.col("proof")))
    return proven.select(
        F.col("row.key").alias("doc_id"),
        "row.leaf",
        "subroot",
        "root",
        manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
