"""SimHash near-duplicate groups found with pivot distance tables.

Fingerprints are hashed in tasks from word shingles. Two fingerprints that differ in few bits agree on
several of a few bit bands, so candidates meet by band combination; inside such a bucket
each fingerprint carries its Hamming distances to a table of pivots. By the triangle inequality a pair whose
distances to any pivot differ by more than the limit is too far apart, and only survivors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talad.llm.arrow_text import byte_rows, text_slices
from talad.llm.components import connected_components
from talad.llm.durable import durable

BITS = 64
#: With so many bands more than differing bits, as many bands are equal in a close pair.
EQUAL_BANDS = 3
PIVOTS = np.random.default_rng(BITS).integers(0, 2**64, 8, dtype=np.uint64)
#: Links held before they are reduced to one per node.
MOST_LINKS = 2_000_000


def shingle_hashes(text: bytes, size: int, seed: int = 42) -> list[int]:
    """XXH64 of every run of `size` words; of all words if there are fewer; none for no words."""
    import xxhash

    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(joined, seed)]
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-size].tolist()]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], seed) for a, b in zip(starts, (ends[size - 1 :] - 1).tolist(), strict=True)]


def majority_bits(hashes: list[int]) -> int:
    """The fingerprint whose bits are set in over half of the hashes."""
    if not hashes:
        return 0
    counts, values = np.zeros(BITS, np.int64), np.array(hashes, "<u8")
    for part in range(0, len(values), 1 << 16):
        bits = np.unpackbits(values[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(values), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3) -> DataFrame:
    """SimHash of every whole text: doc_id, fingerprint (the 64 bits as a signed long).

    A-Z are lower-cased and words are split at ASCII white space. Texts without words, null included, get 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = [majority_bits(shingle_hashes(t, shingle)) for t in byte_rows(part.column("text"))]
                values = np.array(found, np.uint64).view(np.int64)
                yield pa.record_batch([part.column("doc_id"), pa.array(values)], names=["doc_id", "fingerprint"])

    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return source.mapInArrow(run, "doc_id long, fingerprint long")


def _smallest_linked(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one link from each node to the smallest node it is linked to, directly or not."""
    nodes, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = np.split(place, 2)
    label = np.arange(len(nodes))
    while (label[a] != label[b]).any():
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def linked_in_buckets(
    bucket: np.ndarray, value: np.ndarray, node: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smaller node) that connect all fingerprints of a bucket within `limit` bits of each other.

    Rows are sorted by their distance to the first pivot, so a row's partners end where that distance grows by more
    than the limit; of the rest, a pair is dropped if its distances to any other pivot differ by more.
    """
    table = np.bitwise_count(value[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.lexsort((table[:, 0], bucket))
    bucket, value, node, table = bucket[order], value[order], node[order], table[order]
    left, right = node[:0], node[:0]
    active, step = np.arange(len(bucket)), 1
    while len(active := active[active + step < len(bucket)]):
        other = active + step
        near = (bucket[active] == bucket[other]) & (table[other, 0] - table[active, 0] <= limit)
        active, other = active[near], other[near]
        kept = np.abs(table[active] - table[other]).max(axis=1, initial=0) <= limit
        a, b = active[kept], other[kept]
        close = np.bitwise_count(value[a] ^ value[b]) <= limit
        left, right = np.concatenate([left, node[a[close]]]), np.concatenate([right, node[b[close]]])
        if len(left) > MOST_LINKS:
            left, right = _smallest_linked(left, right)
        step += 1
    return _smallest_linked(left, right)


def near_duplicates(prints: DataFrame, limit: int = 3) -> DataFrame:
    """Groups of fingerprints linked, directly or through others, at `limit` or fewer differing bits.

    Takes doc_id and fingerprint; returns doc_id, fingerprint, component_id, the smallest doc_id of the
    group. Equal fingerprints count once in the search, so copies cost nothing there. Rows without a
    document id join groups but never name one.
    """
    heads = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("head"))
    bands = np.array_split(np.arange(BITS), limit + EQUAL_BANDS)
    masks = [sum(1 << int(b) for band in chosen for b in band) for chosen in combinations(bands, EQUAL_BANDS)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    buckets = heads.where("head is not null").select(F.explode(keys).alias("bucket"), "fingerprint", "head")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[b.column(i).to_numpy() for i in range(3)] for b in batches]
        if rows:
            bucket, value, node = (np.concatenate(c) for c in zip(*rows, strict=True))
            found = linked_in_buckets(bucket, value.view(np.uint64), node, limit)
            yield pa.record_batch([pa.array(x) for x in found], names=["src", "dst"])

    links = buckets.repartition("bucket").mapInArrow(run, "src long, dst long")
    groups = connected_components(links)
    named = heads.join(groups, heads["head"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "head").alias("component_id")
    )
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(docs: DataFrame, shingle: int = 3, limit: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id of every document; see `fingerprints` and `near_duplicates`."""
    return near_duplicates(durable(fingerprints(docs, shingle=shingle)), limit)


def one_per_group(docs: DataFrame, shingle: int = 3, limit: int = 3) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, with all columns.

    Of repeated rows with that id one stays. Documents without an id cannot be told apart and all stay.
    """
    groups = near_duplicate_documents(docs, shingle, limit)
    heads = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(heads, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.where("doc_id is null"))
