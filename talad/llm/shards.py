"""Exchange of packed keys between groups of documents and shards of a corpus-wide index.

A group of documents asks about many keys at once. Its sorted, distinct keys are cut by value into one block per
shard, and each shard sees the blocks of all groups, so it can answer with what holds for the whole corpus.
Blocks are byte strings: a block costs one row however many keys it has, a key that fills the corpus comes once from each
group, and the documents themselves are dealt out only once for all rounds.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 6 << 20
BLOCK = "shard int, grp int, keys binary, data binary"
CODEC = "zstd"


def deal(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> tuple[DataFrame, int]:
    """Documents (doc_id, text) in groups of at most about `group_bytes` of text, and the number of groups.

    Adds grp; a null text becomes empty. There are at least as many groups as shuffle partitions. Spark deals the rows out
    once for all parts of a plan that read them.
    """
    at_least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce("text", F.lit(""))
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = max(int(total // group_bytes) + 1, at_least)
    group = F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("int")
    rows = docs.select(group.alias("grp"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    return rows.repartition("grp"), groups


def pack_array(values: np.ndarray) -> bytes:
    """Compressed bytes of an array of 8-byte or 4-byte numbers; equal high bytes of sorted keys take no room."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), CODEC, asbytes=True)


def unpack_array(data: bytes, dtype: type) -> np.ndarray:
    count, width = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    raw = pa.decompress(data[8:], count * width, CODEC, asbytes=True) if count else b""
    planes = np.frombuffer(raw, np.uint8).reshape(width, count)
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)


def blocks(
    group: int,
    keys: np.ndarray,
    data: np.ndarray,
    shards: int,
    every: bool = False,
    pack_keys: Callable[[np.ndarray], bytes] = pack_array,
) -> pa.Table:
    """Cut sorted distinct unsigned keys, with a value for each, into a block per shard; `every`: empty ones too."""
    edges = np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    rows = [(s, group, pack_keys(keys[a:b]), pack_array(data[a:b])) for s, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a or every]
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
    types = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["shard", "grp", "keys", "data"])


def answer(
    asked: DataFrame,
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
    kind: np.dtype,
    tally: Callable[[np.ndarray], list[float]] = lambda merged: [],
) -> DataFrame:
    """Answer every key of every block: (shard, grp, data, tally).

    `merge(data, starts)` gets the data that all groups sent for a shard's keys, sorted by key, and the places where a new
    key begins; it returns one value for each distinct key. A group gets the values of the keys that it sent,
    and the shard's `tally`, sums over the shard's distinct keys.
    """

    def run(key: tuple, table: pa.Table) -> pa.Table:
        parts = [unpack_array(k.as_py(), np.uint64) for k in table.column("keys")]
        sizes = np.cumsum([len(p) for p in parts])[:-1]
        data = np.concatenate([unpack_array(d.as_py(), kind) for d in table.column("data")])
        order, starts = runs_of(np.concatenate(parts))
        merged = merge(data[order], starts)
        back = np.empty(len(order), merged.dtype)
        back[order] = np.repeat(merged, np.diff(np.append(starts, len(order))))
        found = np.split(back, sizes)
        packed = pa.array([pack_array(f) for f in found], pa.binary())
        sums = pa.array([tally(merged)] * len(packed), pa.list_(pa.float64()))
        return pa.table([table.column("shard"), table.column("grp"), packed, sums], names=["shard", "grp", "data", "tally"])

    return asked.groupBy("shard").applyInArrow(run, "shard int, grp int, data binary, tally array<double>")


def answers(table: pa.Table, dtype: type) -> np.ndarray:
    """All answers to a group, in the order of its sorted keys."""
    order = np.argsort(table.column("shard").to_numpy())
    parts = [unpack_array(table.column("data")[int(i)].as_py(), dtype) for i in order]
    return np.concatenate(parts) if parts else np.empty(0, dtype)


def runs_of(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order that sorts the keys, places in that order where a new key begins)."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(keys)])
