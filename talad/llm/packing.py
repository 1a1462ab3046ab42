"""Harmonic packing of tokenised documents into training sequences.

A piece whose length lies just under `capacity / k` belongs to class k, and every sequence of that class
holds exactly k pieces. Classes need no knowledge of each other or of other workers, so each task
fills its own sequences in one pass over its documents and nothing is shuffled.
"""

from __future__ import annotations

import re
from base64 import b64decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talad.llm.arrow_text import text_slices
from talad.llm.vocabulary import broadcast_file

CACHE_WORDS = 1_000_000
OUTPUT_ROWS = 4096


#: How the vocabulary splits text into the parts that it merges bytes in.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordEncoder:
    """Byte-level BPE ids of texts, looked up word by word.

    `ranks` is the content of a file of base64 tokens and their ranks. The split rule never joins a space to what precedes
    it unless both are white space, so a word with its leading space always gets the same ids. Texts in which white
    space follows a space are encoded whole, as are those with one of the `special` strings, which get their own ids; without
    `special` such strings are ordinary text.
    """

    def __init__(self, ranks: bytes, special: dict[str, int] | None = None, most_words: int = CACHE_WORDS):
        from tiktoken import Encoding

        tokens = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens=special or {})
        self.whole = re.compile("|".join([r" \s", "\0", *map(re.escape, special or {})]))
        self.ids: dict[str, bytes] = {}
        self.most_words = most_words

    def _encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all", disallowed_special=()), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of a text."""
        if self.whole.search(text):
            return self._encode(text)
        words = text.replace(" ", "\0 ").split("\0")
        for word in set(words).difference(self.ids):
            self.ids[word] = self._encode(word)
        ids = b"".join(map(self.ids.__getitem__, words))
        if len(self.ids) > self.most_words:
            self.ids.clear()
        return ids


def piece_sizes(length: int, capacity: int, slack: float) -> Iterator[tuple[int, int]]:
    """(class, size) of the pieces a document of `length` ids is cut into.

    A length stays whole if k of them fill all but `slack` of a sequence; else a piece of exactly
    capacity / (k + 1) is cut off and the rest is classed again.
    """
    for _ in range(length // capacity):
        yield 1, capacity
    rest = length % capacity
    while rest:
        k = capacity // rest
        if capacity - k * rest <= slack * capacity:
            yield k, rest
            return
        size = capacity // (k + 1)
        yield k + 1, size
        rest -= size


def tail_lengths(total: int, capacity: int) -> list[int]:
    """Sequence lengths without padding for `total` ids: full ones, then powers of two."""
    rest = total % capacity
    return [capacity] * (total // capacity) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(
    docs: DataFrame,
    rank_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = 2048,
    end_id: int = 1,
    slack: float = 1 / 64,
    special: dict[str, int] | None = None,
) -> DataFrame:
    """Pack every document's ids, followed by `end_id`, into sequences of at most `capacity` ids.

    One row per piece: doc_id, start (ids of the document before it), length, ids (little-endian unsigned
    32-bit), doc_tokens, sequence_id, offset (place in the sequence, gapless from 0). What is left in
    half-filled sequences when a task ends is laid end to end and cut into full sequences and
    sequences whose length is a power of two. A null or empty text is the end id alone; repeated rows are
    packed separately; a null document id is kept; other columns are ignored. Strings in `special` get their own ids.
    """
    ranks = broadcast_file(docs.sparkSession, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(ranks.value, special)
        end = np.array([end_id], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 40
        waiting: dict[int, list[tuple]] = {}
        out: list[tuple] = []

        def close(pieces: list[tuple]) -> None:
            nonlocal next_id
            offset = 0
            for doc, start, ids, total in pieces:
                out.append((doc, start, len(ids) // 4, ids, total, next_id, offset))
                offset += len(ids) // 4
            next_id += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) if out else [[]] * len(schema)
            out.clear()
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        for batch in batches:
            for part in text_slices(batch, "text"):
                for doc, text in zip(part.column("id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = encoder.encode(text or "") + end
                    total, start = len(ids) // 4, 0
                    for k, size in piece_sizes(total, capacity, slack):
                        group = waiting.setdefault(k, [])
                        group.append((doc, start, ids[4 * start : 4 * (start + size)], total))
                        start += size
                        if len(group) == k:
                            close(waiting.pop(k))
                    if len(out) >= OUTPUT_ROWS:
                        yield flush()
        left = [piece for k in sorted(waiting) for piece in waiting[k]]
        for room in tail_lengths(sum(len(p[2]) // 4 for p in left), capacity):
            group = []
            while room:
                doc, start, ids, total = left.pop(0)
                group.append((doc, start, ids[: 4 * room], total))
                if len(ids) > 4 * room:
                    left.insert(0, (doc, start + room, ids[4 * room :], total))
                room -= len(group[-1][2]) // 4
            close(group)
        yield flush()

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = pa.schema(
        [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
        + [("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    )
    return source.mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
