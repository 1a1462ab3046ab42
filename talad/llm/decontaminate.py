"""Benchmark decontamination with spaced seeds.

A seed looks at a window of words through a fixed mask and ignores the masked positions, so a hash of
what it sees still meets after words were replaced there. Hits are checked by laying the benchmark item
over the document and counting equal words, which tolerates replaced words anywhere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talad.llm.arrow_text import text_slices
from talad.llm.words import BASE, word_hashes

#: 1: the word counts, 0: it may differ. Wherever a fifth of the words of a passage of 13 or more are replaced, a mask fits.
MASKS = ("11101111", "11010010111", "111110011", "1100100010111", "1110101011", "1111111")
MASKS_LEAST, MASKS_SHARE = 13, 0.8
BLOCK_BYTES = 32 << 20


def masks_for(words: int, least: int, share: float) -> tuple[str, ...]:
    """Masks of which one fits in every passage that counts, for an item of so many words.

    Short items and looser rules get the run of equal words that is left however the replaced words are placed.
    """
    if words >= least >= MASKS_LEAST and share >= MASKS_SHARE:
        return MASKS
    longest = least + (math.ceil(1 / (1 - share)) if share < 1 else 0)
    lengths = range(least, min(words, longest) + 1) if words >= least else [words]
    replaced = {n: int(n * (1 - share) + 1e-9) for n in lengths}
    return ("1" * max(1, min(-(-(n - m) // (m + 1)) for n, m in replaced.items())),)


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """A hash for each window of the mask's length, over the positions that count."""
    n = max(0, len(words) - len(mask) + 1)
    out = np.full(n, len(mask), np.uint64)
    for place, counts in enumerate(mask):
        if counts == "1":
            out = out * np.uint64(BASE) + words[place : place + n]
    return out


def _best_stretch(equal: np.ndarray, share: float) -> int:
    """Length of the longest stretch of which at least `share` is equal, as found by prefix sums."""
    score = np.concatenate([[0.0], np.cumsum(equal * 1.0 - share)])
    lowest = np.minimum.accumulate(score)
    ends = np.arange(len(score))
    first = np.searchsorted(-lowest, -(score + 1e-9))
    return int((ends - first).max(initial=0))


class SeedIndex:
    """Spaced-seed hashes of one block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], least: int, share: float):
        self.least, self.share = least, share
        self.ids = np.array([i for i, _ in items], np.int64)
        words, _, _, counts = word_hashes([(t or "").encode() for _, t in items])
        self.words, self.first = words, np.concatenate([[0], np.cumsum(counts)])
        owner = np.repeat(np.arange(len(items)), counts)
        masks = {n: masks_for(n, least, share) for n in set(counts.tolist()) - {0}}
        self.tables = {}
        for mask in sorted({m for own in masks.values() for m in own}):
            hashes = seed_hashes(words, mask)
            used = np.isin(counts, [n for n, own in masks.items() if mask in own])[owner[: len(hashes)]]
            places = np.flatnonzero(used & (owner[: len(hashes)] == owner[len(mask) - 1 :][: len(hashes)]))
            order = places[np.argsort(hashes[places], kind="stable")]
            self.tables[mask] = hashes[order], order
        self.owner = owner

    def hits(self, words: np.ndarray) -> set[tuple[int, int]]:
        """(item, place in `words` where the item would begin) for every seed hit."""
        found: set[tuple[int, int]] = set()
        for mask, (keys, places) in self.tables.items():
            hashes = seed_hashes(words, mask)
            low = np.searchsorted(keys, hashes)
            met = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == hashes) if len(keys) else low[:0]
            high = np.searchsorted(keys, hashes[met], "right")
            for at, a, b in zip(met.tolist(), low[met].tolist(), high.tolist(), strict=True):
                for place in places[a:b].tolist():
                    item = int(self.owner[place])
                    found.add((item, at - (place - int(self.first[item]))))
        return found

    def overlaps(self, words: np.ndarray, doc: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(document, item, words) of verified overlaps; `doc` names the document of each word."""
        for item, begin in self.hits(words):
            own = self.words[self.first[item] : self.first[item + 1]]
            a, b = max(0, -begin), min(len(own), len(words) - begin)
            equal = own[a:b] == words[begin + a : begin + b]
            inside = doc[begin + a : begin + b]
            for d in np.unique(inside[equal]).tolist():
                length = _best_stretch(equal[inside == d], self.share)
                if length >= min(self.least, len(own)):
                    yield d, item, length


def _blocks(benchmark: DataFrame, id_column: str, text_column: str, block_bytes: int) -> Iterator[list[tuple]]:
    """The benchmark in blocks of about `block_bytes` of text, each small enough to send to every task."""
    items = benchmark.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // block_bytes + 1
    for k in range(count):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == k).collect()]


def _leaks(part: pa.RecordBatch, seeds: SeedIndex) -> dict[tuple[int, int], int]:
    """Longest overlap by row of `part` and place of the item."""
    words, _, _, counts = word_hashes(part.column("text"))
    best: dict[tuple[int, int], int] = {}
    for row, item, length in seeds.overlaps(words, np.repeat(np.arange(len(counts)), counts)):
        best[row, item] = max(length, best.get((row, item), 0))
    return best


def contaminated(
    docs: DataFrame, benchmark: DataFrame, least_words: int = 13, share: float = 0.8, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Documents that repeat a passage of a benchmark item: doc_id, item_id, overlap_words.

    `docs` has doc_id and text, `benchmark` item_id and text. A passage counts if at least `share` of its words
    are the item's, place by place, over `least_words` words or more, or over the whole of a shorter item. Case and white
    space do not matter. The benchmark goes to the tasks in blocks of bounded size and every block is held against all
    documents, so neither side is cut. Null and empty texts match nothing; an empty benchmark gives no rows; repeated
    rows are reported once per row. Items of any length are searched for: one of a single word meets every text with that word.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    names = ["doc_id", "item_id", "overlap_words"]
    result = None
    for block in _blocks(benchmark, "item_id", "text", block_bytes):
        index = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], index: Broadcast = index) -> Iterator[pa.RecordBatch]:
            seeds = SeedIndex(index.value, least_words, share)
            for batch in batches:
                for part in text_slices(batch, "text"):
                    found = sorted(_leaks(part, seeds).items())
                    rows = [(part.column("doc_id")[row].as_py(), seeds.ids[item], length) for (row, item), length in found]
                    columns = zip(*rows, strict=True) if rows else [[]] * 3
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)

        found = source.mapInArrow(run, "doc_id long, item_id long, overlap_words long")
        result = found if result is None else result.union(found)
    return result


def without_leaks(
    docs: DataFrame, benchmark: DataFrame, least_words: int = 13, share: float = 0.8, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """The rows of `docs`, with all columns, whose text repeats no passage of the benchmark; see `contaminated`."""
    for block in _blocks(benchmark, "item_id", "text", block_bytes):
        index = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], index: Broadcast = index) -> Iterator[pa.RecordBatch]:
            seeds = SeedIndex(index.value, least_words, share)
            for batch in batches:
                for part in text_slices(batch, "text"):
                    clean = np.ones(part.num_rows, bool)
                    clean[[row for row, _ in _leaks(part, seeds)]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
