"""Alignment of two tokenizers: where their tokens end together, and which tokens meet there across the corpus.

Tokenizer A is a byte-level BPE, B a SentencePiece model; both see a text with a space before it. The byte offsets at
which A's and B's tokens end are two sorted lists. Diagonal binary searches cut their merge into pieces of equal work,
however long the texts are; each piece finds the ends that both lists hold, and an end whose two halves fall on
either side of a cut is added when the pieces are put together.

Two tokens that end together agree on their last bytes, so one is a suffix of the other. Both vocabularies thus bound how many
pairs can ever be linked: `PairCodes` lists them, and corpus-wide counts fit into a table of that size.
"""

from __future__ import annotations

from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talad.llm.arrow_text import text_slices
from talad.llm.packing import WordEncoder
from talad.llm.sentence_pieces import MARKER, PieceEncoder
from talad.llm.vocabulary import broadcast_file

#: Token ends that one piece of a merge compares.
PIECE_WORK = 1 << 16
#: Text aligned at once; its tokens take about a hundred times as much memory.
SLICE_BYTES = 1 << 19
#: Words whose ids each of a task's two tokenizers remembers.
TABLE_WORDS = 200_000


def merge_cuts(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in two sorted arrays that cut their merge into pieces of `work` elements; of equal values, a's come first.

    On diagonal d the merge has taken i elements of `a` and d - i of `b`; all diagonals search their i at once.
    """
    total = len(a) + len(b)
    diagonal = np.append(np.arange(0, total, work), total)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        taken = np.zeros(len(low), bool)
        taken[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low, high = np.where(open_ & taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return low, diagonal - low


def common_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE_WORK) -> tuple[np.ndarray, np.ndarray]:
    """Places in two strictly ascending arrays where they hold the same value."""
    starts_a, starts_b = merge_cuts(a, b, work)
    in_a, in_b = [], []
    for i, j, next_i, next_j in zip(starts_a, starts_b, starts_a[1:], starts_b[1:], strict=False):
        if i and j < len(b) and a[i - 1] == b[j]:
            in_a.append([i - 1])
            in_b.append([j])
        part = b[j:next_j]
        place = np.searchsorted(part, a[i:next_i])
        same = np.flatnonzero(np.append(part, -1)[place] == a[i:next_i])
        in_a.append(same + i)
        in_b.append(place[same] + j)
    return np.concatenate([[], *in_a]).astype(np.int64), np.concatenate([[], *in_b]).astype(np.int64)


class PairCodes:
    """A number for each pair of tokens of which one is a suffix of the other."""

    def __init__(self, a: list[bytes], b: list[bytes]):
        pairs = {(i, j) for i, j in _suffixes(a, b)} | {(i, j) for j, i in _suffixes(b, a)}
        self.keys = np.array(sorted(i << 32 | j for i, j in pairs), np.int64)

    def code(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.keys, a.astype(np.int64) << 32 | b)

    def best_of_b(self, counts: np.ndarray) -> np.ndarray:
        """Whether each pair's count is the highest of its B token."""
        b = self.keys & 0xFFFFFFFF
        highest = np.zeros(int(b.max(initial=0)) + 1, counts.dtype)
        np.maximum.at(highest, b, counts)
        return counts == highest[b]


def _suffixes(tokens: list[bytes], others: list[bytes]) -> Iterator[tuple[int, int]]:
    """(place of a token, place of another token that it ends with)."""
    places = defaultdict(list)
    for place, other in enumerate(others):
        places[other].append(place)
    for i, token in enumerate(tokens):
        for start in range(len(token)):
            for j in places.get(token[start:], ()):
                yield i, j


class Aligner:
    """Both tokenizers, the bytes of their tokens and the pairs that can be linked."""

    def __init__(self, ranks: bytes, model: bytes):
        self.encoders = WordEncoder(ranks, most_words=TABLE_WORDS), PieceEncoder(model, TABLE_WORDS)
        ranked = {int(rank): b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
        processor = self.encoders[1].processor
        pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
        self.tokens = (
            [ranked.get(i, b"") for i in range(max(ranked) + 1)],
            [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace(MARKER, " ").encode() for i, p in enumerate(pieces)],
        )
        self.pairs = PairCodes(*self.tokens)
        self.sizes = [np.array([len(t) for t in tokens], np.int64) for tokens in self.tokens]
        #: Each id as text, followed by what can come after it: a comma, and the end of A's or of B's part of a group.
        self.names = np.array([f"{i}{mark}" for mark in ",|;" for i in range(max(map(len, self.tokens)))], object)

    def ids(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """A's and B's ids of a text; none if either's tokens do not spell the text with a space before it.

        Neither tokenizer changes a text but for B, which reads a marker in it as a space. That is shorter, so lengths tell.
        """
        spelled = f" {text}"
        found = [np.frombuffer(e.encode(t), "<u4") for e, t in zip(self.encoders, (spelled, text), strict=True)]
        length = len(spelled.encode())
        if not text or any(sizes[ids].sum() != length for sizes, ids in zip(self.sizes, found, strict=True)):
            return np.empty(0, "<u4"), np.empty(0, "<u4")
        return found[0], found[1]

    def align(self, texts: list[str]) -> pa.RecordBatch:
        """One row per text: n_a, n_b, n_groups, groups, links."""
        rows = [self.ids(text) for text in texts]
        a, b = (np.concatenate([row[side] for row in rows]).astype(np.int64) for side in (0, 1))
        # Texts lie one behind the other; both tokenizers end with each text, so no group holds parts of two.
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        last_a, last_b = common_ends(ends_a, ends_b)
        groups = np.arange(len(last_a))
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        # A token's place in the written groups: after its own side's tokens before it, and the other side's.
        place_a = np.arange(len(a)) + np.repeat(last_b + 1 - size_b, size_a)
        place_b = np.arange(len(b)) + np.repeat(last_a + 1, size_b)
        width = len(self.names) // 3
        written = np.empty(len(a) + len(b), np.int64)
        written[place_a], written[place_b] = a, b
        written[place_a[last_a]] += width
        written[place_b[last_b]] += 2 * width
        names = self.names[written].tolist()
        links = self.pairs.code(a[last_a], b[last_b]).astype(np.int32)

        n_a, n_b = (np.array([len(row[side]) for row in rows], np.int64) for side in (0, 1))
        token_ends = np.append(0, np.cumsum(n_a + n_b))
        group_ends = np.searchsorted(last_a, np.cumsum(n_a) - 1, side="right") if len(groups) else np.zeros(len(rows), np.int64)
        group_ends = np.append(0, group_ends)
        text = ["".join(names[i:j])[:-1] for i, j in zip(token_ends, token_ends[1:], strict=False)]
        lists = pa.ListArray.from_arrays(pa.array(group_ends, pa.int32()), pa.array(links))
        columns = [pa.array(n_a), pa.array(n_b), pa.array(np.diff(group_ends)), pa.array(text, pa.string()), lists]
        return pa.record_batch(columns, names=["n_a", "n_b", "n_groups", "groups", "links"])


def align_tokens(docs: DataFrame, rank_file: str, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align both tokenizers on every whole text.

    One row per document: doc_id, n_a, n_b (tokens), n_groups, groups (`a1,a2|b1;a3|b2`: ids between common ends), links (a
    code of `PairCodes` for each pair of tokens that end together). A text that is null, empty or not spelled by
    both tokenizers' tokens has none. Repeated rows, null ids and an empty table stay as they are; other columns are ignored.
    """
    ranks, model = (broadcast_file(docs.sparkSession, path) for path in (rank_file, model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ranks.value, model.value)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                found = aligner.align([text or "" for text in part.column("text").to_pylist()])
                yield pa.record_batch([part.column("doc_id"), *found.columns], names=["doc_id", *found.schema.names])

    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return source.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<int>")


def count_links(aligned: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """Put corpus-wide counts in place of `links`: n_links, n_best, count_sum; other columns are kept.

    A pair's count is how many links of all rows hold it. n_best counts a row's links whose count is the highest that their B
    token has, ties included; count_sum adds the counts of all its links. `aligned` is read twice and should be a table.
    """
    with open(rank_file, "rb") as ranks, open(model_file, "rb") as model:
        pairs = Aligner(ranks.read(), model.read()).pairs
    size = len(pairs.keys)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column("links").flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(held), pa.array(counts[held])], names=["code", "n"])

    totals = aligned.select("links").mapInArrow(tally, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[totals.column("code").to_numpy()] = totals.column("n").to_numpy()
    table = aligned.sparkSession.sparkContext.broadcast((counts, pairs.best_of_b(counts)))
    kept = [name for name in aligned.columns if name != "links"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, best = table.value
        for batch in batches:
            links = batch.column("links")
            codes = links.flatten().to_numpy()
            ends = np.append(0, np.cumsum(links.value_lengths().fill_null(0).to_numpy()))
            best_so_far, sum_so_far = (np.append(0, np.cumsum(t[codes], dtype=np.int64))[ends] for t in (best, count))
            sums = [np.diff(ends), np.diff(best_so_far), np.diff(sum_so_far)]
            yield pa.record_batch([*map(batch.column, kept), *(pa.array(s.astype(np.int64)) for s in sums)], names=names)

    names = [*kept, "n_links", "n_best", "count_sum"]
    schema = aligned.select(kept).schema
    for name in names[len(kept) :]:
        schema = schema.add(name, "long")
    return aligned.mapInArrow(look_up, schema)
