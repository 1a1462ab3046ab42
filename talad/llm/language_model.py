"""Perplexity under an n-gram model with interpolated modified Kneser-Ney smoothing, of trigrams unless told otherwise.

Texts are parsed once, into groups of numbered words. Counts are gathered over the whole corpus in shards of hashed
n-grams, from the longest n-grams down to words. Each group gets back the part of the model that its texts need, as sorted
hash arrays that the worker maps from disk, so no process ever holds the model.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talad.llm.arrow_text import text_slices
from talad.llm.shards import BLOCK, answers, blocks, pack_array, runs_of, unpack_array
from talad.llm.words import BASE, mix, word_hashes

#: Stand for the start of a text, which is never counted as a token, and for its end, which is.
BEGIN, END = mix(np.array([1, 2], np.uint64))
BASE_PRIOR = 0.1
ORDER = 3
GROUP_BYTES = 12 << 20
GROUPS_A_PART = 1 << 11
#: N-grams are told apart by this many bits more than the corpus's bytes need: one in a million meets another's counts.
SPARE_BITS = 20
GROUP = "grp int, doc_id array<long>, train array<boolean>, counts array<long>, vocabulary binary, codes binary"

#: Of the longest n-grams: how often they were seen. One of the groups that hold an n-gram owns it and speaks for it.
LONGEST = [("seen", "<u8"), ("owned", "u1")]
#: Of shorter ones, `seen` counts the different words before them; `total` is what the n-grams one word longer that begin
#: with this one were seen, and `after` how many of those were seen once, twice and more often.
SHORTER = [*LONGEST, *((name, "<u8") for name in ("total", "after1", "after2", "after3"))]
WORD = [*SHORTER, ("count", "<u8")]


class HashArray:
    """Values by 64-bit hash: two sorted arrays in a file that is mapped into memory and gone once it is closed."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.file = tempfile.TemporaryFile()
        self.keys = self._mapped(keys)
        names = [name for name in values.dtype.names if name != "owned"]
        self.values = {name: self._mapped(values[name].astype(np.min_scalar_type(values[name].max(initial=0)))) for name in names}

    def _mapped(self, array: np.ndarray) -> np.ndarray:
        if not len(array):
            return array
        start = self.file.seek(0, 2)
        self.file.write(array.tobytes())
        self.file.flush()
        return np.memmap(self.file, array.dtype, "r", start, array.shape)

    def find(self, keys: np.ndarray) -> dict[str, np.ndarray]:
        """Values of sorted keys that are all in the array."""
        place = np.searchsorted(self.keys, keys)
        return {name: values[place] for name, values in self.values.items()}


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the place of each key among them, and where each distinct one comes first."""
    order, starts = runs_of(keys)
    place = np.empty(len(keys), np.int32)
    place[order] = np.repeat(np.arange(len(starts), dtype=np.int32), np.diff(np.append(starts, len(keys))))
    first = order[starts]
    return keys[first], place, first


def pack_sorted(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them, which take less room."""
    return pack_array(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack_array(data, np.uint64), dtype=np.uint64)


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn consecutive documents (doc_id, text, train) into one row for about GROUP_BYTES of text."""
    first, number, kept, size = TaskContext.get().partitionId() * GROUPS_A_PART, 0, [], 0

    def packed() -> pa.RecordBatch:
        if number == GROUPS_A_PART:
            raise ValueError("too much text in one partition: repartition the documents")
        words, place, times = np.unique(np.concatenate([k[2] for k in kept]), return_inverse=True, return_counts=True)
        common = np.lexsort((words, -np.frexp(times)[1]))  # frequent words get small numbers, and hashes stay in runs
        codes = np.empty(len(words), np.uint32)
        codes[common] = np.arange(len(words), dtype=np.uint32)
        values = [first + number, *(np.concatenate([k[i] for k in kept]) for i in (0, 1, 3))]
        values += [pack_sorted(words[common]), pack_array(codes[place])]
        types = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        names = [field.split()[0] for field in GROUP.split(", ")]
        return pa.record_batch([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

    for batch in batches:
        for piece in text_slices(batch, "text"):
            words, _, _, counts = word_hashes(piece.column("text"))
            ids = np.array(piece.column("doc_id").to_pylist(), object)  # ids may be null
            kept.append((ids, piece.column("train").to_numpy(zero_copy_only=False), words, counts))
            size += pc.sum(pc.binary_length(piece.column("text"))).as_py() or 0
            if size >= GROUP_BYTES:
                yield packed()
                number, kept, size = number + 1, [], 0
    if kept:
        yield packed()


class Tokens:
    """Hashed words of a group's documents, each text closed by an end token, and their n-grams."""

    def __init__(self, group: pa.Table, key_bits: int):
        row = group.to_pylist()[0]
        self.group, self.doc_id = row["grp"], row["doc_id"]
        self.kept_bits = np.uint64((1 << 64) - (1 << (64 - key_bits)))
        self.counts = np.array(row["counts"], np.int64) + 1
        self.last = np.cumsum(self.counts) - 1
        self.first = self.last + 1 - self.counts
        self.word = np.full(self.counts.sum(), END, np.uint64)
        inner = np.ones(len(self.word), bool)
        inner[self.last] = False
        self.word[inner] = unpack_sorted(row["vocabulary"])[unpack_array(row["codes"], np.uint32)]
        self.train = np.repeat(np.array(row["train"], bool), self.counts)

    def before(self, grams: np.ndarray) -> np.ndarray:
        """For each token the n-gram that ends just before it; `grams` closes with the one before a text."""
        found = np.concatenate([grams[-1:], grams[:-2]])
        found[self.first] = grams[-1]
        return found

    def grams(self, length: int) -> np.ndarray:
        """For each token the hash of the `length` tokens that end with it, then the hash of as many text starts."""
        words = np.append(self.word, BEGIN)
        found = words
        for _ in range(length - 1):
            found = mix(np.append(self.before(found), found[-1]) * np.uint64(BASE) + words) & self.kept_bits
        return found

    def longest(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct n-grams of the model's full length with their training counts."""
        keys, place, _ = numbered(self.grams(order))
        out = np.zeros(len(keys), LONGEST)
        out["seen"] = np.bincount(place[:-1][self.train], minlength=len(keys))
        return keys, out

    def shorter(self, length: int, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct n-grams with what this group adds to their statistics.

        `longer` answers for the distinct n-grams one word longer; the group speaks for those that it owns.
        """
        first = numbered(self.grams(length + 1))[2]
        check_answers(longer, first)
        spoken = (longer["owned"] > 0) & (longer["seen"] > 0)
        first, seen = first[spoken], longer["seen"][spoken]
        keys, place, _ = numbered(self.grams(length))
        out = np.zeros(len(keys), SHORTER if length > 1 else WORD)
        out["seen"] = np.bincount(place[first], minlength=len(keys))
        context = self.before(place)[first]
        out["total"] = np.bincount(context, seen, len(keys))
        for name, chosen in (("after1", seen == 1), ("after2", seen == 2), ("after3", seen > 2)):
            out[name] = np.bincount(context[chosen], minlength=len(keys))
        if length == 1:
            out["count"] = np.bincount(place[:-1][self.train], minlength=len(keys))
        return keys, out


def check_answers(found: np.ndarray, keys: np.ndarray) -> None:
    """A lost task that reads other documents again than it did at first must not get their counts."""
    if len(found) != len(keys):
        raise RuntimeError("documents came in another order when they were read again: write them to files first")


def merge(asked: DataFrame, kind: list[tuple[str, str]]) -> DataFrame:
    """Sum what all groups sent for each n-gram; every group gets the sums of those that it sent.

    The first of an n-gram's groups owns it. `tally` holds how many n-grams of the shard were seen once, twice, three and
    four times and at all, and the sums of what was seen and of the words' counts.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("grp")  # the same owner if the task runs again
        parts = [unpack_sorted(k.as_py()) for k in table.column("keys")]
        sent = np.concatenate([unpack_array(d.as_py(), kind) for d in table.column("data")])
        order, starts = runs_of(np.concatenate(parts))
        sums = np.zeros(len(starts), kind)
        for name in sums.dtype.names if len(starts) else ():
            sums[name] = np.add.reduceat(sent[name][order], starts)
        sent[order] = np.repeat(sums, np.diff(np.append(starts, len(order))))
        sent["owned"][order[starts]] = 1
        seen = sums["seen"]
        tally = [*((seen == n).sum() for n in (1, 2, 3, 4)), (seen > 0).sum(), seen.sum()]
        tally.append(sums["count"].sum() if "count" in sums.dtype.names else 0)
        found = pa.array([pack_array(f) for f in np.split(sent, np.cumsum([len(p) for p in parts])[:-1])], pa.binary())
        tallies = pa.array([[float(t) for t in tally]] * len(parts), pa.list_(pa.float64()))
        return pa.table([table.column("shard"), table.column("grp"), found, tallies], names=["shard", "grp", "data", "tally"])

    found = asked.groupBy("shard").applyInArrow(run, "shard int, grp int, data binary, tally array<double>")
    return found.repartition("grp")  # once for all steps that read it


def discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, from how many n-grams have counts 1 to 4."""
    share = n1 / max(n1 + 2 * n2, 1)
    raw = [1 - 2 * share * n2 / max(n1, 1), 2 - 3 * share * n3 / max(n2, 1), 3 - 4 * share * n4 / max(n3, 1)]
    return np.array([0.0, *(min(max(d, 0.1), k - 0.1) for k, d in enumerate(raw, 1))])


def score_documents(docs: DataFrame, train: str, order: int = ORDER) -> DataFrame:
    """Score every whole text by a model of the texts for which the SQL condition `train` holds.

    Takes doc_id and text; returns doc_id, n_tokens, n_known (seen in training), train_tokens, base_score (a smoothed word
    frequency model), score, both log10 probabilities of the text, and perplexity. `order`, 2 or more, is the length of the
    longest n-grams. A-Z are lower-cased, words are split at ASCII white space and each text ends with a token of its own.
    A null text counts as empty. With nothing to learn from, every token is unknown. Repeated rows are counted and scored
    one by one. Documents should be read from files, which give the same rows to a task that runs again.
    """
    text = F.coalesce("text", F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = max(size // GROUP_BYTES + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    key_bits = min(64, SPARE_BITS + size.bit_length())
    chosen = F.coalesce(F.expr(train), F.lit(False)).alias("train")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), chosen)
    by_group = rows.mapInArrow(pack_texts, GROUP).repartition("grp").groupBy("grp")

    def ask_longest(group: pa.Table) -> pa.Table:
        tokens = Tokens(group, key_bits)
        return blocks(tokens.group, *tokens.longest(order), shards, every=True, pack_keys=pack_sorted)

    def ask_shorter(length: int, kind: list[tuple[str, str]]):
        def ask(group: pa.Table, found: pa.Table) -> pa.Table:
            tokens = Tokens(group, key_bits)
            return blocks(tokens.group, *tokens.shorter(length, answers(found, kind)), shards, every=True, pack_keys=pack_sorted)

        return ask

    def score(group: pa.Table, found: pa.Table) -> pa.Table:
        tokens = Tokens(group, key_bits)
        chance = context = None
        for length in range(1, order + 1):
            mine = found.filter(pc.equal(found.column("length"), length))
            *seen_times, kinds, all_seen, all_tokens = np.sum(mine.column("tally").to_pylist(), axis=0)
            off = discounts(*seen_times)
            keys, place, _ = numbered(tokens.grams(length))
            values = answers(mine, WORD if length == 1 else SHORTER if length < order else LONGEST)
            check_answers(values, keys)
            model = HashArray(keys, values).find(keys)
            seen = model["seen"][place[:-1]].astype(np.float64)
            left = seen - off[np.minimum(seen, 3).astype(int)]
            if length == 1:
                count = model["count"][place[:-1]].astype(np.float64)
                plain = np.log10((count + BASE_PRIOR) / (all_tokens + BASE_PRIOR * (kinds + 1)))
                known, train_tokens = count > 0, int(all_tokens)
                spread = off[1:] @ [*seen_times[:2], kinds - sum(seen_times[:2])] / all_seen if all_seen else 1.0
                chance = left / max(all_seen, 1) + spread / (kinds + 1)
            else:
                total, *after = context
                back = sum(off[n] * times for n, times in enumerate(after, 1))
                chance = np.where(total > 0, (left + back * chance) / np.maximum(total, 1), chance)
            if length < order:
                place = tokens.before(place)
                context = [model[name][place].astype(np.float64) for name in ("total", "after1", "after2", "after3")]
        total = np.add.reduceat(np.log10(chance), tokens.first)
        columns = {
            "doc_id": pa.array(tokens.doc_id, pa.int64()),
            "n_tokens": tokens.counts,
            "n_known": np.add.reduceat(known.astype(np.int64), tokens.first),
            "train_tokens": np.full(len(total), train_tokens),
            "base_score": np.add.reduceat(plain, tokens.first),
            "score": total,
            "perplexity": 10 ** (-total / tokens.counts),
        }
        return pa.table(columns)

    found = merge(by_group.applyInArrow(ask_longest, BLOCK), LONGEST)
    known = found.withColumn("length", F.lit(order))
    for length in range(order - 1, 0, -1):
        longer, kind = (LONGEST if length == order - 1 else SHORTER), (SHORTER if length > 1 else WORD)
        found = merge(by_group.cogroup(found.groupBy("grp")).applyInArrow(ask_shorter(length, longer), BLOCK), kind)
        known = known.union(found.withColumn("length", F.lit(length)))
    result = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"
    return by_group.cogroup(known.groupBy("grp")).applyInArrow(score, result)
