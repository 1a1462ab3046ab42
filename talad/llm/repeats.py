"""Removal of passages that an earlier document holds, by prefix-free parsing and suffix order.

A rolling hash over short strings picks triggers that cut every text into phrases, the same way wherever
the text stands: every string of the wanted length has one trigger, the smallest hash in it. Phrases overlap so
that each such string lies whole in the phrase of its trigger.

1. Parse: a trigger seen in one document only has no repeats, which settles most of the corpus.
2. Dictionary: where all phrases of a trigger are equal, the smallest document that holds the phrase settles all
   strings in it.
3. Suffixes: the phrases left over are sorted by suffix in each group of documents, which brings equal strings
   together; one of each run is compared across the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talad.llm.shards import BLOCK, answer, answers, blocks, deal, runs_of
from talad.llm.words import mix, text_bytes

TRIGGER = 24
FACTORS = np.random.default_rng(TRIGGER).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PHRASE = np.dtype([("digest", "<u8"), ("doc", "<i8")])
#: Stands for the smallest document where a trigger has several phrases, and for a missing document id.
SEVERAL, NO_ID = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _words_at(size: int) -> list[int]:
    """Offsets of 8-byte words that cover a string of `size` bytes."""
    return [*range(0, size - 8, 8), size - 8]


class Parse:
    """The strings of `size` bytes in a group of documents, with the trigger of each."""

    def __init__(self, table: pa.Table, size: int):
        self.size = size
        self.docs = table.column("doc_id").fill_null(NO_ID).to_numpy()
        text, self.first = text_bytes(table.column("text").combine_chunks())
        self.text = np.concatenate([text, np.zeros(size + 8, np.uint8)])
        self.word = np.ndarray(len(self.text) - 7, ">u8", self.text, 0, (1,))
        lengths = np.maximum(np.diff(self.first) - size + 1, 0)
        self.owner = np.repeat(np.arange(len(lengths)), lengths)
        shift = np.repeat(self.first[:-1] - (np.cumsum(lengths) - lengths), lengths)
        self.places = np.arange(len(self.owner)) + shift
        self.trigger = self._smallest_hashes()[self.places]
        change = (self.trigger[1:] != self.trigger[:-1]) | (self.owner[1:] != self.owner[:-1])
        self.phrases = np.flatnonzero(np.concatenate([[True], change])[: len(self.places)])

    def _smallest_hashes(self) -> np.ndarray:
        word = self.word.astype(np.uint64)
        lowest = sum(word[o : len(word) - TRIGGER + 8 + o] * f for o, f in zip(_words_at(TRIGGER), FACTORS, strict=False))
        lowest, width, wanted = mix(lowest), 1, self.size - TRIGGER + 1
        while width < wanted:
            step = min(width, wanted - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        return lowest

    def digests(self, places: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the string at each place."""
        return mix(sum(self.word[places + o].astype(np.uint64) * f for o, f in zip(_words_at(self.size), FACTORS, strict=False)))

    def suffix_order(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places sorted by the text that begins there, to `size` bytes, and where in that order a new string begins.

        Sorts by the first 8 bytes, then takes up the next ones only where strings that are equal so far go on differently.
        """
        first = self.word[places].astype(np.uint64)
        order = np.argsort(first)
        first = first[order]
        new = np.concatenate([[True], first[1:] != first[:-1]])[: len(order)]
        for offset in _words_at(self.size)[1:]:
            tied = np.flatnonzero(~(new & np.append(new[1:], True)))
            if not len(tied):
                break
            group = np.cumsum(new[tied])
            word = self.word[places[order[tied]] + offset].astype(np.uint64)
            differs = (word[1:] != word[:-1]) & (group[1:] == group[:-1])
            mixed = np.zeros(group[-1] + 1, bool)
            mixed[group[1:][differs]] = True
            chosen = mixed[group]
            tied, group, word = tied[chosen], group[chosen], word[chosen]
            by = np.lexsort((word, group))
            order[tied], word = order[tied[by]], word[by]
            new[tied[1:]] |= word[1:] != word[:-1]
        return order, np.flatnonzero(new)

    def triggers(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct triggers, and whether this group has each in several documents."""
        trigger, doc = self.trigger[self.phrases], self.docs[self.owner[self.phrases]]
        order, starts = runs_of(trigger)
        lowest, highest = (f.reduceat(doc[order], starts) if len(starts) else doc for f in (np.minimum, np.maximum))
        return trigger[order][starts], (lowest < highest).astype(np.uint8)

    def dictionary(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shared triggers with their phrase (digest 0: several) and smallest document; `shared` is by phrase."""
        sizes = np.diff(np.append(self.phrases, len(self.places)))
        inside = np.flatnonzero(np.repeat(shared, sizes))
        begin = np.repeat(self.phrases, sizes)[inside]
        strings = mix(self.digests(self.places[inside]) + (inside - begin).astype(np.uint64))
        chosen = self.phrases[shared]
        starts = np.cumsum(sizes[shared]) - sizes[shared]
        digest = np.add.reduceat(strings, starts) | np.uint64(1) if len(starts) else strings
        order, starts = runs_of(self.trigger[chosen])
        out = np.zeros(len(starts), PHRASE)
        if len(starts):
            digest = digest[order]
            lowest, highest = np.minimum.reduceat(digest, starts), np.maximum.reduceat(digest, starts)
            out["digest"] = np.where(lowest == highest, lowest, 0)
            out["doc"] = np.minimum.reduceat(self.docs[self.owner[chosen]][order], starts)
        return self.trigger[chosen][order][starts], out

    def strings(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct strings of the wanted phrases: (digests, smallest documents, all places' indexes, digest of each)."""
        sizes = np.diff(np.append(self.phrases, len(self.places)))
        inside = np.flatnonzero(np.repeat(wanted, sizes))
        order, starts = self.suffix_order(self.places[inside])
        if not len(starts):
            return np.empty(0, np.uint64), np.empty(0, np.int64), inside, inside
        lowest = np.minimum.reduceat(self.docs[self.owner[inside]][order], starts)
        digest = self.digests(self.places[inside[order[starts]]])
        by_digest = np.argsort(digest)
        rank = np.empty(len(starts), np.int64)
        rank[by_digest] = np.arange(len(starts))
        place = np.empty(len(inside), np.int64)
        place[order] = np.repeat(rank, np.diff(np.append(starts, len(order))))
        return digest[by_digest], lowest[by_digest], inside, place


def _shared(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether several groups sent a trigger, or one that has it in several documents."""
    return (np.add.reduceat(flags.astype(np.int64) + 1, starts) > 1).astype(np.uint8)


def _first_phrase(sent: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The smallest document with a trigger's phrase, or `SEVERAL`."""
    lowest, highest = (f.reduceat(sent["digest"], starts) for f in (np.minimum, np.maximum))
    return np.where((lowest == highest) & (lowest > 0), np.minimum.reduceat(sent["doc"], starts), SEVERAL)


def repeated_spans(docs: DataFrame, size: int = 50) -> DataFrame:
    """Find every byte in a string of `size` bytes that also starts in a document with a smaller id.

    Takes doc_id and text; returns doc_id, n_bytes, spans (array of start and end in UTF-8 bytes, end exclusive, apart from
    each other and in order) and kept (the other bytes end to end). Strings never cross documents, and all are judged on the
    texts as given. Null and short texts are kept whole. Rows with one id do not affect each other; a null id comes after all
    others. Each task holds one group of documents, so memory follows the longest text beyond `shards.GROUP_BYTES`.
    """
    if size < TRIGGER + 8:
        raise ValueError(f"strings must have at least {TRIGGER + 8} bytes")
    dealt, groups = deal(docs)
    by_group = dealt.groupBy("grp")

    def rounds(table: pa.Table, number: int, kind: type | np.dtype) -> np.ndarray:
        return answers(table.filter(pc.equal(table.column("round"), number)), kind)

    def ask_triggers(table: pa.Table) -> pa.Table:
        return blocks(table.column("grp")[0].as_py(), *Parse(table, size).triggers(), groups)

    def settled(parse: Parse, found: pa.Table) -> np.ndarray:
        """Whether each phrase's trigger is shared."""
        known, _ = parse.triggers()
        return rounds(found, 1, np.uint8)[np.searchsorted(known, parse.trigger[parse.phrases])] == 1

    def ask_phrases(table: pa.Table, found: pa.Table) -> pa.Table:
        parse = Parse(table, size)
        return blocks(table.column("grp")[0].as_py(), *parse.dictionary(settled(parse, found)), groups)

    def first_holders(parse: Parse, found: pa.Table) -> np.ndarray:
        """The smallest document that holds each phrase; `NO_ID` for unshared triggers, `SEVERAL` if it takes a closer look."""
        shared = settled(parse, found)
        out = np.full(len(shared), NO_ID)
        if shared.any():
            known = np.unique(parse.trigger[parse.phrases[shared]])
            out[shared] = rounds(found, 2, np.int64)[np.searchsorted(known, parse.trigger[parse.phrases[shared]])]
        return out

    def ask_strings(table: pa.Table, found: pa.Table) -> pa.Table:
        parse = Parse(table, size)
        digests, lowest, _, _ = parse.strings(first_holders(parse, found) == SEVERAL)
        return blocks(table.column("grp")[0].as_py(), digests, lowest, groups)

    def apply(table: pa.Table, found: pa.Table) -> pa.Table:
        parse = Parse(table, size)
        holder = first_holders(parse, found)
        first = np.repeat(holder, np.diff(np.append(parse.phrases, len(parse.places))))
        _, _, inside, place = parse.strings(holder == SEVERAL)
        if len(inside):
            first[inside] = rounds(found, 3, np.int64)[place]
        hit = parse.places[first < parse.docs[parse.owner]]
        change = np.zeros(parse.first[-1] + 1, np.int32)
        np.add.at(change, hit, 1)
        np.subtract.at(change, hit + size, 1)
        covered = np.cumsum(change)[:-1] > 0
        spans, kept = [], []
        for a, b in zip(parse.first[:-1].tolist(), parse.first[1:].tolist(), strict=True):
            own = covered[a:b]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
            spans.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
            kept.append(parse.text[a:b][~own].tobytes())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        columns = [table.column("doc_id"), pa.array(np.diff(parse.first)), pa.array(spans, kind), pa.array(kept, pa.binary())]
        return pa.table(columns, names=["doc_id", "n_bytes", "spans", "kept"])

    def numbered(found: DataFrame, number: int) -> DataFrame:
        return found.withColumn("round", F.lit(number))

    known = numbered(answer(by_group.applyInArrow(ask_triggers, BLOCK), _shared, np.uint8), 1)
    asked = by_group.cogroup(known.groupBy("grp")).applyInArrow(ask_phrases, BLOCK)
    known = known.union(numbered(answer(asked, _first_phrase, PHRASE), 2))
    asked = by_group.cogroup(known.groupBy("grp")).applyInArrow(ask_strings, BLOCK)
    known = known.union(numbered(answer(asked, np.minimum.reduceat, np.int64), 3))
    result = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    return by_group.cogroup(known.groupBy("grp")).applyInArrow(apply, result)
