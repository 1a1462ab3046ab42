"""Hashes of all words of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
LONG_WORD = 64
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over all bits; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array | list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as bytes, and the place where each begins, plus the end. Null counts as empty."""
    if isinstance(texts, pa.Array):
        texts = texts.fill_null("").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        first = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        buffer = np.frombuffer(data, np.uint8)[first[0] : first[-1]] if data else np.empty(0, np.uint8)
        return buffer, first - first[0]
    return np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(int)


def word_spans(buffer: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, split at ASCII white space and at text borders, and the words per text."""
    inside = ~SPACE[buffer]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = first[:-1][first[:-1] < len(buffer)]
    begins[borders] = inside[borders]
    starts = np.flatnonzero(begins)
    ends_here = inside.copy()
    ends_here[:-1] &= ~inside[1:] | begins[1:]
    return starts, np.flatnonzero(ends_here) + 1, np.diff(np.searchsorted(starts, first))


def word_hashes(texts: pa.Array | list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word in order, its start, its end, words per text); A-Z are lower-cased.

    A polynomial over the word's bytes, mixed to 64 even bits.
    """
    buffer, first = text_bytes(texts)
    if not len(buffer):
        nothing = np.empty(0, np.int64)
        return nothing.astype(np.uint64), nothing, nothing, np.zeros(len(first) - 1, np.int64)
    starts, ends, counts = word_spans(buffer, first)
    letters = LOWER[buffer].astype(np.uint64) + np.uint64(1)
    hashes, length, place = np.zeros(len(starts), np.uint64), ends - starts, 0
    live = np.flatnonzero(length <= LONG_WORD)
    while len(live := live[length[live] > place]):
        hashes[live] = hashes[live] * np.uint64(BASE) + letters[starts[live] + place]
        place += 1
    long = np.flatnonzero(length > LONG_WORD)
    if len(long):
        powers = np.cumprod(np.r_[np.uint64(1), np.full(length.max() - 1, BASE, np.uint64)])
        for w in long:
            hashes[w] = np.dot(letters[starts[w] : ends[w]], powers[: length[w]][::-1])
    return mix(hashes), starts, ends, counts
