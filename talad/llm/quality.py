"""Document quality from a conditional random field over lines.

Every line is labelled good or bad from its own shape and that of its neighbours. A document's quality
is the mean probability of good lines, weighted by their length, put on the scale of the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talad.llm.arrow_text import text_slices
from talad.llm.crf import LinearChain, fit
from talad.llm.words import text_bytes, word_hashes

#: A line of a bad document counts as good from this probability on.
SURELY_GOOD = 0.9
UPPER, DIGIT, SYMBOL = (np.zeros(256, bool) for _ in range(3))
UPPER[65:91] = True
DIGIT[48:58] = True
SYMBOL[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


def line_features(texts: pa.Array | list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features of each line with its neighbours', bytes per line, lines per text); every text has a line."""
    buffer, first = text_bytes(texts)
    breaks = np.flatnonzero(buffer == 10) + 1
    starts = np.sort(np.concatenate([first[:-1], breaks]), kind="stable")
    size = np.diff(np.append(starts, len(buffer)))
    texts_of_breaks = np.searchsorted(first, breaks - 1, "right") - 1
    counts = 1 + np.bincount(texts_of_breaks, minlength=len(first) - 1)

    def share(marks: np.ndarray, places: np.ndarray, total: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks)])
        return (sums[places[1:]] - sums[places[:-1]]) / np.maximum(total, 1)

    edges = np.append(starts, len(buffer))
    hashes, begins, ends, _ = word_hashes(texts)
    word_edges = np.searchsorted(begins, edges)
    words = np.diff(word_edges)
    repeats = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)]
    symbol = SYMBOL[buffer]
    tail = symbol[ends - 1] & symbol[np.maximum(ends - 2, begins)]
    own = np.column_stack(
        [
            np.log1p(size) / 8,
            share(UPPER[buffer], edges, size),
            share(DIGIT[buffer], edges, size),
            share(symbol, edges, size),
            share(repeats, word_edges, words),
            share(tail, word_edges, words),
            share(symbol[begins], word_edges, words),
            np.minimum(size / np.maximum(words, 1), 30) / 10,
        ]
    )
    owner = np.repeat(np.arange(len(counts)), counts)
    same = owner[1:] == owner[:-1]
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:][same] = own[:-1][same]
    after[:-1][same] = own[1:][same]
    return np.hstack([own, before, after, np.ones((len(own), 1))]), size + 1, counts


@dataclass
class QualityModel:
    """Line labeller and the scale that turns the share of good text into the chance of a good label.

    Without a labeller nothing speaks against any text, and all score 1.
    """

    chain: LinearChain | None
    slope: float = 1.0
    shift: float = 0.0

    def good_share(self, texts: pa.Array | list[bytes]) -> np.ndarray:
        """Length-weighted mean probability that a text's lines are good."""
        features, size, counts = line_features(texts)
        good = self.chain.marginals(features, counts)[:, 1]
        first = np.cumsum(counts) - counts
        return np.add.reduceat(good * size, first) / np.add.reduceat(size, first)

    def scores(self, texts: pa.Array | list[bytes]) -> np.ndarray:
        if self.chain is None:
            return np.ones(len(texts))
        share = self.good_share(texts)
        return 1 / (1 + np.exp(-np.clip(self.slope * share + self.shift, -30, 30)))


def _fit_scale(share: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one input, by Newton steps."""
    x, w = np.column_stack([share, np.ones_like(share)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        w += np.clip(np.linalg.solve(curve, x.T @ (label - p) - 1e-2 * w), -5, 5)
    return float(w[0]), float(w[1])


def train(texts: list[bytes], labels: list[int], rounds: int = 2) -> QualityModel:
    """Learn from texts labelled 1 (good) or 0.

    Only documents are labelled, so the lines of a bad document start as bad; after each fit, those that the model
    takes for good become good, but for the document's worst line. Without texts there is nothing to learn, and the model accepts all.
    """
    if not texts:
        return QualityModel(None)
    label = np.array(labels)
    features, size, counts = line_features(texts)
    first = np.cumsum(counts) - counts
    states = np.repeat(label, counts)
    chain = None
    for _ in range(rounds):
        chain = fit(features, states, counts, decay=1e-4)
        good = chain.marginals(features, counts)[:, 1]
        worst = np.repeat(np.minimum.reduceat(good, first), counts)
        states = np.where(np.repeat(label, counts) == 1, 1, (good > SURELY_GOOD) & (good > worst)).astype(int)
    model = QualityModel(chain)
    model.slope, model.shift = _fit_scale(model.good_share(texts), label)
    return model


def train_on_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = 2000, longest: int = 50_000) -> QualityModel:
    """Learn from a bounded sample of `docs` (doc_id, text) with `labels` (doc_id, label).

    The `sample_rows` documents with the lowest hashes of their ids, among those of at most `longest` bytes. Rows
    without a label are left out. The sample is chosen by hashes, so only the texts in it leave their tasks.
    """
    text = F.coalesce("text", F.lit(""))
    short = docs.where(F.octet_length(text) <= longest).select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    known = labels.where("label in (0, 1)").select("doc_id", "label")
    place = ["id_hash", "text_hash", "label"]
    chosen = short.select("doc_id", "text_hash").join(known, "doc_id").withColumn("id_hash", F.xxhash64("doc_id"))
    chosen = chosen.orderBy(*place).limit(sample_rows).distinct()
    found = short.join(F.broadcast(chosen), ["doc_id", "text_hash"]).dropDuplicates(["doc_id", "text_hash", "label"])
    rows = sorted(found.select(*place, "text").collect(), key=lambda r: (r["id_hash"], r["text_hash"], r["label"]))
    return train([r["text"].encode() for r in rows], [r["label"] for r in rows])


def score_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Add column `name`, 0 to 1, to every row of `docs`, from its whole `text` alone.

    A null text counts as empty, which is one empty line. All columns are kept, but for one of that name, which is replaced.
    """
    kept = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                scores = pa.array(model.scores(part.column("text")), pa.float64())
                yield pa.record_batch([*part.columns, scores], names=[*part.schema.names, name])

    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField(name, T.DoubleType())]))
