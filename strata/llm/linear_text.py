"""Logistic regression over hashed word n-grams and skip-grams, fitted by FTRL-proximal.

Every coordinate has its own learning rate, and the L1 penalty leaves most weights
at zero, so a model is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.wordbytes import ALPHANUMERIC, LOWER, text_slices, word_bounds, xxh64

_PAIR, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class Settings:
    """Bits of a feature's hash and the constants of FTRL-proximal."""

    bits: int = 20
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.0
    epochs: int = 4


def features(texts: pa.Array, bits: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashed words, word pairs and pairs that skip one word, in slices of rows.

    Yields (first row, rows, row of each feature within the slice, feature).
    """
    for first, data, offsets in text_slices(texts):
        starts, ends, words = word_bounds(data, offsets, ALPHANUMERIC)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(words))
        one = xxh64(LOWER[data], starts, ends)
        kinds, owners = [one], [rows]
        for step, salt in ((1, _PAIR), (2, _SKIP)):
            together = rows[step:] == rows[:-step]
            kinds.append((one[:-step] * salt ^ one[step:])[together] * _PAIR)
            owners.append(rows[step:][together])
        yield first, len(offsets) - 1, np.concatenate(owners), (np.concatenate(kinds) >> np.uint64(64 - bits)).astype(np.int64)


def distinct_features(texts: pa.Array, bits: int) -> Iterator[np.ndarray]:
    """The distinct features of each text, as training needs them."""
    for _, rows, owner, feature in features(texts, bits):
        both = np.unique(owner << bits | feature)
        yield from np.split(both & ((1 << bits) - 1), np.searchsorted(both, np.arange(1, rows) << bits))


def fit(examples: Iterable[tuple[np.ndarray, int]], settings: Settings) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on (features, label 0 or 1) pairs; return the non-zero weights and the bias.

    The weights come as positions and values. Without examples every score is near 0.
    """
    s, examples = settings, list(examples)
    if not examples:
        return np.zeros(0, np.int64), np.zeros(0, np.float32), -30.0
    bias_at = 1 << s.bits
    z, n = np.zeros(bias_at + 1), np.zeros(bias_at + 1)

    def weights(at):
        own = z[at]
        return -np.sign(own) * np.maximum(np.abs(own) - s.l1 * (at != bias_at), 0) / ((s.beta + np.sqrt(n[at])) / s.alpha + s.l2)

    for _ in range(s.epochs):
        for own, label in examples:
            at = np.append(own, bias_at)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            root = np.sqrt(n[at])
            n[at] += gradient ** 2
            z[at] += gradient - (np.sqrt(n[at]) - root) / s.alpha * w
    w = weights(np.arange(bias_at + 1))
    kept = np.flatnonzero(w[:-1])
    return kept, w[kept].astype(np.float32), float(w[-1])


def score(texts: pa.Array, model: tuple[np.ndarray, np.ndarray, float], bits: int) -> np.ndarray:
    """Probability of label 1 for every text; a text without words gets the bias alone."""
    at, values, bias = model
    table = np.zeros(1 << bits, np.float32)
    table[at] = values
    margin = np.full(len(texts), bias)
    for first, rows, owner, feature in features(texts, bits):
        hit = table[feature] != 0
        both = np.unique(owner[hit] << bits | feature[hit])
        margin[first:first + rows] += np.bincount(both >> bits, table[both & ((1 << bits) - 1)], rows)
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def collect_examples(docs: DataFrame, labels: DataFrame, limit: int, bits: int) -> list[tuple[np.ndarray, int]]:
    """The distinct features and the label of at most ``limit`` labelled documents.

    ``labels`` has ``doc_id`` and an integer ``label``; null labels are left out. The
    sample is the same for the same labels: documents are taken by the hash of their
    number. Only features come to the driver, never texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [own.astype(np.int32).tobytes() for own in distinct_features(batch.column(1), bits)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["label", "features"])

    chosen = (labels.where("label IS NOT NULL").select("doc_id", F.col("label").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    found = texts.mapInArrow(run, "label int, features binary").toArrow()
    return sorted(((np.frombuffer(own, np.int32), label) for label, own in
                   zip(found["label"].to_pylist(), found["features"].to_pylist(), strict=True)),
                  key=lambda example: (len(example[0]), example[0].tobytes()))
