"""Toxicity scores by FTRL-proximal logistic regression over hashed words.

The features of a text are its hashed words, pairs of neighbouring words and pairs with
one word between them, each counted once. Every coordinate has its own learning rate, and
the L1 term leaves most weights at zero, so the model is a short list of weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shingles import distinct
from .tables import labelled_sample

#: Labelled rows that a model is fitted on at most, chosen by a hash of ``doc_id``.
MAX_TRAINING_ROWS = 12_000
#: Words whose hash a worker remembers before it starts afresh.
REMEMBERED_WORDS = 100_000


@dataclass(frozen=True)
class Settings:
    """Settings of the regression; ``bits`` sets the number of hash buckets."""

    bits: int = 20
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.1
    passes: int = 8


class WordHashes(dict):
    """32-bit hash of every word looked up, the same on every machine."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = crc32(word.encode("utf-8", "surrogatepass"))
        return value


_HASHES = WordHashes()
_words = re.compile(r"[^\W_]+").findall


def features(text: str | None, bits: int) -> np.ndarray:
    """Buckets of the words, word pairs and skip pairs of a text, with repeats.

    Bucket 0 is the bias, which every text has.
    """
    words = _words((text or "").lower())
    hashed = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    first, second = hashed * np.uint64(0x9E3779B97F4A7C15), hashed * np.uint64(0xC2B2AE3D27D4EB4F)
    third = hashed * np.uint64(0x165667B19E3779F9)
    mixed = np.concatenate([[np.uint64(0)], first, second[:-1] + first[1:], third[:-2] + first[2:]])
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


class Regression:
    """Follow-the-regularised-leader logistic regression (McMahan et al., 2013)."""

    def __init__(self, settings: Settings) -> None:
        self.settings = settings
        self.gradients = np.zeros(1 << settings.bits)
        self.squares = np.zeros(1 << settings.bits)

    def weights(self, at: np.ndarray) -> np.ndarray:
        s, z = self.settings, self.gradients[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - s.l1 * (at != 0), 0.0)  # the bias is not shrunk
        return -shrunk / ((s.beta + np.sqrt(self.squares[at])) / s.alpha + s.l2)

    def learn(self, at: np.ndarray, label: float) -> None:
        weights = self.weights(at)
        error = _chance(weights.sum()) - label
        squares = self.squares[at]
        rates = (np.sqrt(squares + error * error) - np.sqrt(squares)) / self.settings.alpha
        self.gradients[at] += error - rates * weights
        self.squares[at] = squares + error * error


def _chance(score: float) -> float:
    return float(1.0 / (1.0 + np.exp(-np.clip(score, -35.0, 35.0))))


def fit(docs: DataFrame, labels: DataFrame, settings: Settings = Settings(),
        max_rows: int = MAX_TRAINING_ROWS) -> Broadcast:
    """Fit a model on labelled documents and broadcast its weights.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are left out, and a document
    labelled twice counts as toxic if either says so). At most ``max_rows`` of them are
    used, chosen by a hash of the id, so the fit runs in one task of bounded size. The
    weights are at most one per hash bucket. Without labelled rows every score is 0.5.
    """
    rows = labelled_sample(docs, labels, "toxic", max_rows)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = [(order, distinct(features(text, settings.bits)).astype(np.int32), label) for batch in batches
                for order, text, label in batch.itertuples(index=False)]
        seen.sort(key=lambda row: (row[0], len(row[1])))
        model = Regression(settings)
        for _ in range(settings.passes):
            for _, at, label in seen:
                model.learn(at, label)
        weights = model.weights(np.arange(1 << settings.bits))
        kept = np.flatnonzero(weights)
        yield pd.DataFrame({"at": kept, "weight": weights[kept]})

    weights = rows.repartition(1).mapInPandas(train, "at long, weight double").toPandas()
    table = np.zeros(1 << settings.bits, np.float32)
    table[weights["at"].to_numpy(np.int64)] = weights["weight"]
    kept = np.flatnonzero(table)
    return docs.sparkSession.sparkContext.broadcast((settings.bits, kept.astype(np.int32), table[kept]))


@lru_cache(maxsize=2)
def _table(bits: int, at: bytes, weights: bytes) -> np.ndarray:
    table = np.zeros(1 << bits, np.float32)
    table[np.frombuffer(at, np.int32)] = np.frombuffer(weights, np.float32)
    return table


def score(text: Column, model: Broadcast) -> Column:
    """Chance from 0 to 1 that a text is toxic; null and empty texts get the bias alone."""
    @F.pandas_udf("double")
    def chance(texts: pd.Series) -> pd.Series:
        bits, at, weights = model.value
        table = _table(bits, at.tobytes(), weights.tobytes())

        def one(text: str | None) -> float:
            found = features(text, bits)
            return _chance(table[distinct(found[table[found] != 0])].sum(dtype=np.float64))

        return pd.Series([one(x) for x in texts], dtype="float64")

    return chance(text)
