"""A smoothed bigram language model fitted with Spark, for dry runs of the model jobs.

The generation and scoring jobs take any model; this one lets them run end to end
before a fine-tuned model is plugged in, and gives a held-out loss that a real model
should beat. Bigram counts are a Spark aggregation over the token sequences of the
training split, written as Parquet. Held-out text is scored by joins on them; to generate,
each Python worker loads them once into compressed sparse rows.

p(next | prev) = (c(prev, next) + alpha * u(next)) / (c(prev) + alpha), where u is the
add-one unigram distribution over the vocabulary.

Every token seen after ``prev`` is likelier than any token that was not, and the others keep
the order of the unigram distribution. So the likeliest tokens after ``prev`` are its sorted
followers and then one list that all tokens share, and a draw looks at the followers only.
"""

from __future__ import annotations

import math
from array import array
from bisect import bisect_right
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _count_pairs(sequences: DataFrame, ids: str, *keys: str) -> DataFrame:
    """How often token ``next`` follows token ``prev`` in the sequences, per ``keys``."""
    return (sequences.where(F.size(ids) >= 2)
            .select(*keys, F.explode(F.arrays_zip(F.slice(ids, 1, F.size(ids) - 1).alias("prev"),
                                                  F.slice(ids, 2, F.size(ids) - 1).alias("next"))).alias("p"))
            .groupBy(*keys, F.col("p.prev").alias("prev"), F.col("p.next").alias("next"))
            .agg(F.count(F.lit(1)).alias("n")))


def fit_bigram_counts(sequences: DataFrame, ids: str, out_dir: str) -> str:
    """Count adjacent token pairs of every sequence and write them to ``out_dir``."""
    counts = _count_pairs(sequences, ids)
    counts.write.mode("errorifexists").parquet(out_dir)
    return out_dir


#: Numbers kept for repeated draws after the same token at the same temperature (8 bytes each).
KEPT_NUMBERS = 8_000_000


class _Draws(NamedTuple):
    """What is needed to draw a token after ``prev`` at one temperature.

    Weights are relative to the likeliest follower's. ``head`` are running weights of the
    sorted followers in the nucleus and ``held`` the last of them; a draw beyond it falls into
    the shared list, whose running weights are ``tail`` times ``scale`` without the followers at
    ``places``. A draw looks at few numbers, which arrays give faster than numpy does.
    """
    followers: array
    head: array
    held: float
    total: float
    scale: float
    tail: np.ndarray
    before: np.ndarray
    skipped: np.ndarray
    last: int


class BigramModel:
    """Next-token log-probabilities from bigram counts held as sparse rows."""

    def __init__(self, prev: np.ndarray, nxt: np.ndarray, n: np.ndarray, vocab_size: int, alpha: float):
        self.vocab_size = vocab_size
        self.alpha = alpha
        order = np.lexsort((nxt, prev))
        prev, nxt, n = prev[order], nxt[order], n[order].astype(np.float64)
        self.indptr = np.zeros(vocab_size + 1, dtype=np.int64)
        np.add.at(self.indptr, prev + 1, 1)
        self.indptr = np.cumsum(self.indptr)
        self.indices = nxt
        self.counts = n
        self.row_total = np.zeros(vocab_size)
        np.add.at(self.row_total, prev, n)
        unigram = np.ones(vocab_size)
        np.add.at(unigram, nxt, n)
        self.unigram = unigram / unigram.sum()
        self._kept: dict[tuple, _Draws] = {}
        self._n_kept = 0

    def _row(self, prev: int):
        lo, hi = self.indptr[prev], self.indptr[prev + 1]
        return self.indices[lo:hi], self.counts[lo:hi], self.row_total[prev]

    def next_logprobs(self, contexts: list[list[int]]) -> np.ndarray:
        out = np.empty((len(contexts), self.vocab_size))
        for i, ctx in enumerate(contexts):
            if not ctx or not 0 <= ctx[-1] < self.vocab_size:
                out[i] = np.log(self.unigram)
                continue
            idx, cnt, total = self._row(ctx[-1])
            p = self.alpha * self.unigram
            p[idx] += cnt
            out[i] = np.log(p / (total + self.alpha))
        return out

    @cached_property
    def _followers(self) -> tuple[np.ndarray, np.ndarray]:
        """The followers of each token and their weights, likeliest first, then by id."""
        weight = self.counts + self.alpha * self.unigram[self.indices]
        prev = np.repeat(np.arange(self.vocab_size), np.diff(self.indptr))
        order = np.lexsort((self.indices, -weight, prev))
        return self.indices[order], weight[order]

    @cached_property
    def _shared(self) -> tuple[np.ndarray, np.ndarray]:
        """All tokens, likeliest first, then by id, and the place of each in that list."""
        tokens = np.lexsort((np.arange(self.vocab_size), -self.unigram))
        return tokens, np.argsort(tokens)

    @cached_property
    def _tail(self):
        """Relative weights of the shared list at a temperature, and their running sums."""
        tokens, _ = self._shared

        @lru_cache(maxsize=16)
        def weights(temperature: float) -> tuple[np.ndarray, np.ndarray]:
            w = (self.unigram[tokens] / self.unigram[tokens[0]]) ** (1 / temperature)
            return w, np.cumsum(w)
        return weights

    def _draws(self, prev: int | None, temperature: float, top_p: float) -> _Draws:
        """The nucleus after ``prev``: the fewest likeliest tokens that hold ``top_p`` of the weight."""
        if prev is not None and (not 0 <= prev < self.vocab_size or self.indptr[prev] == self.indptr[prev + 1]):
            prev = None  # nothing is known to follow it
        none = np.zeros(0)
        if temperature <= 0:
            likeliest = self._shared[0][0] if prev is None else self._followers[0][self.indptr[prev]]
            return _Draws(array("q", [likeliest]), array("d", [1.0]), 1.0, 1.0, 0.0, none, none, none, 0)
        lo, hi = (0, 0) if prev is None else self.indptr[prev:prev + 2]
        tokens, place = self._shared
        followers, weight = (column[lo:hi] for column in self._followers)
        each, tail = self._tail(temperature)
        least = self.alpha * self.unigram[tokens[0]]
        best = weight[0] if hi > lo else least
        head, scale = np.cumsum((weight / best) ** (1 / temperature)), (least / best) ** (1 / temperature)
        held = head[-1] if hi > lo else 0.0
        places = np.sort(place[followers])
        skipped = np.concatenate(([0.0], np.cumsum(each[places])))
        wanted = top_p * (held + scale * max(tail[-1] - skipped[-1], 0.0))
        if held >= wanted:
            head = head[:np.searchsorted(head, wanted) + 1]
            held = float(head[-1])
            return _Draws(array("q", followers[:head.size].tolist()), array("d", head.tolist()), held, held, scale, tail, none, none, 0)
        before = tail[places] - skipped[1:]
        k = np.searchsorted(before, (wanted - held) / scale)
        last = min(int(np.searchsorted(tail, (wanted - held) / scale + skipped[k])), tail.size - 1)
        return _Draws(array("q", followers.tolist()), array("d", head.tolist()), float(held),
                      float(held + scale * (tail[last] - skipped[k])), scale, tail, before, skipped, last)

    def sample(self, context: list[int], temperature: float, top_p: float, rng: np.random.Generator) -> int:
        """Draw the next token from the nucleus; the likeliest token at temperature 0."""
        key = (context[-1] if context else None, temperature, top_p)
        draws = self._kept.get(key) or self._keep(key)
        at = rng.random() * draws.total
        if at < draws.held:
            return draws.followers[bisect_right(draws.head, at)]
        at = (at - draws.held) / draws.scale
        found = draws.tail.searchsorted(at + draws.skipped[draws.before.searchsorted(at, side="right")], side="right")
        return int(self._shared[0][min(found, draws.last)])

    def _keep(self, key: tuple) -> _Draws:
        """The draws of ``key``, kept for the next time; all others are dropped when they take too much."""
        draws = self._draws(*key)
        size = 100 + len(draws.followers) + len(draws.head) + draws.before.size + draws.skipped.size
        if self._n_kept + size > KEPT_NUMBERS:
            self._kept, self._n_kept = {}, 0
        self._kept[key] = draws
        self._n_kept += size
        return draws

    def sequence_logprobs(self, seqs: list[list[int]]) -> list[np.ndarray]:
        result = []
        for s in seqs:
            a = np.asarray(s, dtype=np.int64)
            if a.size < 2:
                result.append(np.zeros(0))
                continue
            prev, nxt = a[:-1], a[1:]
            inside = (prev >= 0) & (prev < self.vocab_size) & (nxt >= 0) & (nxt < self.vocab_size)
            lp = np.full(prev.size, np.log(1.0 / self.vocab_size))
            pv, nx = prev[inside], nxt[inside]
            lo, hi = self.indptr[pv], self.indptr[pv + 1]
            hits = np.zeros(pv.size)
            for j in range(pv.size):
                pos = lo[j] + np.searchsorted(self.indices[lo[j]:hi[j]], nx[j])
                if pos < hi[j] and self.indices[pos] == nx[j]:
                    hits[j] = self.counts[pos]
            lp[inside] = np.log((hits + self.alpha * self.unigram[nx]) / (self.row_total[pv] + self.alpha))
            result.append(lp)
        return result


@dataclass(frozen=True)
class BigramModelFactory:
    """Picklable factory: loads the bigram counts written by ``fit_bigram_counts``."""
    path: str
    vocab_size: int
    alpha: float = 0.1

    def __call__(self) -> BigramModel:
        import pyarrow.parquet as pq
        local = self.path[len("file:"):] if self.path.startswith("file:") else self.path
        table = pq.read_table(local)
        return BigramModel(table["prev"].to_numpy().astype(np.int64), table["next"].to_numpy().astype(np.int64),
                           table["n"].to_numpy(), self.vocab_size, self.alpha)

    def score(self, examples: DataFrame, keys: list[str]) -> DataFrame:
        """``keys``, ``loss_sum`` and ``n_predicted`` of each example, without the counts in any worker's memory."""
        rows = (examples.select(*keys, "input_ids").withColumn("_row", F.monotonically_increasing_id())
                .checkpoint(eager=True))  # a row keeps its number
        counts = examples.sparkSession.read.parquet(self.path)
        total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        found = (_count_pairs(rows, "input_ids", "_row").withColumnRenamed("n", "times")
                 .join(counts, ["prev", "next"], "left")
                 .join(counts.groupBy("prev").agg(F.sum("n").alias("n_prev")), "prev", "left")
                 .join(counts.groupBy("next").agg(F.sum("n").alias("n_next")), "next", "left"))
        unigram = (F.coalesce("n_next", F.lit(0)) + 1) / F.lit(float(total + self.vocab_size))
        p = (F.coalesce("n", F.lit(0)) + self.alpha * unigram) / (F.coalesce("n_prev", F.lit(0)) + self.alpha)
        known = F.col("prev").between(0, self.vocab_size - 1) & F.col("next").between(0, self.vocab_size - 1)
        loss = F.when(known, -F.log(p)).otherwise(math.log(self.vocab_size))
        sums = found.groupBy("_row").agg(F.sum(loss * F.col("times")).alias("loss_sum"))
        return rows.join(sums, "_row", "left").select(
            *keys, F.coalesce("loss_sum", F.lit(0.0)).alias("loss_sum"),
            F.greatest(F.size("input_ids") - 1, F.lit(0)).alias("n_predicted"))
