"""Batch generation and held-out scoring with a user-supplied causal language model.

The model is any object with ``vocab_size`` and ``next_logprobs(contexts)``, which
returns a (batch, vocab) array of next-token log-probabilities for a list of token-id
contexts; for scoring it may also offer ``sequence_logprobs(seqs)``, and for generation
``sample(context, temperature, top_p, rng)``, which draws the next token from the same
distribution without listing the whole vocabulary. A model factory
(a picklable zero-argument callable) is shipped to the workers, and each Python
worker builds its model once and reuses it for every Arrow batch. A factory may offer
``score(examples, keys)`` to score a whole table with Spark when its model outgrows a worker.

Sampling follows the chat app: temperature scaling, nucleus (top-p) filtering, and
greedy decoding at temperature 0. Every row draws from its own random generator seeded
by (seed, row key), so results do not depend on partitioning, batch size or retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pairmill.session import ship_package

DEFAULT_TOP_P = 0.9
DEFAULT_BATCH = 16
#: Candidates examined before falling back to a full sort for the nucleus.
NUCLEUS_CANDIDATES = 1024
#: Generated rows that a worker holds before it hands them on.
OUTPUT_ROWS = 500

_MODELS: dict = {}


def _model(factory: Callable[[], object]):
    m = _MODELS.get(factory)
    if m is None:
        m = factory()
        _MODELS[factory] = m
    return m


def _nucleus_sample(logp: np.ndarray, temperature: float, top_p: float, rng: np.random.Generator) -> int:
    """Sample one token id from tempered log-probabilities restricted to the top-p nucleus."""
    z = logp / temperature
    z = z - z.max()
    q = np.exp(z)
    q /= q.sum()
    k = min(NUCLEUS_CANDIDATES, q.size)
    while True:
        # The k most probable tokens, sorted by probability and then by id.
        cand = np.argpartition(-q, k - 1)[:k] if k < q.size else np.arange(q.size)
        cand = cand[np.lexsort((cand, -q[cand]))]
        cum = np.cumsum(q[cand])
        if cum[-1] >= top_p or k == q.size:
            break
        k = min(k * 4, q.size)
    keep = int(np.searchsorted(cum, top_p, side="left")) + 1
    keep = min(keep, cand.size)
    probs = q[cand[:keep]]
    return int(cand[:keep][rng.choice(keep, p=probs / probs.sum())])


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition model work over every core of the cluster.

    Model calls cost far more per row than the steps before them, and a small input
    may arrive in one partition after adaptive coalescing; an explicit partition count
    (twice the default parallelism) keeps all Python workers busy.
    """
    n = max(1, 2 * df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(n, *keys)


def _row_rng(seed: int, key: int) -> np.random.Generator:
    return np.random.default_rng([seed & 0xFFFFFFFF, int(key) & 0xFFFFFFFFFFFFFFFF])


def _sampled(model, prompt: list[int], temperature: float, budget: int, rng: np.random.Generator, eos_id: int,
             top_p: float) -> tuple[list[int], str]:
    """New ids and stop reason of one prompt, from a model that samples by itself."""
    context, temperature = list(prompt), float(temperature)
    for _ in range(budget):
        token = model.sample(context, temperature, top_p, rng)
        context.append(token)
        if token == eos_id:
            return context[len(prompt):], "eos"
    return context[len(prompt):], "length"


def generate_batch(model, prompts: list[list[int]], temperatures: list[float], budgets: list[int],
                   keys: list[int], eos_id: int, top_p: float = DEFAULT_TOP_P, seed: int = 0):
    """Generate for a batch of prompts; returns (new ids, stop reason) per row."""
    rngs = [_row_rng(seed, k) for k in keys]
    if hasattr(model, "sample"):
        done = [_sampled(model, *row, eos_id, top_p) for row in zip(prompts, temperatures, budgets, rngs)]
        return [new for new, _ in done], [reason for _, reason in done]
    contexts = [list(p) for p in prompts]
    new: list[list[int]] = [[] for _ in prompts]
    reason = ["length"] * len(prompts)
    active = [b > 0 for b in budgets]
    while any(active):
        rows = [i for i, a in enumerate(active) if a]
        logps = model.next_logprobs([contexts[i] for i in rows])
        for j, i in enumerate(rows):
            t = float(temperatures[i])
            if t <= 0:
                tok = int(np.argmax(logps[j]))
            else:
                tok = _nucleus_sample(np.asarray(logps[j], dtype=np.float64), t, top_p, rngs[i])
            new[i].append(tok)
            contexts[i].append(tok)
            if tok == eos_id:
                reason[i], active[i] = "eos", False
            elif len(new[i]) >= budgets[i]:
                active[i] = False
    return new, reason


GENERATION_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("prompt_len", T.IntegerType()),
    T.StructField("output_ids", T.ArrayType(T.IntegerType())),
    T.StructField("stop_reason", T.StringType()),
])


def generate(requests: DataFrame, model_factory: Callable[[], object], eos_id: int,
             top_p: float = DEFAULT_TOP_P, seed: int = 0, batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Generate a continuation for each row of ``requests``.

    ``requests`` has ``request_id``, ``input_ids``, ``temperature`` and
    ``max_new_tokens``. Returns request_id, prompt_len, output_ids (prompt followed by
    the new ids, end-of-sequence included) and stop_reason (``eos`` or ``length``).
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(model_factory)
        for frame in (f.iloc[at:at + OUTPUT_ROWS] for f in frames for at in range(0, len(f), OUTPUT_ROWS)):
            prompts, outputs, reasons = [np.asarray(ids).tolist() for ids in frame["input_ids"]], [], []
            rows = (prompts, frame["temperature"].tolist(), [int(b) for b in frame["max_new_tokens"]],
                    frame["request_id"].tolist())
            for start in range(0, len(frame), batch_size):
                part = [column[start:start + batch_size] for column in rows]
                new, reason = generate_batch(model, *part, eos_id, top_p, seed)
                outputs += [np.array(p + n, dtype=np.int32) for p, n in zip(part[0], new)]
                reasons += reason
            yield pd.DataFrame({
                "request_id": frame["request_id"].astype("int64").to_numpy(),
                "prompt_len": [len(p) for p in prompts],
                "output_ids": outputs,
                "stop_reason": reasons,
            })
    ship_package(requests.sparkSession)
    cols = spread(requests.select("request_id", "input_ids", "temperature", "max_new_tokens"), "request_id")
    return cols.mapInPandas(run, GENERATION_SCHEMA)


SCORE_SCHEMA = T.StructType([
    T.StructField("loss_sum", T.DoubleType()),
    T.StructField("n_predicted", T.IntegerType()),
])


def _sequence_logprobs(model, seqs: list[list[int]]) -> list[np.ndarray]:
    if hasattr(model, "sequence_logprobs"):
        return model.sequence_logprobs(seqs)
    out = []
    for s in seqs:
        lps = model.next_logprobs([s[:i] for i in range(1, len(s))]) if len(s) > 1 else np.zeros((0, 1))
        out.append(np.array([lps[i - 1][s[i]] for i in range(1, len(s))]))
    return out


def score(examples: DataFrame, model_factory: Callable[[], object], keys: list[str],
          batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Next-token loss of each example: summed negative log-likelihood and tokens predicted."""
    if hasattr(model_factory, "score"):
        return model_factory.score(examples, keys)
    schema = T.StructType([*[examples.schema[k] for k in keys], *SCORE_SCHEMA.fields])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(model_factory)
        for frame in frames:
            for start in range(0, len(frame), batch_size):
                part = frame.iloc[start:start + batch_size]
                seqs = [list(map(int, ids)) for ids in part["input_ids"]]
                lps = _sequence_logprobs(model, seqs)
                out = part[keys].copy()
                out["loss_sum"] = [float(-np.sum(lp)) for lp in lps]
                out["n_predicted"] = [max(len(s) - 1, 0) for s in seqs]
                yield out
    ship_package(examples.sparkSession)
    return spread(examples.select(*keys, "input_ids"), *keys).mapInPandas(run, schema)
