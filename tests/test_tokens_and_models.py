"""Token jobs against direct tokenizer calls, and the generation and scoring jobs.

The model here is the Spark-fitted bigram model: these tests check the Spark jobs
(determinism, per-row settings, batching, held-out scoring), not model quality.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from table_folders import tables
from test_plans import plan_of
from pairmill.operators import bigram, generation
from pairmill.plans import model_jobs, training
from pairmill.session import fresh_dir
from pairmill.sources.tables import read_table


def test_training_batches_are_a_permutation(spark):
    df = model_jobs.assign_training_batches(spark, tables("sf0.01"))
    n = df.count()
    assert sorted(r[0] for r in df.select("position").collect()) == list(range(n))
    assert df.where(F.col("micro_batch") != F.floor(F.col("position") / 2)).count() == 0
    assert df.where(F.col("step") != F.floor(F.col("position") / 16)).count() == 0


def _small_model(spark):
    ids = training.tokenize_texts(training.training_texts(read_table(spark, tables("sf0.01"), "pair_lines"),
                                                          read_table(spark, tables("sf0.01"), "system_prompts")))
    return ids, model_jobs.fit_dry_run_model(ids.where(F.col("split") == "train"))


def test_bigram_model_is_a_distribution(spark):
    _, factory = _small_model(spark)
    model = factory()
    lp = model.next_logprobs([[50257, 10057], [], [198]])
    assert np.allclose(np.exp(lp).sum(axis=1), 1.0)
    seq = [50257, 10057, 198, 1639, 389]
    direct = [model.next_logprobs([seq[:i]])[0][seq[i]] for i in range(1, len(seq))]
    assert np.allclose(model.sequence_logprobs([seq])[0], direct)


def test_held_out_loss_beats_uniform(spark):
    ids, factory = _small_model(spark)
    scored = generation.score(ids.where(F.col("split") == "val"), factory, ["file", "line_no"])
    total = scored.agg(F.sum("loss_sum"), F.sum("n_predicted")).first()
    assert total[0] / total[1] < math.log(factory.vocab_size)


def test_generation_is_deterministic_and_honours_settings(spark):
    ids, factory = _small_model(spark)
    eos = model_jobs._eos_id()
    prompts = (ids.limit(12).select(F.monotonically_increasing_id().alias("request_id"), "input_ids")
               .withColumn("temperature", F.when(F.col("request_id") % 3 == 0, F.lit(0.0)).otherwise(F.lit(0.9)))
               .withColumn("max_new_tokens", (F.col("request_id") % 4 * 8 + 4).cast("int"))).checkpoint()
    a = {r["request_id"]: r for r in generation.generate(prompts, factory, eos, seed=1, batch_size=5).collect()}
    b = {r["request_id"]: r for r in generation.generate(prompts.repartition(3), factory, eos, seed=1,
                                                         batch_size=2).collect()}
    assert {k: v["output_ids"] for k, v in a.items()} == {k: v["output_ids"] for k, v in b.items()}
    for row in prompts.collect():
        out = a[row["request_id"]]
        new = out["output_ids"][out["prompt_len"]:]
        assert out["output_ids"][:out["prompt_len"]] == row["input_ids"]
        assert len(new) <= row["max_new_tokens"]
        assert (out["stop_reason"] == "eos") == (new[-1] == eos)
        if row["temperature"] == 0:
            model = factory()
            ctx = list(row["input_ids"])
            for tok in new:
                assert tok == int(np.argmax(model.next_logprobs([ctx])[0]))
                ctx.append(tok)


class _Fixed:
    """A random generator that gives one number."""

    def __init__(self, number: float):
        self.number = number

    def random(self) -> float:
        return self.number


def test_bigram_draws_equal_those_from_the_whole_vocabulary():
    rng, vocab = np.random.default_rng(3), 3000
    prev, following = rng.zipf(1.3, (2, 20_000)) % vocab
    pairs, n = np.unique(prev * vocab + following, return_counts=True)
    model = bigram.BigramModel(pairs // vocab, pairs % vocab, n, vocab, 0.1)
    top_p = math.e / 3  # no sum of counts has exactly this share
    for context in ([], [1], [2, 7], [2999], [vocab]):
        logp = model.next_logprobs([context])[0]
        assert model.sample(context, 0.0, top_p, _Fixed(0.5)) == int(np.argmax(logp))
        for temperature in (0.05, 0.7, 1.0, 1.5, 2.0):
            q = np.exp((logp - logp.max()) / temperature)
            order = np.lexsort((np.arange(vocab), -q.round(14)))
            running = np.cumsum(q[order]) / q.sum()
            running = running[:np.searchsorted(running, top_p) + 1]
            for at in rng.random(20):
                want = order[np.searchsorted(running, at * running[-1], side="right")]
                assert model.sample(context, temperature, top_p, _Fixed(at)) == want


def test_generation_does_not_list_the_vocabulary_for_a_model_that_samples():
    model = bigram.BigramModel(np.array([1, 2]), np.array([2, 3]), np.array([5, 5]), 10, 0.1)
    model.next_logprobs = None
    assert generation.generate_batch(model, [[1], [1]], [0.0, 0.0], [5, 1], [1, 2], eos_id=3) == ([[2, 3], [2]], ["eos", "length"])


def test_scoring_joins_the_counts_instead_of_loading_them(spark):
    train = spark.createDataFrame([([1, 2, 3, 1, 2],), ([2, 2],), ([4],)], "input_ids array<int>")
    factory = bigram.BigramModelFactory(bigram.fit_bigram_counts(train, "input_ids", fresh_dir(spark, "bigram")), 10)
    rows = [("a", [1, 2, 1, 2, 3]), ("a", [9, 8]), (None, [3, 1]), (None, [3, 1]), ("b", [5]), ("c", []), ("d", [1, 10, 2])]
    scored = generation.score(spark.createDataFrame(rows, "k string, input_ids array<int>"), factory, ["k"])
    assert "MapInPandas" not in plan_of(scored)
    losses = [-lp.sum() + 0.0 for lp in factory().sequence_logprobs([ids for _, ids in rows])]
    want = [(str(k), max(len(ids) - 1, 0), loss) for (k, ids), loss in zip(rows, losses)]
    got = [(str(r["k"]), r["n_predicted"], r["loss_sum"]) for r in scored.collect()]
    assert [g[:2] for g in sorted(got)] == [w[:2] for w in sorted(want)]
    assert np.allclose([g[2] for g in sorted(got)], [w[2] for w in sorted(want)], rtol=1e-12)
