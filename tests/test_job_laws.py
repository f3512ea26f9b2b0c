"""Jobs without reference SQL, against brute-force versions in Python or exact laws.

The model jobs run with the Spark-fitted bigram model, so these tests check the jobs
(coverage, determinism, exact bookkeeping), not model quality.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from table_folders import tables
from pairmill.functions.text import ASCII_WS
from pairmill.plans import chat_jobs, comment_jobs, model_jobs

SF = "sf0.01"


def _rank_within(values: list[int], v: int, q: float, accuracy: int) -> bool:
    """True when ``v`` sits at a rank within the approximate-percentile error of ``q``."""
    n = len(values)
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    target = max(1, math.ceil(q * n))
    slack = n / accuracy + 1
    return below + 1 - slack <= target <= upto + slack


def test_approx_body_length_quantiles_within_rank_error(spark):
    root = tables(SF)
    lengths = [r[0] for r in comment_jobs.scan_community_comments(spark, root)
               .where(F.col("body").isNotNull()).select(F.length("body")).collect()]
    got = comment_jobs.approx_body_length_quantiles(spark, root).collect()
    assert [r["q"] for r in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in got:
        assert _rank_within(lengths, r["length_at"], r["q"], 10_000), r


def test_approx_distinct_pairs_is_close_to_the_exact_count(spark):
    root = tables(SF)
    row = comment_jobs.approx_distinct_pairs(spark, root).first()
    exact = comment_jobs.dedup_pairs(spark, root).count()
    assert row["n_kept"] == comment_jobs.top_pairs_per_thread(spark, root).count()
    assert abs(row["est_pairs"] - exact) <= max(2, 0.05 * exact)


def _render(messages: list[tuple[str, str]]) -> str:
    return "".join(f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in messages)


def _valid_pair(line: str):
    text = line[1:] if line.startswith("\ufeff") else line
    try:
        obj = json.loads(text.strip(ASCII_WS))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    a, b = obj.get("instruction"), obj.get("response")
    return (a, b) if isinstance(a, str) and isinstance(b, str) else None


def test_format_training_text_matches_python(spark):
    root = tables(SF)
    prompts = {r["name"]: r["text"] for r in spark.read.parquet(f"{root}/system_prompts.parquet").collect()}
    want = {}
    for r in spark.read.parquet(f"{root}/pair_lines.parquet").collect():
        pair = _valid_pair(r["line"])
        if pair is None:
            continue
        split = "train" if r["file"].endswith("/train.jsonl") else "val" if r["file"].endswith("/val.jsonl") else None
        text = _render([("system", prompts["training"]), ("user", pair[0]), ("assistant", pair[1])])
        want[(r["file"], r["line_no"])] = (split, text)
    got = {(r["file"], r["line_no"]): (r["split"], r["text"])
           for r in chat_jobs.format_training_text(spark, root).collect()}
    assert got == want


def test_answers_cover_each_valid_logical_request_once(spark):
    root = tables(SF)
    reqs = spark.read.parquet(f"{root}/chat_requests.parquet")
    checked = chat_jobs.validate_chat_requests(spark, root)
    valid = reqs.join(checked.where("valid").select("request_id"), "request_id", "left_semi")
    first = valid.groupBy("session_id", "client_seq").agg(
        F.min_by("request_id", F.struct("received_at", "request_id")).alias("request_id"))
    want = sorted(r[0] for r in first.select("request_id").collect())
    answers = model_jobs.answer_chat_requests(spark, root).collect()
    assert sorted(r["request_id"] for r in answers) == want
    again = {r["request_id"]: r["reply"] for r in model_jobs.answer_chat_requests(spark, root).collect()}
    assert {r["request_id"]: r["reply"] for r in answers} == again
    assert all(r["n_new"] >= 0 and r["stop_reason"] in ("eos", "length") for r in answers)


def test_validation_loss_is_token_weighted(spark):
    root = tables(SF)
    n_val = model_jobs.tokenize_corpus(spark, root).where(F.col("split") == "val").collect()
    lengths = {(r["file"], r["line_no"]): r["n_tokens"] for r in n_val}
    rows = model_jobs.evaluate_validation_loss(spark, root).collect()
    assert {(r["file"], r["line_no"]) for r in rows} == set(lengths)
    total_loss = sum(r["loss_sum"] for r in rows)
    total_tokens = sum(r["n_predicted"] for r in rows)
    for r in rows:
        assert r["n_predicted"] == max(lengths[(r["file"], r["line_no"])] - 1, 0)
        assert math.isclose(r["loss"], r["loss_sum"] / r["n_predicted"], rel_tol=1e-9)
        assert math.isclose(r["mean_loss"], total_loss / total_tokens, rel_tol=1e-9)
