"""Outputs served per request, and the word-pair loss, against plain Python."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from table_folders import tables
from oracle import diff, duck, duck_rows, same_rows, spark_rows
from pairmill.operators.bigram_loss import validation_loss
from pairmill.plans import model_jobs

ANSWERED_SQL = """WITH chosen AS (
  SELECT session_id, client_seq, arg_min(request_id, (received_at, request_id)) AS request_id
  FROM chat_requests GROUP BY ALL)
SELECT session_id, client_seq, c.request_id, gen_id, finished_at, stop_reason,
       CASE WHEN len(output_ids) >= prompt_len THEN output_ids[prompt_len + 1:] END AS completion_ids
FROM chosen c LEFT JOIN generations g USING (request_id)"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_answered_outputs(spark, scale):
    df = model_jobs.answered_request_outputs(spark, tables(scale))
    got, want = spark_rows(df), duck_rows(duck(tables(scale)), ANSWERED_SQL, df.columns)
    assert same_rows(got, want), diff(got, want)


def test_word_pair_loss(spark):
    # Made-up texts with repeats, unseen words and a text without any pair.
    texts = [("t", 1, "train", "a b a b c"), ("t", 2, "train", " a b a b c "), ("t", 3, "train", "d"),
             ("v", 1, "val", "a b a b"), ("v", 2, "val", "c x y"), ("v", 3, "val", "a"), (None, 4, None, "a b")]
    rows = validation_loss(spark.createDataFrame(texts, "file string, line_no long, split string, text string")).collect()
    pairs, firsts, words = Counter(), Counter(), set()
    for _, _, split, text in texts:
        if split == "train":
            words.update(text.split())
            for a, b in zip(text.split(), text.split()[1:], strict=False):
                pairs[a, b] += 1
                firsts[a] += 1
    losses = {n: [-math.log((pairs[a, b] + 1) / (firsts[a] + len(words) + 1))
                  for a, b in zip(text.split(), text.split()[1:], strict=False)]
              for _, n, split, text in texts if split == "val"}
    every = [x for found in losses.values() for x in found]
    assert len(rows) == 3
    for row in rows:
        found = losses[row["line_no"]]
        assert row["n_tokens"] == len(found)
        assert row["loss"] == (pytest.approx(sum(found) / len(found)) if found else None)
        assert row["split_loss"] == pytest.approx(sum(every) / len(every))


def test_loss_job_covers_the_validation_lines(spark):
    rows = model_jobs.bigram_validation_loss(spark, tables("sf0.01")).collect()
    assert rows and all(r["loss"] > 0 and r["file"].endswith("val.jsonl") for r in rows)
