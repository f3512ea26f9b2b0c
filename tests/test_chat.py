"""Message assembly and chat-template rendering, with a made-up system prompt."""

from __future__ import annotations

from pyspark.sql import functions as F

from pairmill.functions import chat
from pairmill.operators import requests as req_ops

# Made-up system prompt for the test, with inner and trailing newlines kept byte for byte.
SYSTEM = "Be brief.\nBe kind.\n"
PROMPTS = [(1, "training", SYSTEM), (2, "app", "Be brief. Be kind.")]
REQ_SCHEMA = ("request_id bigint, session_id bigint, client_seq bigint, message string, "
              "history array<struct<role:string,content:string>>, temperature double, max_new_tokens int, "
              "received_at timestamp_ntz")


def _prompts(spark):
    return spark.createDataFrame(PROMPTS, "prompt_id bigint, name string, text string")


def _requests(spark, rows):
    import datetime
    t = datetime.datetime(2023, 12, 1)
    return spark.createDataFrame([(i, 1, i, m, h, 0.5, 64, t) for i, (m, h) in enumerate(rows)], REQ_SCHEMA)


def test_pair_to_messages_and_training_render(spark):
    df = spark.createDataFrame([("I?", "R.")], "instruction string, response string")
    msgs = chat.messages(chat.message("system", F.lit(SYSTEM)), chat.message("user", F.col("instruction")),
                         chat.message("assistant", F.col("response")))
    row = df.select(msgs.alias("m"), chat.render(msgs, add_generation_prompt=False).alias("t")).first()
    assert [(m["role"], m["content"]) for m in row["m"]] == [("system", SYSTEM), ("user", "I?"), ("assistant", "R.")]
    assert row["t"] == (f"<|im_start|>system\n{SYSTEM}<|im_end|>\n<|im_start|>user\nI?<|im_end|>\n"
                        "<|im_start|>assistant\nR.<|im_end|>\n")


def test_prompt_to_messages_ignores_history(spark):
    reqs = _requests(spark, [("P", [("user", "U"), ("assistant", "A")])])
    row = req_ops.prompt_messages(reqs, _prompts(spark), "training").first()
    assert [(m["role"], m["content"]) for m in row["messages"]] == [("system", SYSTEM), ("user", "P")]
    text = reqs.sparkSession.createDataFrame([row]).select(chat.render(F.col("messages"), True).alias("t")).first()["t"]
    assert text.endswith("<|im_start|>user\nP<|im_end|>\n<|im_start|>assistant\n")


def test_request_to_messages_keeps_history_unchanged(spark):
    reqs = _requests(spark, [("P", [("user", "U"), ("assistant", "A")]), ("P", []), ("P", None),
                             (None, None), ("P", [("User", None)])])
    rows = {r["request_id"]: [(m["role"], m["content"]) for m in r["messages"]]
            for r in req_ops.request_messages(reqs, _prompts(spark), "app").collect()}
    app = "Be brief. Be kind."
    assert rows[0] == [("system", app), ("user", "U"), ("assistant", "A"), ("user", "P")]
    assert rows[1] == rows[2] == [("system", app), ("user", "P")]
    assert 3 not in rows
    assert rows[4] == [("system", app), ("User", None), ("user", "P")]


def test_null_parts_are_detected_not_rendered(spark):
    df = spark.createDataFrame([([("user", None)],), ([("user", "x")],)], "m array<struct<role:string,content:string>>")
    got = [(r["bad"], r["t"]) for r in df.select(chat.has_null_part(F.col("m")).alias("bad"),
                                                   chat.render(F.col("m"), False).alias("t")).collect()]
    assert got[0][0] is True and got[1] == (False, "<|im_start|>user\nx<|im_end|>\n")


def test_validate_requests_reasons_and_defaults(spark):
    import datetime
    t = datetime.datetime(2023, 12, 1)
    rows = [(1, 1, 1, "hi", None, None, None, t), (2, 1, 2, "  　", None, 0.5, 64, t),
            (3, 1, 3, "hi", None, 1.6, 64, t), (4, 1, 4, "hi", None, 0.0, 600, t),
            (5, 1, 5, "hi", [("system", "x")], 0.0, 64, t), (6, 1, 6, "hi", [("assistant", "x")], 0.0, 32, t)]
    got = {r["request_id"]: (r["temperature"], r["max_new_tokens"], r["reason"], r["valid"], r["sampled"])
           for r in req_ops.validate_requests(spark.createDataFrame(rows, REQ_SCHEMA)).collect()}
    assert got[1] == (0.8, 256, None, True, True)
    assert got[2][2] == "no_message" and got[3][2] == "bad_temperature" and got[4][2] == "bad_max_tokens"
    assert got[5][2] == "bad_history" and got[6] == (0.0, 32, None, True, False)
