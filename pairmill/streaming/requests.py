"""Streaming request rendering: each logical request is rendered once, retries ignored.

Requests arrive in time order with late rows. A logical request is (session_id,
client_seq); its chosen attempt is the earliest received (ties to the least request
id). Every attempt is rendered in the JVM as it arrives; a state keyed by the logical
request keeps the chosen attempt (receive time in microseconds, request id), and an
attempt is appended to the claims table only when its logical request is new or the
attempt is earlier than the stored one, so a late earlier attempt still wins. Each
batch touches only its own keys. A commit log makes a replayed batch add nothing, and
the resolved table holds one row per logical request even after restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pairmill.functions import chat
from pairmill.operators import requests as req_ops
from pairmill.session import ship_package
from pairmill.streaming import claims

CLAIM_SCHEMA = ("session_id bigint, client_seq bigint, received_at timestamp_ntz, request_id bigint, "
                "prompt_text string")
KEY = ["session_id", "client_seq"]
CHOSEN_SCHEMA = "session_id bigint, client_seq bigint, _at bigint, request_id bigint, prompt_text string"
STATE_SCHEMA = "at bigint, request_id bigint"


def rendered_attempts(batch: DataFrame, prompts: DataFrame, prompt_name: str = "app") -> DataFrame:
    """Every attempt with its receive time in microseconds and its prompt text (null if unrenderable)."""
    with_prompt = req_ops.attach_system_prompt(batch, prompts, prompt_name)
    msgs = chat.with_history(chat.message("system", F.col("_system")), F.col("history"),
                             chat.message("user", F.col("message")))
    text = F.when(F.col("message").isNotNull() & ~chat.has_null_part(msgs), chat.render(msgs, True))
    return with_prompt.select(*KEY, F.unix_micros(F.col("received_at").cast("timestamp")).alias("_at"),
                              "request_id", text.alias("prompt_text"))


def keep_earliest(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit a logical request's attempt when the request is new or the attempt is earlier."""
    best = None
    for frame in frames:
        if frame.empty:
            continue
        row = frame.sort_values(["_at", "request_id"]).iloc[0]
        cand = (int(row["_at"]), int(row["request_id"]), row["prompt_text"])
        if best is None or cand[:2] < best[:2]:
            best = cand
    if best is None or (state.exists and tuple(state.get) <= best[:2]):
        return
    state.update(best[:2])
    text = None if pd.isna(best[2]) else best[2]
    yield pd.DataFrame({"session_id": [key[0]], "client_seq": [key[1]], "_at": [best[0]],
                        "request_id": [best[1]], "prompt_text": [text]})


def resolved_prompts(spark: SparkSession, table: str) -> DataFrame:
    """One row per logical request whose chosen attempt renders: session_id, client_seq, request_id, prompt_text."""
    rows = claims.read_claims(spark, table, CLAIM_SCHEMA)
    best = rows.groupBy(*KEY).agg(F.min(F.struct("received_at", "request_id", "prompt_text")).alias("b"))
    return (best.select(*KEY, F.col("b.request_id").alias("request_id"), F.col("b.prompt_text").alias("prompt_text"))
            .where(F.col("prompt_text").isNotNull()))


def start_request_rendering(spark: SparkSession, landing: str, schema: str, prompts: DataFrame, table: str,
                            checkpoint: str, files_per_batch: int = 1, prompt_name: str = "app",
                            once: bool = True, interval: str = "1 minute"):
    """Start the stream over landing request files; with ``once`` it stops when none is left."""
    ship_package(spark)  # the state function runs in Python workers
    prompt_rows = prompts.checkpoint(eager=True)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    chosen = (rendered_attempts(stream, prompt_rows, prompt_name)
              .groupBy(*KEY)
              .applyInPandasWithState(keep_earliest, CHOSEN_SCHEMA, STATE_SCHEMA, "append",
                                      GroupStateTimeout.NoTimeout))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        query = claims.query_of(batch)
        if claims.is_committed(spark, table, query, batch_id):
            # Stored already; run the batch so that the state stores advance.
            batch.write.format("noop").mode("overwrite").save()
            return
        rows = batch.select(*KEY, F.timestamp_micros("_at").cast("timestamp_ntz").alias("received_at"),
                            "request_id", "prompt_text")
        rows = claims.improvements(rows, table, query, KEY, ["received_at", "request_id"])
        claims.append_batch(rows, table, query, batch_id)

    writer = chosen.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).outputMode("append")
    started = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return started.start()
