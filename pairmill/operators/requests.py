"""Chat requests and stored conversations: validation, retry collapse and message assembly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairmill.functions import chat
from pairmill.functions.text import WS
from pairmill.schemas import MESSAGES

#: The chat app's defaults and accepted input ranges.
DEFAULT_TEMPERATURE = 0.8
DEFAULT_MAX_NEW_TOKENS = 256
TEMPERATURE_RANGE = (0.0, 1.5)
MAX_TOKENS_RANGE = (32, 512)
HISTORY_ROLES = ("user", "assistant")


def system_prompt(prompts: DataFrame, name: str) -> DataFrame:
    """The one-row table holding the text of the named system prompt, keyed for a join."""
    return prompts.where(F.col("name") == name).select(F.lit(name).alias("_prompt"), F.col("text").alias("_system"))


def attach_system_prompt(df: DataFrame, prompts: DataFrame, name: str) -> DataFrame:
    """Add column ``_system``; the prompt table is one row, so it is broadcast."""
    return df.withColumn("_prompt", F.lit(name)).join(F.broadcast(system_prompt(prompts, name)), "_prompt").drop("_prompt")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Fill the app defaults and give each request the first reason it is rejected, if any."""
    temp = F.coalesce(F.col("temperature"), F.lit(DEFAULT_TEMPERATURE))
    budget = F.coalesce(F.col("max_new_tokens"), F.lit(DEFAULT_MAX_NEW_TOKENS))
    blank = F.col("message").isNull() | ~F.col("message").rlike(f"[^{WS}]")
    bad_history = F.coalesce(F.exists("history", lambda m: ~F.coalesce(m["role"].isin(*HISTORY_ROLES), F.lit(False))
                                      | m["content"].isNull()), F.lit(False))
    reason = (F.when(blank, "no_message")
              .when(~temp.between(*TEMPERATURE_RANGE), "bad_temperature")
              .when(~budget.between(*MAX_TOKENS_RANGE), "bad_max_tokens")
              .when(bad_history, "bad_history"))
    return (requests.withColumn("temperature", temp.cast("double"))
            .withColumn("max_new_tokens", budget.cast("int"))
            .withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .withColumn("sampled", F.col("temperature") > 0))


def dedup_request_retries(requests: DataFrame) -> DataFrame:
    """One row per logical request (session, client sequence): the first received attempt."""
    first = F.min_by("request_id", F.struct("received_at", "request_id"))
    return (requests.groupBy("session_id", "client_seq")
            .agg(first.alias("request_id"), F.count(F.lit(1)).alias("n_attempts"),
                 F.max("received_at").alias("last_received_at")))


def session_load(requests: DataFrame, total: int) -> DataFrame:
    """Per chat session: attempts, logical requests, retries, share of ``total`` and time span.

    Two partial aggregations: first per logical request (session, client sequence), then
    per session, so a session holding a large share of the traffic is spread over many
    tasks in the first step and combined on the map side in the second.
    """
    per_request = (requests.groupBy("session_id", "client_seq")
                   .agg(F.count(F.lit(1)).alias("_n"), F.min("received_at").alias("_first"),
                        F.max("received_at").alias("_last")))
    return (per_request.groupBy("session_id")
            .agg(F.sum("_n").alias("n_requests"), F.count(F.lit(1)).alias("n_logical"),
                 F.min("_first").alias("first_received_at"), F.max("_last").alias("last_received_at"))
            .select("session_id", "n_requests", "n_logical",
                    (F.col("n_requests") - F.col("n_logical")).alias("n_retries"),
                    (F.col("n_requests") / F.lit(max(total, 1))).alias("share"),
                    "first_received_at", "last_received_at"))


def request_messages(requests: DataFrame, prompts: DataFrame, prompt_name: str = "app") -> DataFrame:
    """System prompt, the stored history unchanged, then the new user message."""
    df = attach_system_prompt(requests.where(F.col("message").isNotNull()), prompts, prompt_name)
    msgs = chat.with_history(chat.message("system", F.col("_system")), F.col("history"),
                             chat.message("user", F.col("message")))
    return df.withColumn("messages", msgs).drop("_system")


def prompt_messages(requests: DataFrame, prompts: DataFrame, prompt_name: str = "training") -> DataFrame:
    """System prompt and the user message only, as the one-prompt tool builds them."""
    df = attach_system_prompt(requests.where(F.col("message").isNotNull()), prompts, prompt_name)
    msgs = chat.messages(chat.message("system", F.col("_system")), chat.message("user", F.col("message")))
    return df.withColumn("messages", msgs).drop("_system")


def conversation_requests(conversations: DataFrame) -> DataFrame:
    """Stored conversations as requests: the last user turn and the earlier non-system turns.

    Exact repeats count once; a conversation with two different rows for one turn, or
    without a user turn, is left out. A conversation is a bounded unit (its turns) and
    its history is part of the output row, so the whole job is one aggregation by
    ``conv_id``: a de-duplicating collection of the turns (combined on the map side),
    then array expressions for the clash check, the last user turn and the history.
    """
    grouped = conversations.groupBy("conv_id").agg(
        F.collect_set(F.struct("turn", "role", "text")).alias("_rows"))
    # Distinct rows of one conversation that share a turn (null turns included) clash.
    clash = F.size(F.array_distinct(F.transform("_rows", lambda r: r["turn"]))) < F.size("_rows")
    users = F.filter("_rows", lambda r: (r["role"] == "user") & r["turn"].isNotNull())
    with_last = (grouped.where(~clash)
                 .select("conv_id", "_rows", F.array_max(F.transform(users, lambda r: r["turn"])).alias("_last"))
                 .where(F.col("_last").isNotNull()))
    message = F.filter("_rows", lambda r: r["turn"] == F.col("_last"))[0]["text"]
    earlier = F.filter("_rows", lambda r: (r["turn"] < F.col("_last")) & ~r["role"].eqNullSafe("system"))
    # Turns below the last one are non-null and unique, so sorting the structs orders by turn.
    history = F.transform(F.array_sort(earlier),
                          lambda t: F.struct(t["role"].alias("role"), t["text"].alias("content")))
    return with_last.select("conv_id", message.alias("message"), history.cast(MESSAGES).alias("history"))
