"""Jobs over pair files, chat requests and stored conversations: ``job(spark, tables_dir)``.

Pair files arrive as a table of raw lines (file, line_no, line); requests as the chat
app logs them. Everything here is built-in Spark expressions: validation, message
assembly and template rendering never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairmill.functions import chat
from pairmill.operators import requests as req_ops
from pairmill.session import fresh_dir
from pairmill.sources import pair_files
from pairmill.sources.tables import read_table

TRAINING_PROMPT = "training"
APP_PROMPT = "app"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pair_lines")


def _prompts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "system_prompts")


# Pair files


def load_pair_files(spark: SparkSession, root: str) -> DataFrame:
    """Valid pair-file lines decoded against the pair schema."""
    return pair_files.load_pair_lines(_lines(spark, root))


def quarantine_bad_pair_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write invalid pair-file lines with their reason to a quarantine table and return it."""
    out = fresh_dir(spark, "pair-quarantine")
    pair_files.quarantine_pair_lines(_lines(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def pair_to_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each valid pair as [system, user, assistant] with the training system prompt."""
    pairs = req_ops.attach_system_prompt(load_pair_files(spark, root), _prompts(spark, root), TRAINING_PROMPT)
    msgs = chat.messages(chat.message("system", F.col("_system")), chat.message("user", F.col("instruction")),
                         chat.message("assistant", F.col("response")))
    return pairs.select("file", "line_no", msgs.alias("messages"))


def _set_aside(rows: DataFrame, label: str, folder: str | None) -> None:
    """Write rejected rows to ``folder``, or to a new one below the shared folder if none is named."""
    rows.write.mode("errorifexists").parquet(folder or fresh_dir(rows.sparkSession, label))


def format_training_text(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Render every valid pair as one training text; invalid lines go to the new folder ``rejects``."""
    _set_aside(pair_files.quarantine_pair_lines(_lines(spark, root)), "pair-quarantine", rejects)
    msgs = pair_to_messages(spark, root)
    return msgs.select("file", "line_no", pair_files.file_split("file").alias("split"),
                       chat.render(F.col("messages"), add_generation_prompt=False).alias("text"))


# Chat requests


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_requests")


def validate_chat_requests(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Each request with app defaults filled and the first reason it is rejected.

    Rejected requests also go, whole, to the new folder ``rejects``.
    """
    checked = req_ops.validate_requests(_requests(spark, root))
    _set_aside(checked.where(~F.col("valid")), "request-quarantine", rejects)
    return checked.select("request_id", "temperature", "max_new_tokens", "sampled", "valid", "reason")


def dedup_request_retries(spark: SparkSession, root: str) -> DataFrame:
    """One row per logical request: its first received attempt."""
    return req_ops.dedup_request_retries(_requests(spark, root))


def request_session_load(spark: SparkSession, root: str) -> DataFrame:
    """Per chat session: requests, logical requests, retries and share of all traffic."""
    reqs = _requests(spark, root)
    return req_ops.session_load(reqs, reqs.count())


def request_to_messages(spark: SparkSession, root: str) -> DataFrame:
    """System prompt, history unchanged and the new message, for every request with a message."""
    return req_ops.request_messages(_requests(spark, root), _prompts(spark, root), APP_PROMPT).select(
        "request_id", "messages")


def prompt_to_messages(spark: SparkSession, root: str) -> DataFrame:
    """System prompt and message only, ignoring history."""
    return req_ops.prompt_messages(_requests(spark, root), _prompts(spark, root), TRAINING_PROMPT).select(
        "request_id", "messages")


def render_chat_prompts(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Prompt text with an open assistant turn; requests with null message parts go to the new folder ``rejects``."""
    msgs = request_to_messages(spark, root)
    bad = chat.has_null_part(F.col("messages"))
    _set_aside(msgs.where(bad), "request-null-parts", rejects)
    return msgs.where(~bad).select("request_id", chat.render(F.col("messages"), True).alias("prompt_text"))


# Stored conversations


def conversation_requests(spark: SparkSession, root: str) -> DataFrame:
    """Stored conversations turned into requests (last user turn, earlier non-system turns)."""
    return req_ops.conversation_requests(read_table(spark, root, "conversations"))


def render_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Conversations rendered with the app system prompt into prompts ready for generation."""
    convs = req_ops.attach_system_prompt(conversation_requests(spark, root), _prompts(spark, root), APP_PROMPT)
    msgs = chat.with_history(chat.message("system", F.col("_system")), F.col("history"),
                             chat.message("user", F.col("message")))
    df = convs.select("conv_id", msgs.alias("messages"))
    no_null_text = ~F.exists("messages", lambda m: m["content"].isNull())
    return df.where(no_null_text & ~chat.has_null_part(F.col("messages"))).select(
        "conv_id", chat.render(F.col("messages"), True).alias("prompt_text"),
        F.size("messages").alias("n_messages"))
