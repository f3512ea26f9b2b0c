"""Training-data preparation: pair files to rendered chats, token ids and batch placement.

Plan: validated pair lines (JVM) -> chat messages and template text (JVM) -> token ids
(Arrow-batched pandas UDF, tokenizer loaded once per task) -> length cap (JVM array
slice) -> seeded epoch/micro-batch/step placement (distributed bucketed rank). Only the
rank shuffles; the rest is narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairmill.functions import chat
from pairmill.operators import requests as req_ops
from pairmill.operators import tokens
from pairmill.operators.ranking import with_positions
from pairmill.sources import pair_files

TRAINING_PROMPT = "training"


def training_texts(lines: DataFrame, prompts: DataFrame, prompt_name: str = TRAINING_PROMPT,
                   template: chat.ChatTemplate = chat.CHATML, split: Column | None = None) -> DataFrame:
    """Valid pair lines rendered as [system, user, assistant] chats: file, line_no, split, text.

    ``split`` is an expression over ``file``; by default a file named ``train.jsonl`` is
    training data and ``val.jsonl`` validation data (``pair_files.file_split``).
    """
    pairs = req_ops.attach_system_prompt(pair_files.load_pair_lines(lines), prompts, prompt_name)
    msgs = chat.messages(chat.message("system", F.col("_system")), chat.message("user", F.col("instruction")),
                         chat.message("assistant", F.col("response")))
    which = pair_files.file_split("file") if split is None else split
    return pairs.select("file", "line_no", which.alias("split"),
                        chat.render(msgs, add_generation_prompt=False, template=template).alias("text"))


def tokenize_texts(texts: DataFrame, spec: tokens.TokenizerSpec = tokens.TokenizerSpec()) -> DataFrame:
    """Rendered texts with their token ids and lengths."""
    return (texts.withColumn("input_ids", tokens.tokenize("text", spec))
            .withColumn("n_tokens", F.size("input_ids")))


def capped_examples(lines: DataFrame, prompts: DataFrame, name: str, max_len: int = tokens.DEFAULT_MAX_LEN,
                    spec: tokens.TokenizerSpec = tokens.TokenizerSpec(), split: Column | None = None,
                    prompt_name: str = TRAINING_PROMPT) -> DataFrame:
    """Tokenized, length-capped examples of the split ``name``; ``text_key`` is a hash of the text."""
    texts = training_texts(lines, prompts, prompt_name, split=split).where(F.col("split") == name)
    ids = tokenize_texts(texts, spec).select("file", "line_no", F.sha2("text", 256).alias("text_key"), "input_ids")
    return tokens.cap_sequence_length(ids, "input_ids", max_len)


def trainer_inputs(lines: DataFrame, prompts: DataFrame, max_len: int = tokens.DEFAULT_MAX_LEN, seed: int = 42,
                   spec: tokens.TokenizerSpec = tokens.TokenizerSpec(), split: Column | None = None,
                   prompt_name: str = TRAINING_PROMPT) -> DataFrame:
    """Examples of both splits with their ``position`` in the split, from 0.

    Training examples come in a seeded order that depends on their texts only, validation
    examples in the order of their files, so that losses can be compared line by line.
    """
    texts = training_texts(lines, prompts, prompt_name, split=split).where(F.col("split").isin("train", "val"))
    shuffled = F.when(F.col("split") == "train", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("text")), 256))
    placed = with_positions(texts, "split", [shuffled, F.col("file"), F.col("line_no")], "position")
    ids = placed.select("file", "line_no", "split", "position", tokens.tokenize("text", spec).alias("input_ids"))
    return tokens.cap_sequence_length(ids, "input_ids", max_len).select(
        "file", "line_no", "split", "position", "input_ids", "n_tokens", "truncated")


def prepare_examples(lines: DataFrame, prompts: DataFrame, max_len: int = tokens.DEFAULT_MAX_LEN,
                     epochs: int = 1, batch: int = 2, accumulation: int = 8, seed: int = 42,
                     spec: tokens.TokenizerSpec = tokens.TokenizerSpec(), split: Column | None = None,
                     prompt_name: str = TRAINING_PROMPT) -> DataFrame:
    """Tokenized, length-capped training-split examples placed into epochs and batches.

    The order depends on the seed and the texts, not on the files that hold them.
    """
    capped = capped_examples(lines, prompts, "train", max_len, spec, split, prompt_name)
    placed = tokens.assign_training_batches(capped, ["text_key"], epochs, batch, accumulation, seed,
                                            ties=["file", "line_no"])
    return placed.select("file", "line_no", "epoch", "position", "micro_batch", "step",
                         "input_ids", "n_tokens", "truncated")
