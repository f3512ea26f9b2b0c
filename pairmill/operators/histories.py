"""The conversation that led up to a pair: the comments above it in its thread, as chat turns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairmill.functions.text import DEFAULT_MASKS, clean_text
from pairmill.session import written

TURNS = "array<struct<role:string,content:string>>"


def reply_chains(replies: DataFrame, edges: DataFrame) -> DataFrame:
    """For each reply the rows of the chain above it: ``shard_idx``, ``reply`` and ``chain``.

    ``replies`` has ``shard_idx`` and ``reply``, a row position; ``edges`` gives the one parent
    of every reply. ``chain`` starts with the reply itself and goes up until a comment has no
    edge or was met before, so cycles end.

    The known part of a chain doubles in every round: each of its rows is joined with the
    row that lies as far above it as the chain is long. A chain of a thousand comments takes ten
    rounds. Chains that have ended leave the rounds.
    """
    jumps = written(edges.select("shard_idx", F.col("child_row_idx").alias("row"), F.col("parent_row_idx").alias("above")), "jumps")
    growing = replies.select("shard_idx", "reply", F.array("reply").alias("chain"))
    ended, length = None, 1
    while True:
        known = growing.select("shard_idx", "reply", F.posexplode("chain").alias("at", "row"))
        further = (known.join(jumps, ["shard_idx", "row"]).groupBy("shard_idx", "reply")
                   .agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "above"))), lambda x: x["above"]).alias("more")))
        chain = F.concat("chain", F.coalesce("more", F.array().cast("array<bigint>")))
        grown = written(growing.join(further, ["shard_idx", "reply"], "left").select(
            "shard_idx", "reply", F.size(chain).alias("length"), F.array_distinct(chain).alias("chain")), "chains")
        length *= 2
        # A chain that came back to one of its rows only repeats itself from there on.
        grows = (F.col("length") == length) & (F.size("chain") == length)
        done = grown.where(~grows).drop("length")
        ended, growing = done if ended is None else ended.union(done), grown.where(grows).drop("length")
        if growing.isEmpty():
            return ended
        steps = jumps.select("shard_idx", F.col("row").alias("above"), F.col("above").alias("_next"))
        jumps = written(jumps.join(steps, ["shard_idx", "above"]).select("shard_idx", "row", F.col("_next").alias("above")), "jumps")


def with_history(pairs: DataFrame, edges: DataFrame, usable: DataFrame,
                 masks: Sequence[tuple[str, str]] = DEFAULT_MASKS) -> DataFrame:
    """Add ``history`` to pairs: the cleaned comments before the instruction, oldest first.

    ``pairs`` name their edge by ``shard_idx`` and ``reply``, the row of the response. Roles
    alternate and the last turn is the assistant's, since the instruction is the user's. A
    pair whose instruction starts its conversation has an empty history.
    """
    chains = written(reply_chains(pairs.select("shard_idx", "reply"), edges), "reply-chains")
    above = chains.select("shard_idx", "reply", F.posexplode("chain").alias("at", "row_idx")).where("at >= 2")
    texts = above.join(usable.select("shard_idx", "row_idx", "body"), ["shard_idx", "row_idx"])
    turn = F.struct((-F.col("at")).alias("order"), F.when(F.col("at") % 2 == 0, "assistant").otherwise("user").alias("role"),
                    clean_text("body", masks).alias("content"))
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda x: F.struct(x["role"].alias("role"), x["content"].alias("content")))
    histories = texts.groupBy("shard_idx", "reply").agg(turns.alias("history"))
    return pairs.join(histories, ["shard_idx", "reply"], "left").withColumn(
        "history", F.coalesce("history", F.array().cast(TURNS)))
