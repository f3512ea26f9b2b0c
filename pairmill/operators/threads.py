"""Threads, reply edges and the top pairs of each thread.

A thread is ``(shard_idx, link_id)`` with ``scope="shard"`` (replies meet parents only
in their own file) or ``link_id`` alone with ``scope="global"``. A null ``link_id`` is
one thread. Null-safe equality is expressed with two non-null key columns, a null flag
and the coalesced id, so that joins and windows hash on plain keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairmill.functions.text import DEFAULT_MASKS, clean_text
from pairmill.session import ensure_checkpoint_dir

SCOPES = ("shard", "global")
DEFAULT_K = 3


def thread_cols(scope: str) -> list[str]:
    """Key columns of a thread; ``_tnull`` and ``_tkey`` encode a null-safe ``link_id``."""
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}, not {scope!r}")
    return ["shard_idx", "_tnull", "_tkey"] if scope == "shard" else ["_tnull", "_tkey"]


def with_thread_key(df: DataFrame) -> DataFrame:
    return df.select("*", F.col("link_id").isNull().alias("_tnull"),
                     F.coalesce(F.col("link_id"), F.lit("")).alias("_tkey"))


def _pos(prefix: str = "") -> Column:
    return F.struct(F.col(f"{prefix}shard_idx").alias("s"), F.col(f"{prefix}row_idx").alias("r"))


def reply_candidates(usable: DataFrame) -> DataFrame:
    """Usable comments whose parent is a comment (``t1_`` prefix), with its bare id."""
    return (usable.where(F.col("parent_id").startswith("t1_"))
            .select("*", F.expr("substr(parent_id, 4)").alias("parent_key")))


def parent_per_id(usable: DataFrame, scope: str = "shard") -> DataFrame:
    """One parent row per id in a thread: the usable row at the greatest position.

    Earlier rows with the same id stay children. Returns thread keys, ``id``,
    ``parent_shard_idx``, ``parent_row_idx``, ``link_id``, ``body``, ``score_value``
    and ``n_rows``.
    """
    group = [*thread_cols(scope), "id"]
    last = F.max_by(F.struct("shard_idx", "row_idx", "link_id", "body", "score_value"), _pos())
    out = with_thread_key(usable).groupBy(*group).agg(last.alias("p"), F.count(F.lit(1)).alias("n_rows"))
    return out.select(
        *group,
        F.col("p.shard_idx").alias("parent_shard_idx"), F.col("p.row_idx").alias("parent_row_idx"),
        F.col("p.link_id").alias("link_id"), F.col("p.body").alias("body"),
        F.col("p.score_value").alias("score_value"), "n_rows")


def best_replies(replies: DataFrame, scope: str, k: int) -> DataFrame:
    """The ``k`` replies of every parent that can be among its thread's best ``k`` edges.

    Edges of one parent rank by the reply's own score, then by its position. Spark cuts
    each map task's rows to ``k`` per parent before the shuffle, so a parent with any
    number of replies costs no more than another.
    """
    w = (Window.partitionBy(*thread_cols(scope), "parent_key")
         .orderBy(F.col("score_value").desc(), "shard_idx", "row_idx"))
    return replies.withColumn("_best", F.row_number().over(w)).where(F.col("_best") <= k).drop("_best")


def reply_parent_edges(usable: DataFrame, scope: str = "shard", best: int | None = None) -> DataFrame:
    """Join each usable reply to the usable parent with that id in its thread.

    Returns thread keys plus ``link_id``, ``child_shard_idx``, ``child_row_idx``,
    ``parent_shard_idx``, ``parent_row_idx``, ``parent_body``, ``child_body``,
    ``score_sum`` (null when the exact sum overflows BIGINT) and ``_order``, the exact
    decimal sum used for ranking. With ``best`` only that many replies of each parent
    are joined (``best_replies``), all that a top-``best`` cut needs. Without it every
    edge is returned, found without texts (``edge_positions``), which then fetch theirs.
    """
    if best is None:
        return _with_bodies(edge_positions(usable, scope), usable)
    parents = parent_per_id(usable, scope).withColumnRenamed("body", "parent_body")
    replies = best_replies(with_thread_key(reply_candidates(usable)), scope, best)
    return _matched(replies.withColumnRenamed("body", "child_body"), parents, scope, ["parent_body", "child_body"])


def edge_positions(usable: DataFrame, scope: str = "shard") -> DataFrame:
    """Every edge of ``reply_parent_edges`` without the two bodies.

    No text is shuffled or stored. The parents are stored first, so that both sides of the
    join are plain shuffles, whose hot keys adaptive execution splits.
    """
    ensure_checkpoint_dir(usable.sparkSession)
    usable = usable.withColumn("body", F.lit(None).cast("string"))
    parents = parent_per_id(usable, scope).drop("body", "link_id", "n_rows").checkpoint(eager=True)
    return _matched(with_thread_key(reply_candidates(usable)), parents, scope, [])


def _matched(replies: DataFrame, parents: DataFrame, scope: str, texts: Sequence[str]) -> DataFrame:
    """Replies joined to the parents they name, with the summed score."""
    keys = thread_cols(scope)
    parents = parents.select(
        *[F.col(k).alias(f"_parent{k}") for k in keys], F.col("id").alias("_pid"), "parent_shard_idx", "parent_row_idx",
        *[c for c in texts if c in parents.columns], F.col("score_value").alias("parent_score"))
    children = replies.select(
        *keys, "link_id", F.col("shard_idx").alias("child_shard_idx"), F.col("row_idx").alias("child_row_idx"), "parent_key",
        *[c for c in texts if c in replies.columns], F.col("score_value").alias("child_score"))
    cond = [F.col(k) == F.col(f"_parent{k}") for k in keys] + [F.col("parent_key") == F.col("_pid")]
    exact = (F.col("parent_score").cast("decimal(20,0)") + F.col("child_score").cast("decimal(20,0)"))
    return children.join(parents, cond, "inner").select(
        *keys, "link_id", "child_shard_idx", "child_row_idx", "parent_shard_idx", "parent_row_idx", *texts,
        F.try_add(F.col("parent_score"), F.col("child_score")).alias("score_sum"), exact.alias("_order"))


def _with_bodies(edges: DataFrame, usable: DataFrame) -> DataFrame:
    """Edges with the bodies of their two comments, fetched by position."""
    for side in ("parent", "child"):
        at = [f"{side}_shard_idx", f"{side}_row_idx"]
        edges = edges.join(usable.select(*[F.col(c.removeprefix(f"{side}_")).alias(c) for c in (*at, f"{side}_body")]), at)
    return edges


def top_pairs_per_thread(edges: DataFrame, scope: str = "shard", k: int = DEFAULT_K,
                         masks: Sequence[tuple[str, str]] = DEFAULT_MASKS) -> DataFrame:
    """The ``k`` edges of each thread with the highest summed score, as cleaned pairs.

    Ties go to the earlier child position. ``rank`` is a 1-based row number, never
    shared. Cleaning runs after the cut, so a duplicate still takes a place. Spark
    plans the ``rank <= k`` filter as a group limit before the shuffle, so a huge
    thread sends at most ``k`` rows per map task.
    """
    return best_edges(edges, scope, k).select("*", clean_text("parent_body", masks).alias("instruction"),
                                              clean_text("child_body", masks).alias("response"))


def best_edges(edges: DataFrame, scope: str = "shard", k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` best edges of each thread with their ``rank``."""
    w = Window.partitionBy(*thread_cols(scope)).orderBy(F.col("_order").desc(), "child_shard_idx", "child_row_idx")
    return edges.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k)


def thread_firsts(usable: DataFrame, scope: str = "shard") -> DataFrame:
    """Per thread: usable row count and first position (which orders threads)."""
    keys = thread_cols(scope)
    return (with_thread_key(usable).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_usable"),
                 F.min(_pos()).alias("_first"),
                 F.first("link_id", ignorenulls=True).alias("link_id")))


def thread_summary(usable: DataFrame, edges: DataFrame) -> DataFrame:
    """Per thread of a shard: usable rows, first row index and number of reply edges."""
    keys = thread_cols("shard")
    firsts = thread_firsts(usable, "shard")
    n_edges = edges.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_edges"))
    return (firsts.join(n_edges, keys, "left")
            .select("shard_idx", "link_id", "n_usable",
                    F.col("_first.r").alias("first_row_idx"),
                    F.coalesce("n_edges", F.lit(0)).alias("n_edges")))


def attach_thread_first(top: DataFrame, usable: DataFrame, scope: str = "shard") -> DataFrame:
    """Add the thread's first position to kept pairs (at most ``k`` rows per thread)."""
    keys = thread_cols(scope)
    firsts = thread_firsts(usable, scope).select(*keys, "_first")
    return top.join(firsts, keys, "inner")


def orphan_replies(usable: DataFrame, scanned: DataFrame, edges: DataFrame) -> DataFrame:
    """Reply candidates that found no parent, with the reason.

    ``other_thread``: a usable comment with that id is in the same shard (so in another
    thread); ``other_shard``: one exists only in another shard; ``filtered``: some
    scanned row has the id; ``missing``: none does. The cause is found once per shard
    and parent id, however many replies name it, and then joined to the replies.
    """
    cands = reply_candidates(usable).select("shard_idx", "row_idx", "parent_key")
    found = edges.select(F.col("child_shard_idx").alias("shard_idx"),
                         F.col("child_row_idx").alias("row_idx"))
    orphans = cands.join(found, ["shard_idx", "row_idx"], "left_anti")
    same_shard = usable.select("shard_idx", F.col("id").alias("parent_key")).distinct() \
        .withColumn("_same", F.lit(True))
    any_shard = usable.select(F.col("id").alias("parent_key")).distinct().withColumn("_any", F.lit(True))
    scanned_ids = scanned.select(F.col("id").alias("parent_key")).distinct().withColumn("_seen", F.lit(True))
    ensure_checkpoint_dir(usable.sparkSession)
    flagged = (orphans.select("shard_idx", "parent_key").distinct()
               .join(same_shard, ["shard_idx", "parent_key"], "left")
               .join(any_shard, ["parent_key"], "left").join(scanned_ids, ["parent_key"], "left"))
    cause = (F.when(F.col("_same"), "other_thread").when(F.col("_any"), "other_shard")
             .when(F.col("_seen"), "filtered").otherwise("missing"))
    causes = flagged.select("shard_idx", "parent_key", cause.alias("cause")).checkpoint(eager=True)
    causes = causes.withColumnsRenamed({"shard_idx": "_shard", "parent_key": "_key"})
    return (orphans.join(causes, (F.col("shard_idx") == F.col("_shard")) & (F.col("parent_key") == F.col("_key")))
            .select("shard_idx", "row_idx", "parent_key", "cause"))


def self_replies(usable: DataFrame, edges: DataFrame) -> DataFrame:
    """Reply candidates whose parent reference is their own id, and whether they paired with themselves."""
    selfish = (reply_candidates(usable).where(F.col("parent_key") == F.col("id"))
               .select("shard_idx", "row_idx", "id"))
    self_edges = (edges.where((F.col("child_shard_idx") == F.col("parent_shard_idx"))
                              & (F.col("child_row_idx") == F.col("parent_row_idx")))
                  .select(F.col("child_shard_idx").alias("shard_idx"),
                          F.col("child_row_idx").alias("row_idx"))
                  .distinct().withColumn("_hit", F.lit(True)))
    return (selfish.join(self_edges, ["shard_idx", "row_idx"], "left")
            .select("shard_idx", "row_idx", "id", F.coalesce("_hit", F.lit(False)).alias("in_edges")))


def cross_shard_edges(usable: DataFrame) -> DataFrame:
    """Edges of the global scope whose parent sits in a different shard from the child."""
    edges = edge_positions(usable, "global")
    return (edges.where(F.col("parent_shard_idx") != F.col("child_shard_idx"))
            .select("child_shard_idx", "child_row_idx", "parent_shard_idx", "parent_row_idx", "link_id"))


def pairs_per_parent(top: DataFrame, edges: DataFrame) -> DataFrame:
    """Per parent row with a kept edge: kept edges, all edges and its best rank."""
    kept = (top.groupBy(F.col("child_shard_idx").alias("shard_idx"), "parent_row_idx")
            .agg(F.count(F.lit(1)).alias("n_kept"), F.min("rank").alias("best_rank")))
    every = (edges.groupBy(F.col("child_shard_idx").alias("shard_idx"), "parent_row_idx")
             .agg(F.count(F.lit(1)).alias("n_edges")))
    return (kept.join(every, ["shard_idx", "parent_row_idx"], "inner")
            .select("shard_idx", "parent_row_idx", "n_kept", "n_edges", "best_rank"))
