"""Later versions of a published pair dataset: more sources, removed comments, kept validation pairs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairmill.functions.text import DEFAULT_MASKS, TOMBSTONES, clean_text, good_body
from pairmill.operators import ranking, threads
from pairmill.operators.comments import recency
from pairmill.operators.pairs import PAIR_KEY, pair_hash, unseen_pairs


def scraped_pairs(scraped: DataFrame, min_score: int, min_len: int, max_len: int, k: int,
                  masks: Sequence[tuple[str, str]] = DEFAULT_MASKS) -> DataFrame:
    """Cleaned pairs of separately fetched comments: each thread's ``k`` best edges.

    The newest fetch of an id counts. Scraped comments lie in no file, so the time of
    creation and then the id take the place of a position where scores are equal.
    """
    fields = F.struct("parent_id", "link_id", "body", "score", "created_utc")
    newest = scraped.groupBy("id").agg(F.max_by(fields, "fetched_at").alias("c")).select("id", "c.*")
    usable = newest.where((F.col("score") >= min_score) & good_body("body", min_len, max_len)).select(
        F.unix_micros(F.col("created_utc").cast("timestamp")).alias("shard_idx"), F.col("id").alias("row_idx"),
        "id", "parent_id", "link_id", "body", F.col("score").cast("bigint").alias("score_value"))
    edges = threads.reply_parent_edges(usable, "global", best=k)
    return threads.top_pairs_per_thread(edges, "global", k, masks).select(*PAIR_KEY)


def with_sources(dump: DataFrame, scraped: DataFrame) -> DataFrame:
    """Distinct pairs of both tables, and which of them hold each: ``in_dump`` and ``in_scrape``."""
    both = dump.select(*PAIR_KEY, F.lit(True).alias("in_dump")).union(scraped.select(*PAIR_KEY, F.lit(False)))
    return both.groupBy(*PAIR_KEY).agg(F.bool_or("in_dump").alias("in_dump"), F.bool_or(~F.col("in_dump")).alias("in_scrape"))


def gone_comments(comments: DataFrame, scraped: DataFrame) -> DataFrame:
    """Ids whose newest record, stored or scraped, says that the comment was deleted or removed.

    At equal times the scraped record is the newer one. Only ids, times and a flag are shuffled.
    """
    gone = F.coalesce(F.col("body").isin(*TOMBSTONES), F.lit(False))
    stored = (comments.select("id", gone.alias("gone"), "retrieved_on", "shard", "row_idx").groupBy("id")
              .agg(F.max_by(F.struct(F.col("retrieved_on").alias("at"), F.lit(0).alias("scraped"), "gone"), recency()).alias("r")))
    fetched = (scraped.select("id", gone.alias("gone"), "fetched_at").groupBy("id")
               .agg(F.max(F.struct(F.col("fetched_at").alias("at"), F.lit(1).alias("scraped"), "gone")).alias("r")))
    return stored.union(fetched).groupBy("id").agg(F.max("r").alias("r")).where("r.gone").select("id")


def withdrawn_pairs(top: DataFrame, usable: DataFrame, gone: DataFrame) -> DataFrame:
    """Per distinct pair of ``top``: edges with a comment that is gone, and whether that leaves none.

    An edge is gone with its reply or with its parent.
    """
    replies = usable.select(F.col("shard_idx").alias("child_shard_idx"), F.col("row_idx").alias("child_row_idx"), "id",
                            F.expr("substr(parent_id, 4)").alias("parent_key"))
    edges = top.select("child_shard_idx", "child_row_idx", *PAIR_KEY).join(replies, ["child_shard_idx", "child_row_idx"])
    for column in ("id", "parent_key"):
        edges = edges.join(gone.select(F.col("id").alias(column), F.lit(True).alias(f"_{column}_gone")), column, "left")
    is_gone = F.coalesce(F.col("_id_gone"), F.col("_parent_key_gone"), F.lit(False))
    return edges.groupBy(*PAIR_KEY).agg(F.count_if(is_gone).alias("n_gone"), F.every(is_gone).alias("withdrawn"))


def extended(published: DataFrame, candidates: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Published pairs in their split, and new ones of which ``fraction`` join the validation pairs.

    ``published`` has a ``split``; a pair in both splits leaves training. Adds ``is_new``.
    The number of new validation pairs is rounded down, but one at least if there was none.
    """
    old = published.groupBy(*PAIR_KEY).agg(F.min(F.struct((F.col("split") != "val").alias("other"), "split")).alias("s")).select(
        *PAIR_KEY, F.lit(False).alias("is_new"), F.col("s.split").alias("split")).checkpoint(eager=True)
    new = unseen_pairs(candidates.select(*PAIR_KEY).distinct(), old).checkpoint(eager=True)
    count = new.count()
    n_val = math.floor(count * fraction)
    if count and not n_val and old.where("split = 'val'").isEmpty():
        n_val = 1
    placed = ranking.split_by_rank(ranking.shuffle_rank_pairs(new, seed), n_val)
    return old.union(placed.select(*PAIR_KEY, F.lit(True), "split"))


def min_score_yields(scored: DataFrame, thresholds: Sequence[int], k: int, masks: Sequence[tuple[str, str]] = DEFAULT_MASKS) -> DataFrame:
    """What a build would yield at each minimum score, from one pass over the usable comments.

    ``scored`` are comments that are usable at the least threshold. Every threshold sees its own
    copy of a shard, numbered apart, without texts; texts are cleaned once for every edge
    that any threshold keeps. Returns ``min_score``, ``n_usable``, ``n_edges``, ``n_kept`` and ``n_pairs``.
    """
    spark, width = scored.sparkSession, len(thresholds)
    levels = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(t).alias("least")) for i, t in enumerate(thresholds)])
    narrow = scored.select("*", F.explode(levels).alias("level")).where(F.col("score_value") >= F.col("level.least")).select(
        (F.col("shard_idx") * width + F.col("level.i")).alias("shard_idx"), "row_idx", "id", "parent_id", "link_id", "score_value")

    def level(shard: str):
        return F.pmod(shard, F.lit(width)).cast("int").alias("level")

    edges = threads.edge_positions(narrow, "shard").checkpoint(eager=True)
    kept = threads.best_edges(edges, "shard", k).select(
        level("child_shard_idx"), F.floor(F.col("child_shard_idx") / width).alias("shard_idx"), "child_row_idx", "parent_row_idx"
    ).checkpoint(eager=True)
    texts = kept.select("shard_idx", "child_row_idx", "parent_row_idx").distinct()
    for side, name in (("parent", "instruction"), ("child", "response")):
        bodies = scored.select("shard_idx", F.col("row_idx").alias(f"{side}_row_idx"), F.col("body").alias(name))
        texts = texts.join(bodies, ["shard_idx", f"{side}_row_idx"])
    hashed = texts.select("shard_idx", "child_row_idx", "parent_row_idx", clean_text("instruction", masks).alias("instruction"),
                          clean_text("response", masks).alias("response")).withColumn("pair", pair_hash()).drop(*PAIR_KEY)
    counts = [
        narrow.groupBy(level("shard_idx")).agg(F.count("*").alias("n_usable")),
        edges.groupBy(level("child_shard_idx")).agg(F.count("*").alias("n_edges")),
        kept.join(hashed, ["shard_idx", "child_row_idx", "parent_row_idx"]).groupBy("level", "pair").agg(F.count("*").alias("n"))
        .groupBy("level").agg(F.sum("n").alias("n_kept"), F.count("*").alias("n_pairs")),
    ]
    out = spark.createDataFrame(list(enumerate(thresholds)), "level int, min_score int")
    for part in counts:
        out = out.join(part, "level", "left")
    return out.drop("level").fillna(0)
