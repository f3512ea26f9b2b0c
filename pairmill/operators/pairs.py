"""Pair deduplication, per-shard yield, the target cutoff and pair-level reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIR_KEY = ["instruction", "response"]


def pair_hash() -> Column:
    """A fixed-size key of a pair; the length prefix keeps (a, bc) and (ab, c) apart."""
    return F.unhex(F.sha2(F.concat(F.length("instruction").cast("string"), F.lit(":"),
                                   F.col("instruction"), F.col("response")), 256))


def dedup_pairs(top_with_first: DataFrame) -> DataFrame:
    """One row per distinct cleaned pair, compared byte for byte.

    The first occurrence is the least (shard, thread first row, rank); aggregation is
    partial on the map side, so a pair repeated millions of times (bot text) costs one
    row per map task in the shuffle.
    """
    first = F.min(F.struct(F.col("_first.s").alias("s"), F.col("_first.r").alias("r"),
                           F.col("rank").alias("k")))
    return (top_with_first.groupBy(*PAIR_KEY)
            .agg(first.alias("f"), F.count(F.lit(1)).alias("n_occurrences"))
            .select(*PAIR_KEY, F.col("f.s").alias("shard_idx"), F.col("f.r").alias("first_row_idx"),
                    F.col("f.k").alias("rank"), "n_occurrences"))


def running_new_pairs(manifest: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per shard of ``manifest``: new unique pairs (first occurrence there) and the total before it.

    The running sum is a window over the manifest, one row per file.
    """
    n_new = pairs.groupBy("shard_idx").agg(F.count(F.lit(1)).alias("n_new"))
    w = Window.orderBy("shard_idx").rowsBetween(Window.unboundedPreceding, -1)
    return (manifest.join(n_new, "shard_idx", "left")
            .select("path", "shard_idx", F.coalesce("n_new", F.lit(0)).alias("n_new"))
            .withColumn("n_before", F.coalesce(F.sum("n_new").over(w), F.lit(0)).cast("bigint")))


def shard_yield(manifest: DataFrame, top: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per selected shard: kept edges, new unique pairs and the running total before it."""
    n_top = top.groupBy(F.col("child_shard_idx").alias("shard_idx")).agg(F.count(F.lit(1)).alias("n_top"))
    return (running_new_pairs(manifest, pairs).join(n_top, "shard_idx", "left")
            .select("path", "shard_idx", F.coalesce("n_top", F.lit(0)).alias("n_top"), "n_new", "n_before"))


def target_shard_cutoff(yields: DataFrame, target: int) -> DataFrame:
    """Shards a build with ``target`` reads: those whose earlier shards hold fewer pairs.

    ``target == 0`` keeps every shard and ``target < 0`` only the first.
    """
    if target == 0:
        kept = yields
    elif target < 0:
        kept = yields.where(F.col("shard_idx") == 0)
    else:
        kept = yields.where(F.col("n_before") < F.lit(target))
    return kept.select("path", "shard_idx")


def keep_shards(pairs: DataFrame, shards: DataFrame) -> DataFrame:
    """Pairs whose first occurrence lies in one of ``shards`` (a manifest-sized table)."""
    return pairs.join(shards.select("shard_idx"), "shard_idx", "left_semi")


def unseen_pairs(new: DataFrame, seen: DataFrame) -> DataFrame:
    """New pairs with no byte-equal pair among ``seen`` (EXCEPT on both fields).

    ``seen`` is deduplicated first (partial aggregation), so a pair repeated many times
    in the pair files adds one row, not a hot key, to the anti-join. Pairs parsed from JSON
    lines look far smaller to the planner than they are, so the join asks for a merge;
    a broadcast would gather all of them on the driver.
    """
    return new.select(*PAIR_KEY).join(seen.select(*PAIR_KEY).distinct().hint("merge"), PAIR_KEY, "left_anti")


def pair_json_records(pairs: DataFrame) -> DataFrame:
    """Each pair as one JSON object text; non-ASCII characters stay unescaped."""
    return pairs.select(*PAIR_KEY, F.to_json(F.struct(*PAIR_KEY)).alias("record"))


def mask_counts(top: DataFrame) -> DataFrame:
    """Per shard: kept texts and how many carry each mask token or are empty."""
    def both(pred):
        return F.sum(pred(F.col("instruction")).cast("bigint") + pred(F.col("response")).cast("bigint"))
    return (top.groupBy(F.col("child_shard_idx").alias("shard_idx"))
            .agg((F.count(F.lit(1)) * 2).alias("n_texts"),
                 both(lambda c: c.contains("[link]")).alias("n_link"),
                 both(lambda c: c.contains("[user]")).alias("n_user"),
                 both(lambda c: c.contains("[sub]")).alias("n_sub"),
                 both(lambda c: c == "").alias("n_empty")))


def pair_source_report(split_pairs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per shard and split of a build: pairs whose first occurrence is in the shard.

    ``split_pairs`` holds one row per unique pair with its first-occurrence
    ``shard_idx`` and ``first_row_idx`` (the thread's first row, which names the thread
    within the shard) and its ``split``. Returns the shard's path, the pair count, the
    number of distinct threads that supplied them and the share of the split's pairs.
    Both groupings are partial aggregations; the split totals are two rows.
    """
    per = (split_pairs.groupBy("shard_idx", "split")
           .agg(F.count(F.lit(1)).alias("n_pairs"), F.count_distinct("first_row_idx").alias("n_threads")))
    totals = per.groupBy("split").agg(F.sum("n_pairs").alias("_total"))
    return (per.join(F.broadcast(totals), "split")
            .join(manifest.select("path", "shard_idx"), "shard_idx")
            .select("path", "shard_idx", "split", "n_pairs", "n_threads",
                    (F.col("n_pairs") / F.col("_total")).alias("share")))


def masked_pair_collisions(top: DataFrame) -> DataFrame:
    """Cleaned pairs that merge kept edges whose raw texts differed before cleaning.

    Masks and whitespace stripping make different raw (parent, reply) texts equal; the
    dedup then keeps one of them. One row per cleaned pair with two or more distinct raw
    versions: its kept edges and its distinct raw versions. The distinct count is
    planned as an aggregation by (pair, raw texts) first, so a pair repeated many times
    is combined on the map side.
    """
    raw = F.struct(F.col("parent_body").alias("p"), F.col("child_body").alias("c"))
    return (top.groupBy(*PAIR_KEY)
            .agg(F.count(F.lit(1)).alias("n_edges"), F.count_distinct(raw).alias("n_raw_versions"))
            .where(F.col("n_raw_versions") >= 2))
