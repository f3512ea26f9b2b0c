"""Data profiles that guide the build: body lengths, thread skew, pair counts, listing audit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def body_length_histogram(scanned: DataFrame, usable_flag: F.Column, width: int = 100,
                          cap: int = 5000) -> DataFrame:
    """Rows per length bucket of raw bodies (code points), and how many are usable."""
    bucket = F.least(F.floor(F.length("body") / width).cast("bigint") * width, F.lit(cap).cast("bigint"))
    return (scanned.where(F.col("body").isNotNull())
            .groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.coalesce(usable_flag, F.lit(False))).alias("n_usable")))


def approx_length_quantiles(scanned: DataFrame, qs: Sequence[float] = QUANTILES,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate body-length quantiles in one pass; rank error at most n / accuracy."""
    agg = (scanned.where(F.col("body").isNotNull())
           .agg(F.percentile_approx(F.length("body"), list(qs), accuracy).alias("v")))
    return agg.select(F.posexplode("v").alias("i", "length_at")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("length_at").cast("bigint").alias("length_at"))


def approx_distinct_pairs(top: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact kept-edge count and a HyperLogLog estimate of the distinct cleaned pairs."""
    return top.agg(F.count(F.lit(1)).alias("n_kept"),
                   F.approx_count_distinct(F.struct("instruction", "response"), rsd).cast("bigint")
                   .alias("est_pairs"))


def largest_threads(scanned: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest threads over all shards, with file spread and share of rows.

    Sizes come from a partial aggregation; only the per-thread sizes reach the final
    top-k, which Spark plans as a bounded take, never a full sort of the rows.
    """
    sizes = (scanned.groupBy("link_id")
             .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("shard_idx").alias("n_shards")))
    total = scanned.count()
    order = [F.col("n_rows").desc(), F.col("link_id").asc_nulls_last()]
    top = sizes.orderBy(*order).limit(k)
    # The window runs over the k selected threads only.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "link_id", "n_rows", "n_shards",
                      (F.col("n_rows") / F.lit(max(total, 1))).alias("share"))


def shard_manifest_audit(listing: DataFrame, comments: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every path in the listing or in the comment rows: listed, selected, rows, communities."""
    per_file = (comments.where(F.col("shard").isNotNull()).groupBy(F.col("shard").alias("path"))
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.array_sort(F.collect_set("subreddit")).alias("communities")))
    listed = listing.select("path", F.lit(True).alias("listed"))
    chosen = manifest.select("path", F.lit(True).alias("selected"))
    return (listed.join(per_file, "path", "full")
            .join(chosen, "path", "left")
            .select("path", F.coalesce("listed", F.lit(False)).alias("listed"),
                    F.coalesce("selected", F.lit(False)).alias("selected"),
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("communities", F.array().cast("array<string>")).alias("communities")))


def reply_fanout(replies: DataFrame) -> DataFrame:
    """Replies per parent id, largest first; ``replies`` has ``parent_key`` and ``usable``.

    The rank is taken over the distinct reply counts, a short table, so no task sorts all
    parents.
    """
    parents = replies.groupBy("parent_key").agg(
        F.count(F.lit(1)).alias("n_replies"), F.count_if(F.coalesce("usable", F.lit(False))).alias("n_usable"))
    sizes = parents.groupBy("n_replies").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.desc("n_replies")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sizes.select("n_replies", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).alias("fanout_rank"))
    return (parents.join(ranks, "n_replies").select("parent_key", "n_replies", "n_usable", "fanout_rank")
            .orderBy("fanout_rank", "parent_key"))
