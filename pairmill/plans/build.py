"""The dataset build: comment shards in, unique cleaned pairs split into JSON lines out.

Plan shape: one projected scan of the chosen shards; filters below the join; the
reply-to-parent join and the per-thread top-k (a group limit runs before its shuffle);
cleaning on kept edges only; a partial-then-final aggregation for the exact dedup;
one reliable checkpoint of the unique pairs, which the count, the target cutoff, the
distributed seeded rank and the ordered write all read.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairmill.functions.text import DEFAULT_MASKS, good_body, parse_score
from pairmill.operators import filters, pairs as pair_ops, ranking, threads
from pairmill.session import ensure_checkpoint_dir, shuffles_sized_for
from pairmill.sources import shards as shard_src
from pairmill.sources.pair_files import read_pairs_jsonl, write_pairs_jsonl


class EmptyBuildError(RuntimeError):
    """No pair survived the build; nothing was written."""


@dataclass(frozen=True)
class BuildConfig:
    """Parameters of a build, with the defaults of the standard pair build."""
    community: str = "love_advice"
    scope: str = "shard"
    shards: int | None = None
    target: int = 0
    min_score: int = filters.DEFAULT_MIN_SCORE
    min_len: int = filters.DEFAULT_MIN_LEN
    max_len: int = filters.DEFAULT_MAX_LEN
    k: int = threads.DEFAULT_K
    seed: int = ranking.DEFAULT_SEED
    val_fraction: float = ranking.DEFAULT_VAL_FRACTION
    masks: Sequence[tuple[str, str]] = field(default=DEFAULT_MASKS)


@dataclass
class MinedPairs:
    """Intermediate tables of pair mining, kept so reports can reuse them."""
    manifest: DataFrame
    scanned: DataFrame
    usable: DataFrame
    top: DataFrame
    scope: str = "shard"

    @cached_property
    def edges(self) -> DataFrame:
        """Every reply edge, not only those that the top pairs need; planned only when a report asks."""
        return threads.reply_parent_edges(self.usable, self.scope)

    @cached_property
    def pairs(self) -> DataFrame:
        """Unique pairs with their full first occurrence; planned only when a report asks."""
        return pair_ops.dedup_pairs(threads.attach_thread_first(self.top, self.usable, self.scope))


@dataclass
class BuildResult:
    path: str
    counts: dict
    pairs: DataFrame


def choose_manifest(listing: DataFrame, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    return shard_src.first_n_shards(shard_src.select_shards(listing, cfg.community), cfg.shards)


def mine_pairs(comments: DataFrame, manifest: DataFrame, cfg: BuildConfig = BuildConfig()) -> MinedPairs:
    """Scan, filter, join, keep the top ``k`` per thread, clean and deduplicate."""
    scanned = shard_src.scan_comments(comments, manifest)
    usable = filters.usable_comments(scanned, cfg.min_score, cfg.min_len, cfg.max_len)
    edges = threads.reply_parent_edges(usable, cfg.scope, best=cfg.k)
    top = threads.top_pairs_per_thread(edges, cfg.scope, cfg.k, cfg.masks)
    return MinedPairs(manifest, scanned, usable, top, cfg.scope)


def unique_pairs(top: DataFrame) -> DataFrame:
    """Distinct cleaned pairs with the shard of their first occurrence.

    The build needs no more lineage than the first shard, which is the least shard of
    any occurrence; this is a hash aggregation with a map-side partial step and no
    join, unlike the full first-occurrence report of ``dedup_pairs``.
    """
    return top.groupBy("instruction", "response").agg(F.min("child_shard_idx").alias("shard_idx"))


def pairs_to_target(mined: MinedPairs, target: int) -> DataFrame:
    """Unique pairs of the shards a build with ``target`` reads (all when ``target == 0``)."""
    unique = unique_pairs(mined.top)
    if target == 0:
        return unique
    yields = pair_ops.running_new_pairs(mined.manifest, unique)
    return pair_ops.keep_shards(unique, pair_ops.target_shard_cutoff(yields, target))


def _shards_to_read(n_read: int, n_pairs: int, target: int) -> int:
    """Further shards that should hold the missing pairs, a tenth more for pairs that repeat earlier ones."""
    if not n_pairs:
        return n_read
    return max(math.ceil(1.1 * (target - n_pairs) * n_read / n_pairs), n_read // 4, 1)


def target_pairs(comments: DataFrame, manifest: DataFrame, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """Unique pairs (instruction, response, shard_idx) of the shards a build reads.

    With ``scope="shard"`` a shard's pairs depend only on that shard, and whether they are
    new only on the shards before it. A build with a positive target therefore mines a
    first shard and then, each time, as many further ones as the yield so far lets it
    expect to need. It stops as soon as the pairs found hold the target: the cutoff then
    lies inside the shards read. Every step only appends its unseen pairs; earlier ones
    are compared by hash and never written again. A negative target reads shard 0 only.
    The global scope, where a reply can meet a parent in any later shard, mines every
    shard and then applies the cutoff.
    """
    if cfg.target == 0:
        return unique_pairs(mine_pairs(comments, manifest, cfg).top)
    if cfg.scope != "shard":
        return pairs_to_target(mine_pairs(comments, manifest, cfg), cfg.target)
    if cfg.target < 0:
        return unique_pairs(mine_pairs(comments, manifest.where(F.col("shard_idx") == 0), cfg).top)
    n_shards = manifest.count()  # a listing-sized action: one row per file
    start, step, total, unique = 0, 1, 0, None
    while True:
        part = manifest.where((F.col("shard_idx") >= start) & (F.col("shard_idx") < start + step))
        found = unique_pairs(mine_pairs(comments, part, cfg).top).withColumn("_hash", pair_ops.pair_hash())
        if unique is not None:
            found = found.join(unique.select("_hash"), "_hash", "left_anti").select(*unique.columns)
        found = found.checkpoint(eager=True)
        unique = found if unique is None else unique.union(found)
        start, total = start + step, total + found.count()
        if start >= n_shards or total >= cfg.target:
            break
        step = _shards_to_read(start, total, cfg.target)
    unique = unique.drop("_hash")
    yields = pair_ops.running_new_pairs(manifest.where(F.col("shard_idx") < start), unique)
    return pair_ops.keep_shards(unique, pair_ops.target_shard_cutoff(yields, cfg.target))


def scan_counts(scanned: DataFrame, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """One pass over the scan: rows read and rows usable."""
    usable = (parse_score("score") >= F.lit(cfg.min_score)) & good_body("body", cfg.min_len, cfg.max_len)
    return scanned.agg(F.count(F.lit(1)).alias("n_scanned"),
                       F.count_if(F.coalesce(usable, F.lit(False))).alias("n_usable"))


def selected_bytes(listing: DataFrame, manifest: DataFrame) -> int:
    """Total listed size of the chosen shard files (a listing-sized aggregate)."""
    if "size_bytes" not in listing.columns:
        return 0
    total = (listing.join(manifest.select("path"), "path", "left_semi")
             .agg(F.sum("size_bytes").alias("n")).first()["n"])
    return int(total or 0)


def build_pair_dataset(comments: DataFrame, listing: DataFrame, out_root: str,
                       cfg: BuildConfig = BuildConfig()) -> BuildResult:
    """Run the whole build and write ``out_root``; raises ``EmptyBuildError`` when no pair survives.

    Shuffles start with partitions sized from the listed bytes of the chosen shards.
    Returns the written build folder, the build counts and the split pairs
    (instruction, response, rank, split).
    """
    spark = comments.sparkSession
    ensure_checkpoint_dir(spark)
    # The numbered manifest (one row per file) is read by several steps; computing it
    # once keeps the listing scan and its numbering out of every later plan.
    manifest = choose_manifest(listing, cfg).checkpoint(eager=True)
    with shuffles_sized_for(spark, selected_bytes(listing, manifest)):
        unique = target_pairs(comments, manifest, cfg).select("instruction", "response").checkpoint(eager=True)
        n = unique.count()
        if n == 0:
            raise EmptyBuildError("no pairs survived the filters; nothing written")
        n_val = ranking.validation_size(n, cfg.val_fraction)
        split = ranking.split_by_rank(ranking.shuffle_rank_pairs(unique, cfg.seed), n_val)
        path = write_pairs_jsonl(split, out_root, n)
    counts = {"n_shards": manifest.count(), "n_pairs": n, "n_train": n - n_val, "n_val": n_val}
    return BuildResult(path, counts, split)


def read_build(out_root: str, spark) -> DataFrame:
    """The newest written build as (instruction, response, split)."""
    return read_pairs_jsonl(spark, out_root).select("instruction", "response", "split")
