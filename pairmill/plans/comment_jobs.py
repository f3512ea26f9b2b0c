"""Jobs over the comment dump, each runnable as ``job(spark, tables_dir)``.

``tables_dir`` holds one Parquet dataset per table (``comments``, ``shards``,
``pair_lines``, ...). Each job reads what it needs, runs with the documented default
parameters and returns a DataFrame; jobs that write output place it in a fresh
folder below the session's shared checkpoint folder.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairmill.functions import text
from pairmill.operators import comments as comment_ops
from pairmill.operators import filters, pairs as pair_ops, profile, ranking, threads
from pairmill.plans.build import BuildConfig, build_pair_dataset as run_build, choose_manifest, mine_pairs
from pairmill.plans.build import read_build, scan_counts, unique_pairs
from pairmill.session import fresh_dir
from pairmill.sources import shards as shard_src
from pairmill.sources import pair_files
from pairmill.sources.tables import read_table

#: Shards kept by the smoke-test build and by the shard prefix job.
FIRST_N = 3
#: Pair count at which the target build stops reading further shards.
TARGET_PAIRS = 100
DEFAULTS = BuildConfig()

SHARD_OUT = ["shard_idx", "row_idx"]


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "comments"), read_table(spark, root, "shards")


def _manifest(spark: SparkSession, root: str, cfg: BuildConfig = DEFAULTS) -> DataFrame:
    return choose_manifest(read_table(spark, root, "shards"), cfg)


def _scanned(spark: SparkSession, root: str, cfg: BuildConfig = DEFAULTS) -> DataFrame:
    comments, listing = _inputs(spark, root)
    return shard_src.scan_comments(comments, choose_manifest(listing, cfg))


def _usable(spark: SparkSession, root: str, cfg: BuildConfig = DEFAULTS) -> DataFrame:
    return filters.usable_comments(_scanned(spark, root, cfg), cfg.min_score, cfg.min_len, cfg.max_len)


def _mined(spark: SparkSession, root: str, cfg: BuildConfig = DEFAULTS):
    comments, listing = _inputs(spark, root)
    return mine_pairs(comments, choose_manifest(listing, cfg), cfg)


# Shard selection and scan


def select_shards(spark: SparkSession, root: str) -> DataFrame:
    """The community's shard files numbered in binary path order."""
    return _manifest(spark, root)


def first_n_shards(spark: SparkSession, root: str, n: int = FIRST_N) -> DataFrame:
    """The first ``n`` shards with Python slice meaning for zero and negative ``n``."""
    return shard_src.first_n_shards(_manifest(spark, root), n)


def scan_community_comments(spark: SparkSession, root: str) -> DataFrame:
    """The five comment fields of the chosen shards, with shard_idx and row_idx."""
    return _scanned(spark, root)


# Scores and bodies


def parse_comment_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scanned comments whose text score parses as a 64-bit integer."""
    return filters.parse_scores(_scanned(spark, root)).select(*SHARD_OUT, "id", "score_value")


def score_parse_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Raw score spellings that fail to parse, with row counts."""
    return filters.score_parse_rejections(_scanned(spark, root))


def filter_by_score(spark: SparkSession, root: str, min_score: int = DEFAULTS.min_score) -> DataFrame:
    """Parsed comments whose score reaches ``min_score``."""
    parsed = filters.parse_scores(_scanned(spark, root))
    return filters.filter_by_score(parsed, min_score).select(*SHARD_OUT, "id", "score_value")


def usable_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comments that pass the score and body rules."""
    return _usable(spark, root)


def body_rejection_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Well-scored comments counted by the first body rule they fail."""
    return filters.body_rejection_reasons(_scanned(spark, root))


# Text cleaning over usable bodies


def _usable_text(spark: SparkSession, root: str, expr) -> DataFrame:
    return _usable(spark, root).select(*SHARD_OUT, expr("body").alias("text"))


def clean_comment_text(spark: SparkSession, root: str) -> DataFrame:
    """Usable bodies with links, handles and communities masked, then stripped."""
    return _usable_text(spark, root, text.clean_text)


def mask_urls(spark: SparkSession, root: str) -> DataFrame:
    """Usable bodies with http(s) links replaced by ``[link]``."""
    return _usable_text(spark, root, text.mask_urls)


def mask_user_handles(spark: SparkSession, root: str) -> DataFrame:
    """Usable bodies with user handles replaced by ``[user]``."""
    return _usable_text(spark, root, text.mask_user_handles)


def mask_communities(spark: SparkSession, root: str) -> DataFrame:
    """Usable bodies with community names replaced by ``[sub]``."""
    return _usable_text(spark, root, text.mask_communities)


def strip_whitespace(spark: SparkSession, root: str) -> DataFrame:
    """Usable bodies without surrounding Unicode whitespace."""
    return _usable_text(spark, root, text.strip_unicode_ws)


# Threads and edges


def reply_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Usable replies to comments, with the bare parent id."""
    return threads.reply_candidates(_usable(spark, root)).select(*SHARD_OUT, "id", "parent_key")


def parent_per_id(spark: SparkSession, root: str) -> DataFrame:
    """The parent row chosen for each repeated id inside a thread."""
    return threads.parent_per_id(_usable(spark, root), "shard").select(
        "shard_idx", "link_id", "id", "parent_row_idx", "body", "score_value", "n_rows")


def reply_parent_edges(spark: SparkSession, root: str) -> DataFrame:
    """Each usable reply joined to its usable parent in the same thread and shard."""
    return threads.reply_parent_edges(_usable(spark, root), "shard").select(
        F.col("child_shard_idx").alias("shard_idx"), "link_id", "child_row_idx", "parent_row_idx",
        "parent_body", "child_body", "score_sum")


def top_pairs_per_thread(spark: SparkSession, root: str) -> DataFrame:
    """The three best edges of each thread as cleaned (instruction, response) pairs."""
    top = _mined(spark, root).top
    return top.select(F.col("child_shard_idx").alias("shard_idx"), "link_id", "child_row_idx",
                      F.col("rank").cast("int").alias("rank"), "score_sum", "instruction", "response")


def thread_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per thread of a shard: usable rows, first row and reply edges."""
    usable = _usable(spark, root)
    return threads.thread_summary(usable, threads.edge_positions(usable, "shard"))


def orphan_replies(spark: SparkSession, root: str) -> DataFrame:
    """Reply candidates without a parent in their thread and shard, with the cause."""
    scanned = _scanned(spark, root)
    usable = filters.usable_comments(scanned)
    return threads.orphan_replies(usable, scanned, threads.edge_positions(usable, "shard"))


def self_replies(spark: SparkSession, root: str) -> DataFrame:
    """Usable comments that name themselves as parent."""
    usable = _usable(spark, root)
    return threads.self_replies(usable, threads.edge_positions(usable, "shard"))


def cross_shard_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges found only when threads span shards."""
    scanned = _scanned(spark, root)
    usable = filters.usable_comments(scanned, DEFAULTS.min_score, DEFAULTS.min_len, DEFAULTS.max_len)
    return threads.cross_shard_edges(usable)


def pairs_per_parent(spark: SparkSession, root: str) -> DataFrame:
    """How many of a thread's top pairs one parent row supplies."""
    mined = _mined(spark, root)
    return threads.pairs_per_parent(mined.top, threads.edge_positions(mined.usable, mined.scope))


def thread_reply_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth and root of each scanned comment id, over the current comment versions."""
    comments, listing = _inputs(spark, root)
    ids = shard_src.scan_comments(comments, choose_manifest(listing, DEFAULTS)).select("id").distinct()
    latest = comment_ops.latest_parents(comments).join(ids, "id", "left_semi")
    return comment_ops.reply_depth(latest)


# Pairs: dedup, yield, target


def dedup_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned pairs with their first occurrence and occurrence count."""
    return _mined(spark, root).pairs


def shard_yield(spark: SparkSession, root: str) -> DataFrame:
    """Per shard: kept edges, new unique pairs and the running total before it."""
    mined = _mined(spark, root)
    return pair_ops.shard_yield(mined.manifest, mined.top, mined.pairs)


def target_shard_cutoff(spark: SparkSession, root: str, target: int = TARGET_PAIRS) -> DataFrame:
    """Shards a build with ``target`` pairs reads before it stops."""
    mined = _mined(spark, root)
    return pair_ops.target_shard_cutoff(pair_ops.shard_yield(mined.manifest, mined.top, mined.pairs), target)


def unseen_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Newly mined pairs that are not in the existing pair files."""
    seen = pair_files.load_pair_lines(read_table(spark, root, "pair_lines"))
    return pair_ops.unseen_pairs(_mined(spark, root).pairs, seen)


def pair_json_records(spark: SparkSession, root: str) -> DataFrame:
    """Each unique pair encoded as one JSON object text."""
    return pair_ops.pair_json_records(_mined(spark, root).pairs)


def mask_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per shard: kept texts carrying each mask token, and empty texts."""
    return pair_ops.mask_counts(_mined(spark, root).top)


def masked_pair_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned pairs whose kept edges had differing raw texts, merged by the masks and stripping."""
    return pair_ops.masked_pair_collisions(_mined(spark, root).top)


def approx_distinct_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Kept edges and an estimate of distinct pairs, before the exact dedup."""
    return profile.approx_distinct_pairs(_mined(spark, root).top)


# Ranking, split and output


def shuffle_rank_pairs(spark: SparkSession, root: str, seed: int = DEFAULTS.seed) -> DataFrame:
    """Unique pairs with a seeded, partitioning-independent rank 1..n."""
    # The rank reads the pairs twice, so they are stored first.
    unique = unique_pairs(_mined(spark, root).top).select("instruction", "response").checkpoint(eager=True)
    return ranking.shuffle_rank_pairs(unique, seed)


def split_train_val(spark: SparkSession, root: str) -> DataFrame:
    """Ranked pairs split into exactly sized validation and training sets."""
    ranked = shuffle_rank_pairs(spark, root).checkpoint(eager=True)
    return ranking.split_train_val(ranked, DEFAULTS.val_fraction).select(
        "instruction", "response", "rank", "split")


def split_leakage_parents(spark: SparkSession, root: str) -> DataFrame:
    """Parent texts that occur in both splits."""
    return ranking.split_leakage_parents(split_train_val(spark, root))


def pair_source_report(spark: SparkSession, root: str, seed: int = DEFAULTS.seed) -> DataFrame:
    """Per shard and split of the default build: pairs contributed, supplying threads, share."""
    mined = _mined(spark, root)
    unique = mined.pairs.select("instruction", "response", "shard_idx", "first_row_idx").checkpoint(eager=True)
    n = unique.count()
    split = ranking.split_by_rank(ranking.shuffle_rank_pairs(unique, seed),
                                  ranking.validation_size(n, DEFAULTS.val_fraction))
    return pair_ops.pair_source_report(split, mined.manifest)


def write_pairs_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Write the split pairs as JSON lines and return what reads back from the files."""
    split = split_train_val(spark, root)
    out = fresh_dir(spark, "pairs")
    pair_files.write_pairs_jsonl(split, out)
    return pair_files.read_pairs_jsonl(spark, out)


def build_counts(spark: SparkSession, root: str) -> DataFrame:
    """Shards selected, rows scanned and usable, unique pairs, train and validation rows."""
    mined = _mined(spark, root)
    n_pairs = mined.pairs.count()
    n_val = ranking.validation_size(n_pairs, DEFAULTS.val_fraction)
    return (scan_counts(mined.scanned)
            .select(F.lit(mined.manifest.count()).cast("bigint").alias("n_shards"), "n_scanned", "n_usable",
                    F.lit(n_pairs).cast("bigint").alias("n_pairs"),
                    F.lit(n_pairs - n_val).cast("bigint").alias("n_train"),
                    F.lit(n_val).cast("bigint").alias("n_val")))


def _build(spark: SparkSession, root: str, cfg: BuildConfig) -> DataFrame:
    comments, listing = _inputs(spark, root)
    out = fresh_dir(spark, "build")
    run_build(comments, listing, out, cfg)
    return read_build(out, spark)


def build_pair_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The full dataset build, written as JSON lines; returns the written pairs and splits."""
    return _build(spark, root, DEFAULTS)


def build_pair_dataset_global(spark: SparkSession, root: str) -> DataFrame:
    """The build with threads spanning all selected shards."""
    return _build(spark, root, replace(DEFAULTS, scope="global"))


def build_pair_dataset_first_shards(spark: SparkSession, root: str, n: int = FIRST_N) -> DataFrame:
    """The build over the first ``n`` shards only."""
    return _build(spark, root, replace(DEFAULTS, shards=n))


def build_pair_dataset_to_target(spark: SparkSession, root: str, target: int = TARGET_PAIRS) -> DataFrame:
    """The build that stops after the shard reaching ``target`` unique pairs."""
    return _build(spark, root, replace(DEFAULTS, target=target))


# Profiles and audits


def body_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Raw body lengths in buckets of 100 code points, with usable counts."""
    usable = (text.parse_score("score") >= DEFAULTS.min_score) & text.good_body("body")
    return profile.body_length_histogram(_scanned(spark, root), usable)


def approx_body_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of raw body length over all scanned comments."""
    return profile.approx_length_quantiles(_scanned(spark, root))


def largest_threads(spark: SparkSession, root: str) -> DataFrame:
    """The 20 largest threads over all selected shards."""
    return profile.largest_threads(_scanned(spark, root))


def shard_manifest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Listed files against files that hold comment rows."""
    comments, listing = _inputs(spark, root)
    return profile.shard_manifest_audit(listing, comments, choose_manifest(listing, DEFAULTS))


def duplicate_comment_ids(spark: SparkSession, root: str) -> DataFrame:
    """Comment ids stored more than once, exact repeats told apart from versions."""
    return comment_ops.duplicate_comment_ids(read_table(spark, root, "comments"))


def latest_comment_versions(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every comment record into a new current-version table and return it."""
    table = fresh_dir(spark, "comment-versions")
    return spark.read.parquet(comment_ops.upsert_comment_table(table, read_table(spark, root, "comments")))


def late_comments(spark: SparkSession, root: str) -> DataFrame:
    """Comments created before their shard's 1st-percentile creation time."""
    comments, listing = _inputs(spark, root)
    manifest = choose_manifest(listing, DEFAULTS)
    timed = shard_src.attach_manifest(comments.select("shard", "row_idx", "id", "created_utc"), manifest)
    return comment_ops.late_comments(timed.select("shard_idx", "row_idx", "id", "created_utc"))



def reply_fanout_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many replies each parent draws in the dump and the scraped comments, largest fan-outs first."""
    body = text.good_body("body", DEFAULTS.min_len, DEFAULTS.max_len)

    def replies(comments: DataFrame, score) -> DataFrame:
        return comments.where(F.col("parent_id").startswith("t1_")).select(
            F.expr("substr(parent_id, 4)").alias("parent_key"), ((score >= DEFAULTS.min_score) & body).alias("usable"))

    return profile.reply_fanout(replies(_scanned(spark, root), text.parse_score("score"))
                                .union(replies(read_table(spark, root, "scraped_comments"), F.col("score"))))
