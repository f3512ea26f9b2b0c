"""Other forms of the pair dataset and of the dump behind it.

Each job takes ``(spark, tables_dir)``. The datasets are written as JSON lines, one folder
per split, into a new build folder, which readers see only once it is whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairmill.operators import histories, ranking, regroup, text_groups, threads
from pairmill.operators.pairs import PAIR_KEY
from pairmill.plans.build import BuildConfig, choose_manifest, unique_pairs
from pairmill.plans.release_jobs import mined_dump, publish
from pairmill.session import ensure_checkpoint_dir, fresh_dir
from pairmill.sources import shards as shard_src
from pairmill.sources.tables import read_table

DEFAULTS = BuildConfig()


def build_leak_free_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The pair dataset split so that no text occurs in both training and validation."""
    _, mined = mined_dump(spark, root)
    grouped = text_groups.text_groups(unique_pairs(mined.top)).checkpoint(eager=True)
    return publish(text_groups.split_by_group(grouped, DEFAULTS.val_fraction, DEFAULTS.seed), "leak-free")


def build_chat_dataset_with_history(spark: SparkSession, root: str) -> DataFrame:
    """The pair dataset with the conversation that led up to each pair's first occurrence."""
    _, mined = mined_dump(spark, root)
    first = F.min(F.struct("_first", "rank", "child_shard_idx", "child_row_idx"))
    pairs = (threads.attach_thread_first(mined.top, mined.usable, mined.scope).groupBy(*PAIR_KEY).agg(first.alias("f"))
             .select(*PAIR_KEY, F.col("f.child_shard_idx").alias("shard_idx"), F.col("f.child_row_idx").alias("reply"))
             .checkpoint(eager=True))
    edges = threads.edge_positions(mined.usable, mined.scope).withColumnRenamed("child_shard_idx", "_shard").select(
        F.col("_shard").alias("shard_idx"), "child_row_idx", "parent_row_idx")
    chats = histories.with_history(pairs, edges, mined.usable, DEFAULTS.masks)
    split = ranking.split_train_val(ranking.shuffle_rank_pairs(chats, DEFAULTS.seed), DEFAULTS.val_fraction, pairs.count())
    return publish(split.select("history", *PAIR_KEY, "split"), "chats", extra=["history"])


def regroup_dump_by_thread(spark: SparkSession, root: str) -> DataFrame:
    """Write the community's dump again as balanced files of whole threads.

    Returns where every comment was and is. A build over the new files finds, file by file,
    the replies that the old files held apart from their parents.
    """
    ensure_checkpoint_dir(spark)
    manifest = choose_manifest(read_table(spark, root, "shards"))
    scanned = shard_src.scan_comments(read_table(spark, root, "comments"), manifest)
    rows = regroup.regrouped_rows(scanned, manifest.count())
    paths = regroup.write_regrouped(rows, fresh_dir(spark, "regrouped"), DEFAULTS.community)
    return rows.join(paths, "file").select("shard_idx", "row_idx", "link_id", "new_path", "new_row_idx")
