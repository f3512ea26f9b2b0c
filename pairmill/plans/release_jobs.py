"""Releases of the pair dataset after the first build, and what a build would yield.

Each job takes ``(spark, tables_dir)``. Those that publish write both splits as JSON lines
into a new build folder, which readers see only once it is whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pairmill.operators import filters, ranking, releases
from pairmill.operators.pairs import PAIR_KEY
from pairmill.plans.build import BuildConfig, EmptyBuildError, MinedPairs, choose_manifest, mine_pairs, unique_pairs
from pairmill.session import ensure_checkpoint_dir, fresh_dir
from pairmill.sources import pair_files, shards as shard_src
from pairmill.sources.tables import read_table

DEFAULTS = BuildConfig()
MIN_SCORES = range(1, 21)


def mined_dump(spark: SparkSession, root: str) -> tuple[DataFrame, MinedPairs]:
    """The comments table and the pairs that a default build mines from it."""
    ensure_checkpoint_dir(spark)
    comments = read_table(spark, root, "comments")
    return comments, mine_pairs(comments, choose_manifest(read_table(spark, root, "shards")), DEFAULTS)


def publish(pairs: DataFrame, label: str, extra: Sequence[str] = ()) -> DataFrame:
    """Write pairs that have a ``split``, with ``extra`` columns, and return them; fails before writing if there are none."""
    stored = pairs.checkpoint(eager=True)
    if stored.isEmpty():
        raise EmptyBuildError("no pair left; nothing written")
    pair_files.write_pairs_jsonl(ranking.shuffle_rank_pairs(stored, DEFAULTS.seed), fresh_dir(pairs.sparkSession, label),
                                 extra=extra)
    return stored


def supplement_pair_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of the dump and of separately scraped comments as one dataset without duplicates."""
    _, mined = mined_dump(spark, root)
    scraped = releases.scraped_pairs(read_table(spark, root, "scraped_comments"), DEFAULTS.min_score, DEFAULTS.min_len,
                                     DEFAULTS.max_len, DEFAULTS.k, DEFAULTS.masks)
    pairs = releases.with_sources(unique_pairs(mined.top), scraped).checkpoint(eager=True)
    split = ranking.split_train_val(ranking.shuffle_rank_pairs(pairs, DEFAULTS.seed), DEFAULTS.val_fraction, pairs.count())
    return publish(split.select(*PAIR_KEY, "in_dump", "in_scrape", "split"), "supplemented")


def withdraw_removed_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Publish the dataset again without pairs whose comments have all been deleted or removed since.

    Returns every pair with the number of its edges that are gone. The others keep their split.
    """
    comments, mined = mined_dump(spark, root)
    gone = releases.gone_comments(comments, read_table(spark, root, "scraped_comments"))
    pairs = releases.withdrawn_pairs(mined.top, mined.usable, gone).checkpoint(eager=True)
    split = ranking.split_train_val(ranking.shuffle_rank_pairs(pairs, DEFAULTS.seed), DEFAULTS.val_fraction, pairs.count())
    publish(split.where("not withdrawn").select(*PAIR_KEY, "split"), "withdrawn")
    return pairs


def extend_published_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The next version of the published files: new pairs join, and no validation pair moves."""
    _, mined = mined_dump(spark, root)
    lines = pair_files.load_pair_lines(read_table(spark, root, "pair_lines")).withColumn("split", pair_files.file_split())
    others = lines.where("split is null").select(*PAIR_KEY)
    found = releases.extended(lines.where("split is not null"), unique_pairs(mined.top).select(*PAIR_KEY).union(others),
                              DEFAULTS.val_fraction, DEFAULTS.seed)
    return publish(found, "extended")


def min_score_yields(spark: SparkSession, root: str) -> DataFrame:
    """Usable comments, edges, kept edges and unique pairs of a build at each minimum score."""
    ensure_checkpoint_dir(spark)
    manifest = choose_manifest(read_table(spark, root, "shards"))
    scored = filters.usable_comments(shard_src.scan_comments(read_table(spark, root, "comments"), manifest),
                                     min(MIN_SCORES), DEFAULTS.min_len, DEFAULTS.max_len)
    return releases.min_score_yields(scored, MIN_SCORES, DEFAULTS.k, DEFAULTS.masks)
