"""The target build reads shard prefixes of doubling size; its pairs equal the full cutoff."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_folders import tables
from pairmill.operators import pairs as pair_ops
from pairmill.plans.build import BuildConfig, choose_manifest, mine_pairs, pairs_to_target, target_pairs
from pairmill.sources.tables import read_table

ROWS_PER_PIECE = 200


@pytest.fixture(scope="module")
def many_shards(spark):
    """The sf0.01 comments cut into pieces of 200 rows, each listed as its own shard file."""
    comments = read_table(spark, tables("sf0.01"), "comments")
    piece = F.lpad((F.col("row_idx") / ROWS_PER_PIECE).cast("int").cast("string"), 3, "0")
    cut = comments.withColumn("shard", F.concat(F.regexp_replace("shard", r"\.parquet$", ""), F.lit("-"),
                                                piece, F.lit(".parquet")))
    listing = cut.select(F.col("shard").alias("path")).distinct()
    return cut.checkpoint(eager=True), listing.checkpoint(eager=True)


def _pairs(df):
    return sorted(map(tuple, df.select("instruction", "response", "shard_idx").collect()))


def test_pieces_give_many_shards(many_shards):
    comments, listing = many_shards
    assert choose_manifest(listing).count() >= 20


def test_prefix_build_equals_full_cutoff(spark, many_shards):
    comments, listing = many_shards
    manifest = choose_manifest(listing).checkpoint(eager=True)
    full = mine_pairs(comments, manifest, BuildConfig())
    yields = pair_ops.running_new_pairs(manifest, pairs_to_target(full, 0)).orderBy("shard_idx").collect()
    total = sum(r["n_new"] for r in yields)
    # Targets that fall inside a shard, exactly on a running total, at the end and beyond.
    on_edges = [r["n_before"] for r in yields[1:6]] + [yields[3]["n_before"] + 1]
    for target in sorted({-1, 1, 2, *on_edges, total // 2, total, total + 1}):
        cfg = BuildConfig(target=target)
        want = _pairs(pairs_to_target(full, target))
        assert _pairs(target_pairs(comments, manifest, cfg)) == want, target


def test_global_scope_target_reads_every_shard(spark, many_shards):
    comments, listing = many_shards
    manifest = choose_manifest(listing)
    cfg = BuildConfig(scope="global", target=50)
    want = _pairs(pairs_to_target(mine_pairs(comments, manifest, cfg), 50))
    assert _pairs(target_pairs(comments, manifest, cfg)) == want
