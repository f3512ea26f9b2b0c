"""Incremental mining loses no shard to a new checkpoint or to a late listing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from table_folders import tables
from pairmill.plans.build import choose_manifest, mine_pairs
from pairmill.session import fresh_dir
from pairmill.sources.tables import read_table
from pairmill.streaming import incremental

COLUMNS = ["shard", "row_idx", "id", "parent_id", "link_id", "body", "score"]


def _pairs(df):
    return sorted(map(tuple, df.select("instruction", "response").distinct().collect()))


@pytest.fixture(scope="module")
def dump(spark):
    """Comments of two shards, their listing and the pairs of the batch build."""
    root = tables("sf0.01")
    comments, listing = read_table(spark, root, "comments"), read_table(spark, root, "shards")
    manifest = choose_manifest(listing)
    held = comments.join(manifest, comments.shard == manifest.path, "left_semi")
    shards = [r["shard"] for r in held.groupBy("shard").count().orderBy(F.desc("count")).limit(2).collect()]
    comments = comments.where(F.col("shard").isin(shards)).select(*COLUMNS)
    return shards, comments, listing, _pairs(mine_pairs(comments, manifest).top)


def test_new_checkpoint_with_new_files(spark, dump):
    shards, comments, listing, want = dump
    mined, table = fresh_dir(spark, "mined"), fresh_dir(spark, "pairs")
    for shard in shards:
        landing = fresh_dir(spark, "landing")
        comments.where(F.col("shard") == shard).coalesce(1).write.parquet(landing)
        incremental.catch_up(spark, landing, lambda: listing, mined, table, fresh_dir(spark, "ckpt"))
    assert _pairs(incremental.resolved_pairs(spark, mined, table)) == want


def test_shard_listed_after_it_landed(spark, dump):
    shards, comments, listing, want = dump
    mined, table, landing, ckpt = (fresh_dir(spark, name) for name in ("mined", "pairs", "landing", "ckpt"))
    for shard in shards:
        comments.where(F.col("shard") == shard).coalesce(1).write.mode("append").parquet(landing)
    early = listing.where(F.col("path") != shards[1])
    incremental.catch_up(spark, landing, lambda: early, mined, table, ckpt)
    assert len(_pairs(incremental.resolved_pairs(spark, mined, table))) < len(want)
    incremental.catch_up(spark, landing, lambda: listing, mined, table, ckpt)
    assert _pairs(incremental.resolved_pairs(spark, mined, table)) == want


def test_landed_shards_are_mined_together(spark, dump):
    shards, comments, listing, want = dump
    mined, table, landing, ckpt = (fresh_dir(spark, name) for name in ("mined", "pairs", "landing", "ckpt"))
    for shard in shards:
        comments.where(F.col("shard") == shard).coalesce(1).write.mode("append").parquet(landing)
    query = incremental.start_shard_mining(spark, landing, lambda: listing, mined, ckpt)
    query.awaitTermination()
    assert [p["batchId"] for p in query.recentProgress if p["numInputRows"]] == [0]
    incremental.start_claim_resolution(spark, mined, table, f"{ckpt}-pairs").awaitTermination()
    assert _pairs(incremental.resolved_pairs(spark, mined, table)) == want
