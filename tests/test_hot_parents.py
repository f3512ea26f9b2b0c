"""A parent with most of all replies changes neither the pairs nor the edges."""

from __future__ import annotations

import pytest

from table_folders import tables
from pairmill.operators import threads
from pairmill.plans.build import BuildConfig, choose_manifest, mine_pairs
from pairmill.sources.tables import read_table

TOP_COLS = ["child_shard_idx", "child_row_idx", "rank", "instruction", "response"]


def _rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("scope", ["shard", "global"])
def test_cut_before_the_join_keeps_the_top_pairs(spark, scale, scope):
    root = tables(scale)
    mined = mine_pairs(read_table(spark, root, "comments"), choose_manifest(read_table(spark, root, "shards")),
                       BuildConfig(scope=scope))
    assert _rows(mined.top, TOP_COLS) == _rows(threads.top_pairs_per_thread(mined.edges, scope), TOP_COLS)


def test_one_parent_with_most_replies(spark):
    # Made-up comments: p1 has 400 replies with scores 0-99, p2 one reply of score 98.
    rows = [(0, 0, "p1", "t3_x", "t3_x", "first parent", 10), (0, 1, "p2", "t3_x", "t3_x", "second parent", 11)]
    rows += [(0, 10 + i, f"r{i}", "t1_p1", "t3_x", f"reply {i}", i % 100) for i in range(400)]
    rows += [(0, 900, "s", "t1_p2", "t3_x", "other reply", 98)]
    usable = spark.createDataFrame(
        rows, "shard_idx long, row_idx long, id string, parent_id string, link_id string, body string, score_value long")
    edges = threads.reply_parent_edges(usable, "shard", best=3)
    assert edges.count() == 4
    top = threads.top_pairs_per_thread(edges, "shard", 3).orderBy("rank").collect()
    # Equal sums (109) rank by position: replies 99, 199 and 299 come before row 900.
    assert [(r["instruction"], r["response"]) for r in top] == [
        ("first parent", "reply 99"), ("first parent", "reply 199"), ("first parent", "reply 299")]
    assert threads.reply_parent_edges(usable, "shard").count() == 401
    orphans = threads.orphan_replies(usable, usable, threads.reply_parent_edges(usable, "shard").limit(0))
    assert [tuple(r) for r in orphans.groupBy("parent_key", "cause").count().orderBy("parent_key").collect()] == [
        ("p1", "other_thread", 400), ("p2", "other_thread", 1)]
