"""Reports on reply edges move no comment texts; texts are fetched only where they are returned."""

from __future__ import annotations

import contextlib
import io
import re

from pairmill.operators import threads
from pairmill.plans import comment_jobs
from table_folders import tables

# Made-up comments: a parent stored twice, a reply to itself, a reply into another shard.
ROWS = [(0, 0, "p", None, "t3_x", "old text", 5), (0, 1, "p", None, "t3_x", "new text", 7), (0, 2, "r", "t1_p", "t3_x", "reply", 6),
        (0, 3, "s", "t1_s", "t3_x", "own reply", 9), (1, 0, "q", "t1_p", "t3_x", "far reply", 8), (1, 1, "n", "t1_m", None, "no thread", 8),
        (1, 2, "m", None, None, "no thread either", 8)]
SCHEMA = "shard_idx long, row_idx long, id string, parent_id string, link_id string, body string, score_value long"


def plan_of(df) -> str:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain(mode="formatted")
    return text.getvalue()


def test_edges_are_the_same_with_and_without_texts(spark):
    usable = spark.createDataFrame(ROWS, SCHEMA)
    at = ["child_shard_idx", "child_row_idx", "parent_shard_idx", "parent_row_idx", "score_sum"]
    for scope, wanted in (("shard", {(0, 2, 0, 1, 13), (0, 3, 0, 3, 18), (1, 1, 1, 2, 16)}),
                          ("global", {(0, 2, 0, 1, 13), (0, 3, 0, 3, 18), (1, 1, 1, 2, 16), (1, 0, 0, 1, 15)})):
        assert set(map(tuple, threads.edge_positions(usable, scope).select(at).collect())) == wanted
        edges = threads.reply_parent_edges(usable, scope)
        assert set(map(tuple, edges.select(at).collect())) == wanted
        texts = {(row[0], row[1]): row[5] for row in ROWS}
        assert all((row.parent_body, row.child_body) == (texts[row.parent_shard_idx, row.parent_row_idx],
                                                         texts[row.child_shard_idx, row.child_row_idx]) for row in edges.collect())


def test_reports_shuffle_no_bodies(spark):
    stored, chosen = [], []
    checkpoint = type(spark.range(1)).checkpoint

    def watched(df, *args, **options):
        stored.append(df.columns)
        chosen.extend(line for line in plan_of(df).splitlines() if "max_by(" in line)
        return checkpoint(df, *args, **options)

    type(spark.range(1)).checkpoint = watched
    try:
        plans = [plan_of(getattr(comment_jobs, name)(spark, tables("sf0.01")))
                 for name in ("thread_summary", "self_replies", "orphan_replies", "cross_shard_edges")]
    finally:
        type(spark.range(1)).checkpoint = checkpoint
    assert stored and not any("body" in column for columns in stored for column in columns)
    assert chosen and not any(re.search(r"body#", line) for line in chosen)
    for plan in plans:
        moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
        assert moved and not any("body" in columns for columns in moved)
