"""Comment-version upserts, conversation assembly on odd rows, and the build and traffic reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from table_folders import tables
from oracle import spark_rows
from pairmill.operators import comments as comment_ops
from pairmill.operators import requests as req_ops
from pairmill.plans import chat_jobs, comment_jobs
from pairmill.sources.tables import read_table

COLS = ("id string, parent_id string, link_id string, body string, score string, author string, "
        "subreddit string, created_utc timestamp, retrieved_on timestamp, shard string, row_idx bigint")


def _at(day: int | None):
    return None if day is None else dt.datetime(2022, 1, day)


def _record(cid, body, retrieved_day, shard="a.parquet", row=0):
    # Made-up comment records for the test.
    return (cid, "t3_x", "t3_x", body, "5", "someone", "advice", _at(1), _at(retrieved_day), shard, row)


def test_upsert_in_batches_equals_one_merge(spark):
    comments = read_table(spark, tables("sf0.01"), "comments")
    once = comment_ops.latest_comment_versions(comments)
    # Two batches split by a hash of the position: each id's records may land in both.
    half = (F.abs(F.xxhash64("shard", "row_idx")) % 2) == 0
    first = comment_ops.upsert_comment_versions(None, comments.where(half))
    both = comment_ops.upsert_comment_versions(first, comments.where(~half))
    assert sorted(spark_rows(both)) == sorted(spark_rows(once))


def test_newer_crawl_replaces_and_older_never_does(spark):
    stored = comment_ops.upsert_comment_versions(
        None, spark.createDataFrame([_record("c1", "old text", 5), _record("c2", "kept", 9)], COLS))
    incoming = spark.createDataFrame([
        _record("c1", "edited text", 7, row=1),     # newer crawl: replaces
        _record("c2", "stale copy", 3, row=2),      # older crawl: ignored
        _record("c2", "no crawl time", None, row=3),  # unknown crawl time loses to any time
        _record("c3", "brand new", 1, row=4),
    ], COLS)
    merged = {r["id"]: r for r in comment_ops.upsert_comment_versions(stored, incoming).collect()}
    assert merged["c1"]["body"] == "edited text" and merged["c1"]["n_records"] == 2
    assert merged["c2"]["body"] == "kept" and merged["c2"]["n_records"] == 3
    assert merged["c3"]["body"] == "brand new" and merged["c3"]["n_records"] == 1


def test_equal_crawl_times_go_to_the_later_position(spark):
    rows = [_record("c1", "first file", 4, shard="a.parquet", row=7),
            _record("c1", "second file", 4, shard="b.parquet", row=0),
            _record("c1", "same file later row", 4, shard="a.parquet", row=9)]
    merged = comment_ops.latest_comment_versions(spark.createDataFrame(rows, COLS)).collect()
    assert [(r["body"], r["n_records"]) for r in merged] == [("second file", 3)]


def test_conversation_assembly_on_odd_rows(spark):
    # Made-up conversation turns for the test.
    rows = [
        (1, 0, "system", "be kind"), (1, 1, "user", "hi"), (1, 2, "assistant", "hello"),
        (1, 3, "user", "help me"), (1, 3, "user", "help me"),           # exact repeat counts once
        (2, 0, "user", "a"), (2, 0, "assistant", "b"),                   # clashing turn: left out
        (3, 0, "assistant", "only the model spoke"),                     # no user turn: left out
        (4, None, "user", "turn unknown"), (4, 1, "user", "last"),       # null turn is not the last
        (4, 0, None, "no role"), (4, 2, "assistant", "after the last user turn"),
        (5, None, "user", "x"), (5, None, "user", "y"),                  # two rows for a null turn clash
    ]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r["conv_id"]: (r["message"], [(m["role"], m["content"]) for m in r["history"]])
           for r in req_ops.conversation_requests(df).collect()}
    assert got == {
        1: ("help me", [("user", "hi"), ("assistant", "hello")]),
        4: ("last", [(None, "no role")]),
    }


def test_session_load_adds_up_to_the_request_table(spark):
    root = tables("sf0.01")
    reqs = read_table(spark, root, "chat_requests")
    load = chat_jobs.request_session_load(spark, root)
    totals = load.agg(F.sum("n_requests"), F.sum("n_logical"), F.sum("n_retries"), F.sum("share")).first()
    n_logical = reqs.select("session_id", "client_seq").distinct().count()
    assert totals[0] == reqs.count()
    assert totals[1] == n_logical
    assert totals[2] == reqs.count() - n_logical
    assert abs(totals[3] - 1.0) < 1e-9
    assert load.count() == reqs.select("session_id").distinct().count()


def test_pair_source_report_adds_up_to_the_build_counts(spark):
    root = tables("sf0.01")
    report = spark_rows(comment_jobs.pair_source_report(spark, root),
                        ["split", "n_pairs", "n_threads", "share"])
    counts = comment_jobs.build_counts(spark, root).first()
    per_split = {s: sum(r[1] for r in report if r[0] == s) for s in ("train", "val")}
    assert per_split == {"train": counts["n_train"], "val": counts["n_val"]}
    for split in ("train", "val"):
        assert abs(sum(r[3] for r in report if r[0] == split) - 1.0) < 1e-9
    assert all(1 <= r[2] <= r[1] for r in report)


def test_comment_table_upserts_batch_after_batch(spark):
    from pairmill.session import fresh_dir
    from pairmill.sources import versioned
    comments = read_table(spark, tables("sf0.01"), "comments")
    table = fresh_dir(spark, "comment-table")
    assert versioned.read_newest_parquet(spark, table) is None
    # Older crawls first, then the rest: a later batch may hold newer or older records of an id.
    cut = comments.agg(F.percentile_approx("retrieved_on", 0.5)).first()[0]
    first = comment_ops.upsert_comment_table(table, comments.where(F.col("retrieved_on") < cut))
    second = comment_ops.upsert_comment_table(table, comments.where(~(F.col("retrieved_on") < cut)))
    assert first != second and versioned.newest_path(spark, table) == second
    got = spark_rows(versioned.read_newest_parquet(spark, table))
    assert sorted(got) == sorted(spark_rows(comment_ops.latest_comment_versions(comments)))
    # The earlier version stays readable; nothing was overwritten.
    assert spark.read.parquet(first).count() > 0


def test_reply_depth_of_chains_cycles_and_missing_parents(spark):
    # Made-up comments for the test: a chain of 11, a cycle of 2 with a reply, and three chains without a root.
    chain = [("n0", "t3_post"), *[(f"n{i}", f"t1_n{i - 1}") for i in range(1, 11)]]
    others = [("a", "t1_b"), ("b", "t1_a"), ("c", "t1_a"), ("self", "t1_self"), ("lost", "t1_gone"), ("under", "t1_lost"),
              ("none", None)]
    got = {r["id"]: (r["depth"], r["root_id"]) for r in comment_ops.reply_depth(
        spark.createDataFrame(chain + others, "id string, parent_id string")).collect()}
    assert got == {f"n{i}": (i, "n0") for i in range(11)} | {name: (None, None) for name, _ in others}


def test_late_comments_with_many_equal_times(spark):
    # Made-up times for the test: the 3rd least of 300 is second 10, which 200 rows share.
    seconds = [0, 4, *[10] * 200, *range(11, 109)]
    timed = spark.createDataFrame(
        [(0, i, f"c{i}", dt.datetime(2022, 1, 1, 0, s // 60, s % 60)) for i, s in enumerate(seconds)] + [(0, 999, "x", None)],
        "shard_idx bigint, row_idx bigint, id string, created_utc timestamp")
    for accuracy in (10_000, 20):
        got = comment_ops.late_comments(timed, accuracy).select("id", "lag_seconds")
        assert sorted(map(tuple, got.collect())) == [("c0", 10), ("c1", 6)]


def test_duplicate_ids_tell_copies_from_versions(spark):
    rows = [_record("once", "a", 1), _record("copied", "b", 2, row=1), _record("copied", "b", 2, row=2),
            _record("edited", "c", 3, row=3), _record("edited", "d", 4, shard="b.parquet"),
            _record(None, "e", 5, row=5), _record(None, "e", 5, row=6)]
    got = comment_ops.duplicate_comment_ids(spark.createDataFrame(rows, COLS)).collect()
    assert {r["id"]: (r["n_rows"], r["n_versions"], r["n_shards"]) for r in got} == {
        "copied": (2, 1, 1), "edited": (2, 2, 2), None: (2, 1, 1)}


def test_latest_parents_are_the_parents_of_the_latest_versions(spark):
    for scale in ("sf0.01", "odd"):
        comments = read_table(spark, tables(scale), "comments")
        full = sorted(spark_rows(comment_ops.latest_comment_versions(comments), ["id", "parent_id"]))
        assert sorted(spark_rows(comment_ops.latest_parents(comments), ["id", "parent_id"])) == full
