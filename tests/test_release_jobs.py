"""Later releases of the dataset against plain Python over the same tables and separate builds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from oracle import duck
from pairmill.functions.text import TOMBSTONES
from pairmill.operators import releases
from pairmill.plans import comment_jobs, release_jobs
from pairmill.plans.build import BuildConfig, choose_manifest, mine_pairs
from pairmill.sources.tables import read_table
from table_folders import tables

SCALES = ["sf0.01", "odd"]


def cleaned(spark, texts):
    """Texts as the build cleans them."""
    from pairmill.functions.text import clean_text
    table = spark.createDataFrame([(text,) for text in texts], "text string")
    return {row[0]: row[1] for row in table.select("text", clean_text("text")).collect()}


def pairs_of(df):
    return {(row.instruction, row.response) for row in df.collect()}


@pytest.mark.parametrize("scale", SCALES)
def test_supplement_holds_both_sources_once(spark, scale):
    root = tables(scale)
    newest = {}
    columns = "id, parent_id, link_id, body, score, created_utc, fetched_at"
    for row in duck(root).sql(f"SELECT {columns} FROM scraped_comments ORDER BY fetched_at").fetchall():
        newest[row[0]] = row
    usable = {i: r for i, r in newest.items() if r[4] is not None and r[4] >= 5 and r[3] and 40 <= len(r[3]) <= 2000}
    threads = defaultdict(list)
    for i, (_, parent, link, body, score, created, _) in usable.items():
        above = usable.get(parent[3:]) if parent and parent.startswith("t1_") else None
        if above and above[2] == link:
            threads[link].append((-score - above[4], created, i.encode(), above[3], body))
    raw = [edge[3:] for edges in threads.values() for edge in sorted(edges)[:3]]
    clean = cleaned(spark, {text for pair in raw for text in pair})
    scraped, dump = {(clean[a], clean[b]) for a, b in raw}, pairs_of(comment_jobs.dedup_pairs(spark, root))
    rows = release_jobs.supplement_pair_dataset(spark, root).collect()
    assert {(r.instruction, r.response): (r.in_dump, r.in_scrape) for r in rows} == {
        pair: (pair in dump, pair in scraped) for pair in dump | scraped}
    assert len(rows) == len(dump | scraped) and scraped
    assert sum(r.split == "val" for r in rows) == max(1, math.floor(len(rows) * 0.05))


@pytest.mark.parametrize("scale", SCALES)
def test_pairs_go_when_no_living_exchange_is_left(spark, scale):
    root = tables(scale)
    state = {}
    for i, body, at in duck(root).sql("""
            SELECT id, body, retrieved_on AS t FROM (SELECT * FROM comments ORDER BY retrieved_on, encode(shard), row_idx)
            """).fetchall():
        state[i] = (at, 0, body in TOMBSTONES)
    for i, body, at in duck(root).sql("SELECT id, body, fetched_at FROM scraped_comments ORDER BY fetched_at").fetchall():
        if i not in state or state[i][0] <= at:
            state[i] = (at, 1, body in TOMBSTONES)
    comments, listing = read_table(spark, root, "comments"), read_table(spark, root, "shards")
    mined = mine_pairs(comments, choose_manifest(listing))
    ids = {(r.shard_idx, r.row_idx): (r.id, r.parent_id[3:]) for r in mined.usable.where("parent_id like 't1%'").collect()}
    behind, gone = Counter(), Counter()
    for r in mined.top.collect():
        pair = (r.instruction, r.response)
        behind[pair] += 1
        gone[pair] += any(state[i][2] for i in ids[r.child_shard_idx, r.child_row_idx])
    rows = release_jobs.withdraw_removed_pairs(spark, root).collect()
    assert {(r.instruction, r.response): (r.n_gone, r.withdrawn) for r in rows} == {
        pair: (gone[pair], gone[pair] == n) for pair, n in behind.items()}
    assert len(rows) == len(behind)


def test_extension_keeps_validation_pairs(spark):
    # Made-up pairs; ("a", "b") was published in both splits.
    published = spark.createDataFrame([("a", "b", "train"), ("a", "b", "val"), ("c", "d", "train"), ("c", "d", "train")],
                                      "instruction string, response string, split string")
    new = spark.createDataFrame([("c", "d"), *[("n", str(i)) for i in range(100)], ("n", "0")], "instruction string, response string")
    rows = {tuple(r[:2]): (r.is_new, r.split) for r in releases.extended(published, new, 0.05, 42).collect()}
    assert rows[("a", "b")] == (False, "val") and rows[("c", "d")] == (False, "train") and len(rows) == 102
    assert Counter(rows.values())[(True, "val")] == 5
    again = releases.extended(releases.extended(published, new, 0.05, 42), new, 0.05, 42)
    assert {tuple(r[:2]): r.split for r in again.collect()} == {pair: split for pair, (_, split) in rows.items()}
    first = releases.extended(published.where("split = 'train'"), new.limit(3), 0.05, 42)
    assert first.where("split = 'val'").count() == 1


def test_published_pairs_are_not_broadcast(spark, monkeypatch):
    # The planner takes one row for small, as it does parsed lines.
    published = spark.createDataFrame([("a", "b", "train")], "instruction string, response string, split string").limit(1)
    plans, frame = [], type(published)
    checkpoint = frame.checkpoint

    def noted(df, eager=True):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df, eager)

    monkeypatch.setattr(frame, "checkpoint", noted)
    new = spark.createDataFrame([("a", "b"), ("c", "d")], "instruction string, response string")
    assert releases.extended(published, new, 0.05, 42).count() == 2
    joins = [line for plan in plans for line in plan.splitlines() if "LeftAnti" in line and "Join [" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


@pytest.mark.parametrize("scale", SCALES)
def test_extended_dataset_holds_published_and_new_pairs(spark, scale):
    root = tables(scale)
    from pairmill.plans import chat_jobs
    lines = chat_jobs.load_pair_files(spark, root).collect()
    published = {(r.instruction, r.response) for r in lines if r.file.endswith(("/train.jsonl", "/val.jsonl"))}
    held_out = {(r.instruction, r.response) for r in lines if r.file.endswith("/val.jsonl")}
    everything = published | {(r.instruction, r.response) for r in lines} | pairs_of(comment_jobs.dedup_pairs(spark, root))
    rows = release_jobs.extend_published_dataset(spark, root).collect()
    assert {(r.instruction, r.response): r.is_new for r in rows} == {pair: pair not in published for pair in everything}
    assert {(r.instruction, r.response) for r in rows if r.split == "val" and not r.is_new} == held_out
    assert len(rows) == len(everything)


@pytest.mark.parametrize("scale", SCALES)
def test_yields_equal_separate_builds(spark, scale):
    root = tables(scale)
    rows = {r.min_score: r[1:] for r in release_jobs.min_score_yields(spark, root).select(
        "min_score", "n_usable", "n_edges", "n_kept", "n_pairs").collect()}
    assert sorted(rows) == list(range(1, 21))
    comments, manifest = read_table(spark, root, "comments"), choose_manifest(read_table(spark, root, "shards"))
    for score in (1, 5, 14):
        mined = mine_pairs(comments, manifest, BuildConfig(min_score=score))
        assert rows[score] == (mined.usable.count(), mined.edges.count(), mined.top.count(),
                               mined.top.select("instruction", "response").distinct().count())
