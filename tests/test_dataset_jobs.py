"""Split without shared texts, chats with history and regrouped files, against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from hypothesis import given, strategies as st

from pairmill.functions.text import clean_text
from pairmill.operators import histories, regroup, text_groups, threads
from pairmill.operators.filters import usable_comments
from pairmill.plans import comment_jobs, dataset_jobs, model_jobs
from pairmill.plans.chat_jobs import format_training_text
from pairmill.plans.build import choose_manifest, mine_pairs
from pairmill.session import fresh_dir
from pairmill.sources import shards as shard_src
from pairmill.sources.tables import read_table
from table_folders import tables

SCALES = ["sf0.01", "odd"]


def groups_of(pairs):
    """Group of every pair by repeated merging of sets that share a text."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        root[find(a)] = find(b)
    members = defaultdict(list)
    for pair in pairs:
        members[find(pair[0])].append(pair)
    return {pair: (min((p[0] for p in group), key=str.encode), len(group)) for group in members.values() for pair in group}


def check_groups(rows, pairs):
    assert len(rows) == len(pairs)
    assert {(r.instruction, r.response): (r.group_key, r.group_size) for r in rows} == groups_of(pairs)
    most = max(1, math.floor(len(rows) * 0.05))
    held = [r for r in rows if r.split == "val"]
    assert len(held) <= most
    assert all(r.group_size + len(held) > most for r in rows if r.split == "train")
    texts = [{t for r in rows if (r.split == "val") == val for t in (r.instruction, r.response)} for val in (True, False)]
    assert not texts[0] & texts[1]


@pytest.mark.parametrize("scale", SCALES)
def test_no_text_in_both_splits(spark, scale):
    root = tables(scale)
    pairs = {(r.instruction, r.response) for r in comment_jobs.dedup_pairs(spark, root).collect()}
    check_groups(dataset_jobs.build_leak_free_dataset(spark, root).collect(), pairs)


def test_chained_texts_form_one_group(spark):
    # Made-up pairs: a long chain, a star, a pair that answers itself, and single ones.
    pairs = {(f"c{i}", f"c{i + 1}") for i in range(30)} | {("hub", f"h{i}") for i in range(5)} | {("x", "x")}
    pairs |= {(f"s{i}", f"t{i}") for i in range(80)} | {("é", "É")}
    table = spark.createDataFrame(sorted(pairs), "instruction string, response string")
    grouped = text_groups.text_groups(table).cache()
    rows = text_groups.split_by_group(grouped, 0.05, 42).collect()
    check_groups(rows, pairs)
    assert sorted(rows) == sorted(text_groups.split_by_group(grouped.repartition(5), 0.05, 42).collect())


@given(st.dictionaries(st.integers(1, 500), st.integers(1, 200), min_size=1))
def test_quotas_leave_no_group_that_fits(sizes):
    quotas = text_groups.validation_quotas(sizes, 0.05)
    most = max(1, math.floor(sum(s * n for s, n in sizes.items()) * 0.05))
    total = sum(s * n for s, n in quotas.items())
    assert total <= most and all(0 <= quotas[s] <= n for s, n in sizes.items())
    assert all(s + total > most for s, n in sizes.items() if quotas[s] < n)


@pytest.mark.parametrize("scale", SCALES)
def test_history_is_the_conversation_above(spark, scale):
    root = tables(scale)
    mined = mine_pairs(read_table(spark, root, "comments"), choose_manifest(read_table(spark, root, "shards")))
    above = {(r.child_shard_idx, r.child_row_idx): r.parent_row_idx for r in threads.edge_positions(mined.usable).collect()}
    text = {(r.shard_idx, r.row_idx): r.text for r in mined.usable.select("shard_idx", "row_idx", clean_text("body").alias("text")).collect()}
    top = {(r.shard_idx, r.link_id, r["rank"]): r for r in comment_jobs.top_pairs_per_thread(spark, root).collect()}
    first = {(r.shard_idx, r.link_id): r.first_row_idx for r in comment_jobs.thread_summary(spark, root).collect()}
    at = {(shard, first[shard, link], rank): row for (shard, link, rank), row in top.items()}
    want = {}
    for pair in comment_jobs.dedup_pairs(spark, root).collect():
        shard, row = pair.shard_idx, at[pair.shard_idx, pair.first_row_idx, pair["rank"]].child_row_idx
        held, row, turns = {row}, above[shard, row], []
        while row not in held:
            held.add(row)
            turns.append(text[shard, row])
            row = above.get((shard, row), row)
        turns = turns[1:]
        want[pair.instruction, pair.response] = [
            (("assistant", "user")[i % 2], turn) for i, turn in enumerate(turns)][::-1]
    rows = dataset_jobs.build_chat_dataset_with_history(spark, root).collect()
    assert {(r.instruction, r.response): [tuple(t) for t in r.history] for r in rows} == want
    assert len(rows) == len(want) and any(want.values())
    assert sum(r.split == "val" for r in rows) == max(1, math.floor(len(rows) * 0.05))


def test_chains_of_any_length_and_cycles(spark):
    # Made-up rows: 0 has no parent, 1 to 37 answer the row before; 50 to 52 go round, 53 leads there; 60 answers itself.
    parent = {i: i - 1 for i in range(1, 38)} | {50: 51, 51: 52, 52: 50, 53: 50, 60: 60}
    edges = spark.createDataFrame([(0, a, b) for a, b in parent.items()], "shard_idx long, child_row_idx long, parent_row_idx long")
    replies = edges.selectExpr("shard_idx", "child_row_idx as reply")
    want = {}
    for reply in parent:
        chain, row = [], reply
        while row is not None and row not in chain:
            chain.append(row)
            row = parent.get(row)
        want[reply] = chain
    rows = histories.reply_chains(replies, edges).collect()
    assert {r.reply: r.chain for r in rows} == want and len(rows) == len(want)


@pytest.mark.parametrize("scale", SCALES)
def test_regrouped_files_hold_whole_threads(spark, scale):
    root = tables(scale)
    manifest = choose_manifest(read_table(spark, root, "shards"))
    scanned = shard_src.scan_comments(read_table(spark, root, "comments"), manifest).cache()
    old = {(r.shard_idx, r.row_idx): r for r in scanned.collect()}
    rows, out = regroup.regrouped_rows(scanned, manifest.count()).cache(), fresh_dir(spark, "regrouped-test")
    paths = {r.file: r.new_path for r in regroup.write_regrouped(rows, out, "love_advice").collect()}
    places = {(r.shard_idx, r.row_idx): (r.file, r.new_row_idx) for r in rows.collect()}
    assert places.keys() == old.keys() and len(paths) <= manifest.count()
    files, held = defaultdict(list), defaultdict(set)
    for position in sorted(old):
        files[places[position][0]].append(places[position][1])
        held[places[position][0]].add(old[position].link_id)
    assert all(found == list(range(len(found))) for found in files.values())
    assert sum(map(len, held.values())) == len({r.link_id for r in old.values()})
    assert all(len(files[f]) * manifest.count() <= 2 * len(old) for f in files if len(held[f]) > 1)

    written = shard_src.read_comment_files(spark, out)
    fields = ["id", "parent_id", "link_id", "body", "score"]
    stored = {(r.shard, r.row_idx): tuple(r[f] for f in fields) for r in written.collect()}
    assert stored == {(paths[f], i): tuple(old[p][c] for c in fields) for p, (f, i) in places.items()}
    chosen = choose_manifest(shard_src.list_comment_files(spark, out))
    assert {r.path for r in chosen.collect()} == set(paths.values())

    number = {r.path: r.shard_idx for r in chosen.collect()}
    new = {(number[paths[f]], i): p for p, (f, i) in places.items()}
    found = threads.edge_positions(usable_comments(shard_src.scan_comments(written, chosen)), "shard").collect()
    wanted = threads.edge_positions(usable_comments(scanned), "global").collect()

    def ends(r):
        return (r.child_shard_idx, r.child_row_idx), (r.parent_shard_idx, r.parent_row_idx)

    assert sorted((new[a], new[b]) for a, b in map(ends, found)) == sorted(map(ends, wanted))


def test_trainer_inputs_number_both_splits(spark):
    root = tables("sf0.01")
    texts = {(r.file, r.line_no): r for r in format_training_text(spark, root).collect() if r.split in ("train", "val")}
    rows = model_jobs.prepare_trainer_inputs(spark, root).collect()
    assert {(r.file, r.line_no) for r in rows} == texts.keys() and len(rows) == len(texts)
    for split in ("train", "val"):
        found = sorted((r for r in rows if r.split == split), key=lambda r: r.position)
        assert [r.position for r in found] == list(range(len(found)))
        in_files = sorted((r.file, r.line_no) for r in found)
        assert ([(r.file, r.line_no) for r in found] == in_files) == (split == "val")
    assert all(r.n_tokens == len(r.input_ids) <= 2048 and (not r.truncated or r.n_tokens == 2048) for r in rows)
