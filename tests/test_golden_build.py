"""A small hand-made comment dump through the whole build, with its parameter variants."""

from __future__ import annotations

from dataclasses import replace

import pytest

from pairmill.plans.build import BuildConfig, EmptyBuildError, build_pair_dataset, choose_manifest, mine_pairs, read_build
from pairmill.session import fresh_dir


def B(x: str) -> str:
    return x.ljust(40, ".")


S0 = "dump/love_advice-0000.parquet"
S1 = "dump/love_advice-0001.parquet"

# Made-up comments for the test. Each row covers one rule: the threshold, a tie won by
# position, the cap of three per thread, filtered and cross-thread parents, a shadowed
# duplicate id, a self-reply, a parent in another shard, a duplicate only after
# cleaning, and texts that shrink to "[link]" and to the empty string.
ROWS = [
    (S0, 0, "a", "t3_A", "t3_A", "10", B("a")),
    (S0, 1, "b", "t1_a", "t3_A", "5", B("b")),
    (S0, 2, "c", "t1_a", "t3_A", "9", B("c")),
    (S0, 3, "z", "t1_c", "t3_A", "6", B("z")),
    (S0, 4, "e", "t1_a", "t3_A", "5", B("e")),
    (S0, 5, "f", "t1_a", "t3_A", "4", B("f")),
    (S0, 6, "g", "t1_f", "t3_A", "99", B("g")),
    (S0, 7, "h", "t1_a", "t3_A", "70.0", B("h")),
    (S0, 8, "i", "t1_a", "t3_A", None, B("i")),
    (S0, 9, "j", "t1_a", "t3_A", "50", "[deleted]"),
    (S0, 10, "k", "t1_a", "t3_B", "50", B("k")),
    (S0, 11, "m", "t3_C", "t3_C", "9", B("m1")),
    (S0, 12, "m", "t3_C", "t3_C", "6", B("m2")),
    (S0, 13, "n", "t1_m", "t3_C", "5", B("n")),
    (S0, 14, "s", "t1_s", "t3_D", "5", B("s")),
    (S1, 0, "x", "t1_a", "t3_A", "90", B("x")),
    (S1, 1, "q", "t1_p", "t3_E", "5", B("c")),
    (S1, 2, "p", "t3_E", "t3_E", "5", B("a") + " "),
    (S1, 3, "t", "t3_F", "t3_F", "5", B("https://example.com/")),
    (S1, 4, "v", "t1_t", "t3_F", "5", " " * 40),
]
SCHEMA = "shard string, row_idx bigint, id string, parent_id string, link_id string, score string, body string"
LISTING = [(S0,), (S1,), ("dump/love_advice-0000.json",), ("dump/love_advice_meta-0000.parquet",)]

ALL = {(B("a"), B("c")), (B("a"), B("b")), (B("c"), B("z")), (B("m2"), B("n")), (B("s"), B("s")), ("[link]", "")}
SHARD0 = ALL - {("[link]", "")}


@pytest.fixture(scope="module")
def dump(spark):
    return spark.createDataFrame(ROWS, SCHEMA), spark.createDataFrame(LISTING, "path string")


def run(spark, dump, **kw):
    comments, listing = dump
    out = fresh_dir(spark, "golden")
    result = build_pair_dataset(comments, listing, out, replace(BuildConfig(), **kw))
    rows = read_build(out, spark).collect()
    return result, {(r["instruction"], r["response"]) for r in rows}, rows


def test_default_build(spark, dump):
    result, pairs, rows = run(spark, dump)
    assert pairs == ALL
    assert result.counts == {"n_shards": 2, "n_pairs": 6, "n_train": 5, "n_val": 1}
    assert sum(r["split"] == "val" for r in rows) == 1


def test_intermediate_counts(spark, dump):
    comments, listing = dump
    mined = mine_pairs(comments, choose_manifest(listing, BuildConfig()))
    assert mined.scanned.count() == 20
    assert mined.usable.count() == 16
    assert mined.edges.count() == 8
    assert mined.top.count() == 7
    assert mined.pairs.count() == 6


@pytest.mark.parametrize("kw,want", [
    ({"shards": 1}, SHARD0), ({"shards": -1}, SHARD0),
    ({"target": 1}, SHARD0), ({"target": 5}, SHARD0), ({"target": -1}, SHARD0),
    ({"target": 6}, ALL), ({"target": 0}, ALL),
])
def test_variants(spark, dump, kw, want):
    assert run(spark, dump, **kw)[1] == want


@pytest.mark.parametrize("kw", [{"shards": 0}, {"min_score": 100}])
def test_empty_build_fails_before_writing(spark, dump, kw):
    comments, listing = dump
    out = fresh_dir(spark, "golden-empty")
    with pytest.raises(EmptyBuildError):
        build_pair_dataset(comments, listing, out, replace(BuildConfig(), **kw))
    import os
    local = out[len("file:"):] if out.startswith("file:") else out
    assert not os.path.exists(local)


def test_global_scope(spark, dump):
    comments, listing = dump
    cfg = replace(BuildConfig(), scope="global")
    mined = mine_pairs(comments, choose_manifest(listing, cfg), cfg)
    assert mined.edges.count() == 9
    pairs = {(r["instruction"], r["response"]) for r in mined.pairs.collect()}
    assert pairs == (ALL - {(B("c"), B("z"))}) | {(B("a"), B("x"))}


def test_masked_pair_collisions(spark, dump):
    from pairmill.operators import pairs as pair_ops
    comments, listing = dump
    top = mine_pairs(comments, choose_manifest(listing, BuildConfig()), BuildConfig()).top
    got = {(r["instruction"], r["response"]): (r["n_edges"], r["n_raw_versions"])
           for r in pair_ops.masked_pair_collisions(top).collect()}
    # The parent in shard 1 differs from shard 0's only by a trailing space.
    assert got == {(B("a"), B("c")): (2, 2)}
