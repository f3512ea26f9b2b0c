"""Physical plan checks for the dataset build: JVM-only, no cartesian product, pushed-down scan."""

from __future__ import annotations

import contextlib
import io

from table_folders import tables
from pairmill.operators import pairs as pair_ops, ranking
from pairmill.plans.build import BuildConfig, choose_manifest, mine_pairs
from pairmill.sources.tables import read_table


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _mined(spark):
    root = tables("sf0.01")
    return mine_pairs(read_table(spark, root, "comments"),
                      choose_manifest(read_table(spark, root, "shards"), BuildConfig()))


def test_build_plan_is_jvm_only_and_pushes_filters(spark):
    mined = _mined(spark)
    plan = plan_of(ranking.shuffle_rank_pairs(mined.pairs.select("instruction", "response"), 42))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan
    assert "GreaterThanOrEqual(shard," in plan and "LessThanOrEqual(shard," in plan
    assert "StringStartsWith(parent_id,t1_)" in plan
    assert "ReadSchema: struct<id:string,link_id:string,body:string,score:string,shard:string,row_idx:bigint>" in plan


def test_top_k_runs_a_group_limit_before_the_shuffle(spark):
    plan = plan_of(_mined(spark).top)
    assert plan.count("WindowGroupLimit") >= 2


def _anti_joins(plan: str) -> list[str]:
    return [line.split("[")[0].strip(" :+-") for line in plan.splitlines() if "LeftAnti" in line and "Join [" in line]


def test_known_pairs_are_not_broadcast(spark):
    pairs = spark.createDataFrame([("a", "b"), ("c", "d")], "instruction string, response string")
    unseen = pair_ops.unseen_pairs(pairs, pairs.limit(1))
    assert unseen.count() == 1
    assert _anti_joins(unseen._jdf.queryExecution().executedPlan().toString()) == ["SortMergeJoin"]


def test_rank_window_is_partitioned(spark):
    mined = _mined(spark)
    plan = plan_of(ranking.shuffle_rank_pairs(mined.pairs.select("instruction", "response"), 42))
    windows = [line for line in plan.splitlines() if line.strip().startswith("Arguments: [row_number()")]
    # Row numbers run per hash bucket of the pairs (_b), per thread, or over the file listing.
    assert any("(_b#" in line for line in windows)
    assert all(any(k in line for k in ("(_b#", "(shard_idx#", "(path#")) for line in windows)


def test_shuffles_are_sized_from_input_bytes_and_restored(spark):
    from pairmill.session import INITIAL_PARTITIONS, initial_partitions, shuffles_sized_for
    floor = spark.sparkContext.defaultParallelism
    assert initial_partitions(spark, 0) == floor
    assert initial_partitions(spark, 100 * (1 << 40)) == 102_400
    assert initial_partitions(spark, 3000 * (1 << 30)) == max(3000, floor)
    assert spark.conf.get(INITIAL_PARTITIONS, None) is None
    with shuffles_sized_for(spark, 40 * (1 << 30)):
        assert spark.conf.get(INITIAL_PARTITIONS) == str(max(40, floor))
    assert spark.conf.get(INITIAL_PARTITIONS, None) is None
    spark.conf.set(INITIAL_PARTITIONS, "3")
    try:
        with shuffles_sized_for(spark, 40 * (1 << 30)):
            assert spark.conf.get(INITIAL_PARTITIONS) == "3"
        assert spark.conf.get(INITIAL_PARTITIONS) == "3"
    finally:
        spark.conf.unset(INITIAL_PARTITIONS)
