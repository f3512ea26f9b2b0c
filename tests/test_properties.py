"""Laws of the build that hold for any input: ranks, split sizes, caps and partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from table_folders import tables
from pairmill.operators import ranking
from pairmill.plans import comment_jobs
from pairmill.plans.build import BuildConfig, choose_manifest, mine_pairs
from pairmill.sources.tables import read_table

texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(texts, texts), min_size=1, max_size=60, unique=True), st.integers(1, 6),
       st.floats(0.0, 1.0))
def test_rank_is_a_permutation_independent_of_partitioning(spark, pairs, parts, fraction):
    df = spark.createDataFrame(pairs, "instruction string, response string")
    a = {(r[0], r[1]): r[2] for r in ranking.shuffle_rank_pairs(df, 42).collect()}
    b = {(r[0], r[1]): r[2] for r in ranking.shuffle_rank_pairs(df.repartition(parts), 42).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(pairs) + 1))
    split = ranking.split_train_val(ranking.shuffle_rank_pairs(df, 42), fraction)
    n_val = split.where(F.col("split") == "val").count()
    assert n_val == ranking.validation_size(len(pairs), fraction)


def test_validation_size_in_double_precision():
    assert [ranking.validation_size(n) for n in (1, 19, 39, 40, 100)] == [1, 1, 1, 2, 5]
    assert ranking.validation_size(100, 0.29) == 28
    assert ranking.validation_size(0) == 0


def test_other_seed_gives_other_order(spark):
    df = spark.createDataFrame([(f"i{k}", f"r{k}") for k in range(50)], "instruction string, response string")
    def order(seed):
        return [r[0] for r in ranking.shuffle_rank_pairs(df, seed).orderBy("rank").collect()]
    assert order(42) != order(43)


def test_build_laws_at_scale(spark):
    root = tables("sf0.01")
    mined = mine_pairs(read_table(spark, root, "comments"),
                       choose_manifest(read_table(spark, root, "shards"), BuildConfig()))
    per_thread = mined.top.groupBy("child_shard_idx", "_tnull", "_tkey").count()
    assert per_thread.agg(F.max("count")).first()[0] <= 3
    pairs = mined.pairs
    assert pairs.count() == pairs.select("instruction", "response").distinct().count()
    split = comment_jobs.split_train_val(spark, root)
    assert split.where(F.col("split") == "val").count() == ranking.validation_size(pairs.count())


def test_same_result_under_other_partitioning(spark):
    root = tables("sf0.01")
    comments = read_table(spark, root, "comments")
    listing = read_table(spark, root, "shards")
    a = mine_pairs(comments, choose_manifest(listing, BuildConfig())).pairs.collect()
    b = mine_pairs(comments.repartition(7, "id"), choose_manifest(listing, BuildConfig())).pairs.collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
