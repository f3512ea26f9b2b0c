"""Comment-record maintenance and audits: current versions, duplicates, late rows, reply depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairmill.sources import versioned

COMMENT_COLUMNS = ["id", "parent_id", "link_id", "body", "score", "author", "subreddit",
                   "created_utc", "retrieved_on", "shard", "row_idx"]
VERSION_FIELDS = ["parent_id", "link_id", "body", "score", "author", "subreddit", "created_utc", "retrieved_on"]


def recency() -> F.Column:
    """Order of comment records: newer crawl first, null crawl time last, then later position."""
    return F.struct(F.col("retrieved_on").isNotNull().alias("known"),
                    F.col("retrieved_on").alias("at"),
                    F.col("shard").alias("shard"), F.col("row_idx").alias("row"))


def merge_comment_versions(records: DataFrame) -> DataFrame:
    """One current row per id; ``records`` carries ``n_records`` (rows already merged)."""
    winner = F.max_by(F.struct(*COMMENT_COLUMNS), recency())
    return (records.groupBy("id")
            .agg(winner.alias("w"), F.sum("n_records").alias("n_records"))
            .select(*[F.col(f"w.{c}").alias(c) for c in COMMENT_COLUMNS], "n_records"))


def latest_comment_versions(comments: DataFrame) -> DataFrame:
    """Merge repeated and re-crawled records into the newest row per id, with a record count."""
    return merge_comment_versions(comments.select(*COMMENT_COLUMNS, F.lit(1).cast("bigint").alias("n_records")))


def latest_parents(comments: DataFrame) -> DataFrame:
    """Per id, the ``parent_id`` of its newest record: the record ``latest_comment_versions`` keeps.

    Only the id, the parent reference and the ordering columns are read and shuffled,
    not the bodies and other fields of the full version merge.
    """
    return comments.groupBy("id").agg(F.max_by("parent_id", recency()).alias("parent_id"))


def upsert_comment_versions(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert new crawls into a current-version table keyed by id.

    A newer record replaces the stored row and an older one never does; record counts
    add up, so upserting in batches equals one merge over the union.
    """
    fresh = incoming.select(*COMMENT_COLUMNS, F.lit(1).cast("bigint").alias("n_records"))
    both = fresh if current is None else current.select(*COMMENT_COLUMNS, "n_records").unionByName(fresh)
    return merge_comment_versions(both)


def upsert_comment_table(table: str, incoming: DataFrame) -> str:
    """Upsert comment records into the versioned current-version table at ``table``.

    The newest committed version (none for a new table) is merged with ``incoming`` by
    id and written as the next version, then committed; returns its folder. A newer
    crawl replaces the stored row, an older one never does, and upserting batch after
    batch gives the same table as one merge over all of them.
    """
    spark = incoming.sparkSession
    current = versioned.read_newest_parquet(spark, table)
    return versioned.write_parquet_version(upsert_comment_versions(current, incoming), table)


def duplicate_comment_ids(comments: DataFrame) -> DataFrame:
    """Ids stored more than once, with distinct versions and distinct files among them.

    Versions compare all content fields with nulls equal to nulls: the fields are
    wrapped in a struct, which ``count(DISTINCT ...)`` never treats as null.
    """
    # Ids alone are counted first, so only the records of repeated ones are compared.
    repeated = comments.groupBy(F.col("id").alias("_id")).count().where("count >= 2")
    version = F.struct(*VERSION_FIELDS)
    return (comments.join(repeated, F.col("id").eqNullSafe(F.col("_id")), "left_semi").groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(version).alias("n_versions"),
                 F.count_distinct("shard").alias("n_shards")))


def late_comments(timed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Rows created before the 1st percentile (nearest rank) of their shard's creation times.

    ``timed`` has shard_idx, row_idx, id and created_utc. The exact k-th smallest time,
    k = ceil(n / 100), is found without sorting a shard: approximate quantiles a few
    rank errors (n / accuracy) below and above 1% bound it, rows under the lower bound
    are only counted, and only the times in the thin band between the bounds are ranked,
    each once with its number of rows. Should the bounds miss the rank, all times of the
    shard are ranked.
    """
    known = timed.where(F.col("created_utc").isNotNull())
    eps = 2.0 / accuracy
    stats = (known.groupBy("shard_idx")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.percentile_approx("created_utc", [max(0.0, 0.01 - eps), min(1.0, 0.01 + eps)],
                                      accuracy).alias("b"))
             .select("shard_idx", "n", F.col("b")[0].alias("lo_b"), F.col("b")[1].alias("hi_b"),
                     F.expr("(n + 99) div 100").alias("k")))
    flagged = known.join(stats, "shard_idx")
    below = (flagged.groupBy("shard_idx")
             .agg(F.count_if(F.col("created_utc") < F.col("lo_b")).alias("n_below"),
                  F.count_if(F.col("created_utc") <= F.col("hi_b")).alias("n_upto")))
    inside = (F.col("n_below") < F.col("k")) & (F.col("k") <= F.col("n_upto"))
    band = flagged.join(below, "shard_idx").where(
        ~inside | F.col("created_utc").between(F.col("lo_b"), F.col("hi_b")))
    times = (band.groupBy("shard_idx", "created_utc", "k", F.when(inside, F.col("n_below")).otherwise(0).alias("before"))
             .agg(F.count(F.lit(1)).alias("n_at")))
    w = Window.partitionBy("shard_idx").orderBy("created_utc")
    lows = (times.withColumn("upto", F.sum("n_at").over(w) + F.col("before"))
            .where(F.col("upto") >= F.col("k"))
            .groupBy("shard_idx").agg(F.min("created_utc").alias("lo")))
    lag = F.expr("timestampdiff(MICROSECOND, created_utc, lo) div 1000000")
    return (timed.join(lows, "shard_idx")
            .where(F.col("created_utc") < F.col("lo"))
            .select("shard_idx", "row_idx", "id", lag.alias("lag_seconds")))


def reply_depth(nodes: DataFrame) -> DataFrame:
    """Depth and root of each comment in its reply tree, by pointer doubling.

    ``nodes`` has unique ``id`` and ``parent_id``. A ``t3_`` parent means depth 0; a
    ``t1_`` parent adds one to the depth of the named comment. Each round joins every
    open node to the node it points at and doubles the jump, so a chain of length d
    resolves in about log2(d) rounds. Chains ending at a missing comment, a null or
    other parent reference, or in a cycle get null. Each round checkpoints only the nodes
    that were still open, so the lineage stays short and finished nodes are stored once.
    """
    pid = F.col("parent_id")
    state = nodes.select(
        "id",
        F.when(pid.startswith("t3_"), "done").when(pid.startswith("t1_"), "open").otherwise("dead").alias("st"),
        F.when(pid.startswith("t1_"), F.expr("substr(parent_id, 4)")).alias("ptr"),
        F.when(pid.startswith("t3_"), F.lit(0)).when(pid.startswith("t1_"), F.lit(1)).cast("bigint").alias("d"),
        F.when(pid.startswith("t3_"), F.col("id")).alias("root"),
    ).checkpoint(eager=True)
    settled, waiting = state.where(F.col("st") != "open"), state.where(F.col("st") == "open")
    n_open = waiting.count()
    while n_open:
        target = settled.unionByName(waiting).select(
            F.col("id").alias("ptr"), F.col("st").alias("t_st"),
            F.col("ptr").alias("t_ptr"), F.col("d").alias("t_d"), F.col("root").alias("t_root"))
        stepped = waiting.join(target, "ptr", "left").select(
            "id",
            F.when(F.col("t_st") == "done", "done").when(F.col("t_st") == "open", "open")
             .otherwise("dead").alias("st"),
            F.when(F.col("t_st") == "open", F.col("t_ptr")).alias("ptr"),
            F.when(F.col("t_st").isin("done", "open"), F.col("d") + F.col("t_d")).alias("d"),
            F.when(F.col("t_st") == "done", F.col("t_root")).alias("root")).checkpoint(eager=True)
        settled, waiting = settled.unionByName(stepped.where(F.col("st") != "open")), stepped.where(F.col("st") == "open")
        still_open = waiting.count()
        if still_open == n_open:
            break  # every remaining chain runs into a cycle
        n_open = still_open
    return settled.unionByName(waiting).select(
        "id", F.when(F.col("st") == "done", F.col("d")).alias("depth"),
        F.when(F.col("st") == "done", F.col("root")).alias("root_id"))
