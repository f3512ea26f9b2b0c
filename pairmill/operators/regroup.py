"""Placing whole threads into balanced files, so that no reply is parted from its parent."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairmill.operators.threads import thread_cols, with_thread_key
from pairmill.schemas import COMMENT_FIELDS
from pairmill.session import written
from pairmill.sources.shards import list_comment_files

#: Rows of an old file whose threads are added up together.
BLOCK_ROWS = 1 << 16


def place_threads(scanned: DataFrame, n_files: int) -> DataFrame:
    """The new file of every thread: thread keys and ``file``.

    With n rows and k files, a thread of more than n / k rows has a file of its own. The others
    follow each other by their first rows, and a new file starts wherever their running
    total passes a multiple of n / k. So there are at most k files, none with several
    threads has more than 2n / k rows, and threads of one time stay close together.

    The running total is taken inside blocks of old rows, then over the blocks, so no task
    sorts all threads.
    """
    keys = thread_cols("global")
    threads = written(with_thread_key(scanned.select("shard_idx", "row_idx", "link_id")).groupBy(*keys).agg(
        F.count("*").alias("size"), F.min(F.struct("shard_idx", "row_idx")).alias("first")), "threads")
    n = threads.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * n_files > n
    small = threads.where(~large).select(*keys, "size", F.col("first.shard_idx").alias("s"), F.col("first.row_idx").alias("r"),
                                         F.floor(F.col("first.row_idx") / BLOCK_ROWS).alias("block"))
    before = Window.orderBy("s", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = small.groupBy("s", "block").agg(F.sum("size").alias("total")).select(
        "s", "block", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("s", "block").orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    shared = small.join(blocks, ["s", "block"]).select(*keys, start.alias("start")).select(
        *keys, F.expr(f"start * {n_files} div {max(n, 1)}").alias("file"))
    # Large threads take the last numbers. They hold so many rows that the others never reach these.
    alone = threads.where(large).select(*keys, (n_files - F.row_number().over(Window.orderBy("first"))).cast("long").alias("file"))
    return shared.union(alone)


def regrouped_rows(scanned: DataFrame, n_files: int) -> DataFrame:
    """Comments with their new ``file`` and ``new_row_idx``, their place in it in old order."""
    keys = thread_cols("global")
    placed = with_thread_key(scanned).join(written(place_threads(scanned, n_files), "thread-files"), keys).drop(*keys)
    # A new file is one Parquet file, so one task sorts and writes it.
    order = Window.partitionBy("file").orderBy("shard_idx", "row_idx")
    return placed.withColumn("new_row_idx", (F.row_number().over(order) - 1).cast("bigint"))


def write_regrouped(rows: DataFrame, out: str, community: str) -> DataFrame:
    """Write every ``file`` of ``regrouped_rows`` as one Parquet file below ``out``; returns their paths.

    Paths are named for the community, so that ``select_shards`` chooses them from a listing
    of ``out``. The files hold the comment fields alone, in the order of ``new_row_idx``.
    """
    name = f"{community}-file"
    (rows.withColumnRenamed("file", name).repartition(name).sortWithinPartitions(name, "new_row_idx")
     .select(name, *COMMENT_FIELDS).write.partitionBy(name).parquet(out))
    number = F.regexp_extract("path", f"/{re.escape(name)}=([0-9]+)/", 1).cast("long")
    return list_comment_files(rows.sparkSession, out).select(number.alias("file"), F.col("path").alias("new_path"))
