"""Reproducible seeded ranks and the exact train/validation split.

A global rank 1..n is computed without moving all rows to one partition: rows are
bucketed by a prefix of a seeded SHA-256 key, each bucket is counted, running offsets
are taken over that small table (at most ``RANK_BUCKETS`` rows per group, broadcast
back) and a row number is added within each bucket. The rank depends only on row content and
the seed, never on partitioning or arrival order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairmill.session import written

DEFAULT_SEED = 42
DEFAULT_VAL_FRACTION = 0.05
#: Leading hex digits of the key that name a row's bucket, and the number of buckets.
BUCKET_DIGITS = 4
RANK_BUCKETS = 16 ** BUCKET_DIGITS


def pair_shuffle_key(seed: int, instruction: str = "instruction", response: str = "response") -> Column:
    """Seeded order key of a pair; the length prefix keeps (a, bc) and (ab, c) apart."""
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.length(instruction).cast("string"), F.lit(":"),
                           F.col(instruction), F.col(response)), 256)


def seeded_rank(df: DataFrame, key: Column, tiebreak: Sequence[str], rank_col: str = "rank",
                groups: Sequence[str] = ()) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in ``key`` order within ``groups``.

    ``key`` is a hex digest; ``tiebreak`` columns make the order total. Ranks restart
    at 1 in every group.
    """
    bucketed = df.select("*", key.alias("_h")).select(
        "*", F.conv(F.substring("_h", 1, BUCKET_DIGITS), 16, 10).cast("int").alias("_b"))
    sizes = bucketed.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*groups, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*groups, "_b").orderBy("_h", *tiebreak)
    joined = bucketed.join(F.broadcast(offsets), [*groups, "_b"], "inner")
    keep = [c for c in joined.columns if c not in ("_h", "_b", "_off")]
    return joined.select(*keep, (F.col("_off") + F.row_number().over(within)).cast("bigint").alias(rank_col))


def with_positions(df: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the position of each row within ``group``, gapless from 0 in ``order``.

    Rows are range-partitioned by group and order, so a group of any size spreads over
    many tasks; only one row per group and partition is needed to join the parts up.
    """
    row, part = F.col("_row"), F.shiftright("_row", 33)
    placed = written(df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                     .withColumn("_row", F.monotonically_increasing_id()), "positions")
    runs = placed.groupBy(group, part.alias("_part")).agg(F.min(row).alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = written(runs.select(
        F.col(group).alias("_group"), "_part",
        (F.col("_first") - F.coalesce(F.sum("_n").over(earlier), F.lit(0))).alias("_shift")), "position-shifts")
    return (placed.join(shifts, F.col(group).eqNullSafe(F.col("_group")) & (part == F.col("_part")))
            .withColumn(name, row - F.col("_shift")).select(*df.columns, name))


def shuffle_rank_pairs(pairs: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Unique pairs with a reproducible pseudo-random ``rank`` from 1 to n."""
    return seeded_rank(pairs, pair_shuffle_key(seed), ["instruction", "response"])


def validation_size(n: int, fraction: float = DEFAULT_VAL_FRACTION) -> int:
    """``max(1, floor(n * fraction))`` in double precision; 0 when there are no rows."""
    return max(1, math.floor(float(n) * float(fraction))) if n > 0 else 0


def split_by_rank(ranked: DataFrame, n_val: int) -> DataFrame:
    """Label the first ``n_val`` ranks ``val`` and the rest ``train``."""
    return ranked.withColumn("split", F.when(F.col("rank") <= n_val, "val").otherwise("train"))


def split_train_val(ranked: DataFrame, fraction: float = DEFAULT_VAL_FRACTION,
                    n: int | None = None) -> DataFrame:
    """Exactly sized split of ranked pairs; ``n`` is the row count when already known."""
    total = ranked.count() if n is None else n
    return split_by_rank(ranked, validation_size(total, fraction))


def split_leakage_parents(split: DataFrame) -> DataFrame:
    """Parent texts that occur in both splits, with their row counts in each."""
    return (split.groupBy("instruction")
            .agg(F.count_if(F.col("split") == "train").alias("n_train"),
                 F.count_if(F.col("split") == "val").alias("n_val"))
            .where((F.col("n_train") > 0) & (F.col("n_val") > 0)))
