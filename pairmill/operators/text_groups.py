"""Groups of pairs that share texts, and a split that keeps every group on one side."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairmill.operators.components import connected_components
from pairmill.operators.pairs import PAIR_KEY
from pairmill.operators.ranking import validation_size, with_positions
from pairmill.session import written


def _text_node(text: str) -> Column:
    """A text's name in the graph of links: half of its SHA-256, so texts are compared byte for byte."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def text_groups(pairs: DataFrame) -> DataFrame:
    """Distinct pairs with the group of pairs that share texts with them, directly or through others.

    A text links pairs whether it is an instruction or a response, so an answer that is
    answered in turn joins both pairs. Adds ``group_key``, the least instruction of the group
    in binary order, and ``group_size``, its number of pairs. Only hashes of texts travel
    through the rounds that join the links.
    """
    nodes = pairs.select(*PAIR_KEY, _text_node("instruction").alias("_a"), _text_node("response").alias("_b"))
    roots = connected_components(nodes.select(F.col("_a").alias("a"), F.col("_b").alias("b")))
    rooted = written(nodes.join(roots.select(F.col("node").alias("_a"), "root"), "_a", "left").select(
        *PAIR_KEY, F.coalesce("root", "_a").alias("_root")), "rooted-pairs")
    groups = rooted.groupBy("_root").agg(F.min("instruction").alias("group_key"), F.count("*").alias("group_size"))
    return rooted.join(groups, "_root").drop("_root")


def validation_quotas(sizes: dict[int, int], fraction: float) -> dict[int, int]:
    """How many groups of each size go to validation, from the number of groups of each size.

    Every size first gives its fraction, so that validation has large and small groups as
    the whole has. What is still missing is then filled from the largest size that fits down. At
    the end no group left over would fit, and validation holds at most the wanted number of pairs.
    """
    room = validation_size(sum(size * n for size, n in sizes.items()), fraction)
    quotas = {}
    for size, n in sizes.items():
        quotas[size] = min(math.floor(n * fraction), room // size)
        room -= size * quotas[size]
    for size in sorted(sizes, reverse=True):
        more = min(sizes[size] - quotas[size], room // size)
        quotas[size] += more
        room -= size * more
    return quotas


def split_by_group(grouped: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Add ``split`` to the pairs of ``text_groups``: no text occurs in both ``train`` and ``val``.

    Which groups of a size are chosen depends on their least instruction and the seed. Only
    the number of groups of each size reaches the driver: n pairs have at most the square
    root of 2n different group sizes.
    """
    groups = written(grouped.select("group_key", "group_size").distinct(), "text-groups")
    sizes = {row["group_size"]: row["n"] for row in groups.groupBy("group_size").agg(F.count("*").alias("n")).collect()}
    quotas = grouped.sparkSession.createDataFrame(list(validation_quotas(sizes, fraction).items()), "group_size long, _quota long")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("group_key")), 256)
    chosen = with_positions(groups, "group_size", [order], "_place").join(quotas, "group_size").where(
        F.col("_place") < F.col("_quota")).select("group_key", F.lit("val").alias("split"))
    return grouped.join(chosen, "group_key", "left").select(
        *PAIR_KEY, "group_key", "group_size", F.coalesce("split", F.lit("train")).alias("split"))
