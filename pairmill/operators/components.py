"""Connected components of a table of links, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairmill.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """Least node reachable from every linked node.

    ``links`` has two columns ``a`` and ``b`` of one ordered type; direction, repeats and self-links do
    not matter. Returns ``node`` and ``root``; nodes without a link to another are absent.

    Every round hangs the neighbours of a node under its least neighbour, first the larger
    ones, then the smaller ones, until only stars are left (Kiveris et al., 2014). Each
    round is written, so a lost executor costs one round at most. Links that form stars
    from the start need no round.
    """
    stars = written(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _only_stars(stars):
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        under = larger.groupBy("a").agg(F.min("b").alias("m"))
        stars = written(larger.join(under, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("m").alias("b")).distinct(), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _only_stars(links: DataFrame) -> bool:
    """Whether every node either hangs under exactly one other or has others under it."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")).union(
        links.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return nodes.where("above + below > 1").isEmpty()
