"""Mix sources to target weights by repeating documents.

Words are summed per source, each source gets a target, and every document is emitted
``floor(rate)`` times plus once more with a chance equal to the rate's fraction, where the
rate is its source's target over its size. The chance is drawn from a seeded hash of the
document, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import with_positions
from ..session import written
from .tables import WORD

DEFAULT_SEED = 42
#: No document is repeated more often than this.
MAX_REPEATS = 3.0


def word_count(text: str = "text") -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target of every source.

    ``sizes`` has one row per source with ``source`` and ``source_size``. Sources take the
    ``weights`` in turn, by code point, null last, and share the sum of all sizes by weight.
    A target stops at ``max_repeats`` times its source's size; the excess is shared again
    by weight until no target is above. Adds ``target``.
    """
    ordered = with_positions(sizes.withColumn("_all", F.lit(0)), "_all", [F.asc_nulls_last("source")], "_at")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_at") % len(weights) + 1).cast("int"))
    weighted = written(ordered.select("source", "source_size", turn.alias("_weight")), "source-weights")
    most = F.col("source_size") * F.lit(float(max_repeats))
    level, stopped = 0.0, -1
    while True:
        # The level (words per unit of weight) only rises, so a source that stopped stays stopped.
        above = F.col("_weight") * F.lit(level) > most
        total, at_most, open_weight, count = weighted.agg(
            F.sum("source_size"), F.sum(F.when(above, most)), F.sum(F.when(~above, F.col("_weight"))),
            F.count_if(above)).first()
        if count == stopped or not open_weight:
            break
        level, stopped = ((total or 0) - (at_most or 0.0)) / open_weight, count
    return weighted.select("source", "source_size",
                           F.least(most, F.col("_weight") * F.lit(level)).alias("target"))


def copies(target: Column, source_size: Column, key: Column) -> Column:
    """Times a document is emitted; ``key`` is a bigint hash of the document."""
    rate = F.when(source_size > 0, F.least(target / source_size, F.lit(MAX_REPEATS))).otherwise(F.lit(1.0))
    chance = F.shiftrightunsigned(key, 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def mixed_sizes(docs: DataFrame, weights: Sequence[float], seed: int = DEFAULT_SEED) -> DataFrame:
    """What the mix takes of every document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its source) and
    ``copies``. Sources are compared as they are; null is a source of its own. A document
    without words is emitted as its source's rate says, once in a source without words.
    """
    sized = written(docs.select("doc_id", "source", word_count().alias("size"),
                                F.xxhash64(F.lit(seed), "doc_id", "text").alias("_key")), "sized")
    totals = written(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = written(source_targets(totals, weights).withColumnRenamed("source", "_source"), "source-targets")
    return sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target",
        copies(F.col("target"), F.col("source_size"), F.col("_key")).alias("copies"))


def mix(docs: DataFrame, weights: Sequence[float], seed: int = DEFAULT_SEED) -> DataFrame:
    """The mixed corpus: rows of ``docs``, all columns kept, each as often as the mix takes it.

    Rows that repeat both id and text share one draw, so they are emitted equally often.
    """
    totals = written(docs.select("source", word_count().alias("size")).groupBy("source")
                     .agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = written(source_targets(totals, weights), "source-targets")
    # As one struct, the columns of docs cannot clash with those made here.
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("from"),
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))
    times = copies(F.col("target"), F.col("source_size"), F.col("key"))
    return (rows.join(targets, F.col("from").eqNullSafe(F.col("source")))
            .select("row", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("row.*"))
