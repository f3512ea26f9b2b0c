"""Next-token loss of a word-pair model, as joins on its counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairmill.functions.text import WS


def _pairs(texts: DataFrame, *keys: str) -> DataFrame:
    """One row for every word ``b`` that follows a word ``a`` in a text, counted per ``keys``."""
    words = texts.select(*keys, F.filter(F.split("text", f"[{WS}]+"), lambda w: w != "").alias("w"))
    follows = F.arrays_zip(F.slice("w", 1, F.greatest(F.size("w") - 1, F.lit(0))).alias("a"),
                           F.slice("w", 2, F.greatest(F.size("w") - 1, F.lit(0))).alias("b"))
    return words.select(*keys, F.explode(follows).alias("p")).groupBy(
        *keys, F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(F.count(F.lit(1)).alias("n"))


def validation_loss(texts: DataFrame) -> DataFrame:
    """Mean loss of every ``val`` text under add-one counts of the ``train`` texts.

    ``texts`` has ``file``, ``line_no``, ``split`` and ``text``. Returns ``file``, ``line_no``,
    ``n_tokens`` (words that follow another), ``loss`` (null without any) and ``split_loss``,
    the mean over all such words of the split.
    """
    train, val = texts.where("split = 'train'"), texts.where("split = 'val'")
    counts = _pairs(train).checkpoint(eager=True)
    size = train.select(F.explode(F.split("text", f"[{WS}]+")).alias("w")).where("w <> ''").distinct().count() + 1
    firsts = counts.groupBy("a").agg(F.sum("n").alias("n_first"))
    # Repeats inside a text are counted before the joins, so a frequent pair stays one row per text.
    found = (_pairs(val, "file", "line_no").join(counts.withColumnRenamed("n", "n_pair"), ["a", "b"], "left")
             .join(firsts, "a", "left"))
    loss = -F.log((F.coalesce("n_pair", F.lit(0)) + 1) / (F.coalesce("n_first", F.lit(0)) + F.lit(size)))
    sums = found.groupBy("file", "line_no").agg(F.sum("n").alias("n_tokens"), F.sum(loss * F.col("n")).alias("total"))
    per_text = (val.select("file", "line_no").join(sums, ["file", "line_no"], "left")
                .withColumn("n_tokens", F.coalesce("n_tokens", F.lit(0)))).checkpoint(eager=True)
    whole = per_text.agg(F.sum("total") / F.sum("n_tokens")).first()[0]
    return per_text.select("file", "line_no", "n_tokens", (F.col("total") / F.nullif("n_tokens", F.lit(0))).alias("loss"),
                           F.lit(whole).cast("double").alias("split_loss"))
