"""Score parsing and the comment quality rules, applied before any join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairmill.functions.text import body_rejection, good_body, parse_score

DEFAULT_MIN_SCORE = 5
DEFAULT_MIN_LEN = 40
DEFAULT_MAX_LEN = 2000


def parse_scores(scanned: DataFrame) -> DataFrame:
    """Scanned comments with a parsed ``score_value``; rows whose score does not parse are dropped."""
    return (scanned.withColumn("score_value", parse_score("score"))
            .where(F.col("score_value").isNotNull()))


def filter_by_score(parsed: DataFrame, min_score: int = DEFAULT_MIN_SCORE) -> DataFrame:
    """Parsed comments whose score reaches ``min_score``."""
    return parsed.where(F.col("score_value") >= F.lit(min_score))


def usable_comments(scanned: DataFrame, min_score: int = DEFAULT_MIN_SCORE,
                    min_len: int = DEFAULT_MIN_LEN, max_len: int = DEFAULT_MAX_LEN) -> DataFrame:
    """Comments that may form pairs: a good score and a good raw body.

    Columns: shard_idx, row_idx, id, parent_id, link_id, body, score_value.
    """
    value = parse_score("score")
    return (scanned.select("shard_idx", "row_idx", "id", "parent_id", "link_id", "body",
                           value.alias("score_value"))
            .where((F.col("score_value") >= F.lit(min_score)) & good_body("body", min_len, max_len)))


def score_parse_rejections(scanned: DataFrame) -> DataFrame:
    """Raw score spellings that fail to parse, with the number of rows carrying each."""
    return (scanned.where(parse_score("score").isNull())
            .groupBy(F.col("score").alias("score_text"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def body_rejection_reasons(scanned: DataFrame, min_score: int = DEFAULT_MIN_SCORE,
                           min_len: int = DEFAULT_MIN_LEN, max_len: int = DEFAULT_MAX_LEN) -> DataFrame:
    """Counts of well-scored comments by the first body rule they fail."""
    reason = body_rejection("body", min_len, max_len)
    return (filter_by_score(parse_scores(scanned), min_score)
            .select(reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows")))
