"""From raw documents to a deduplicated, mixed and tokenized training corpus.

``STAGES`` names the steps in order. Each takes the session, the documents that the step
before it kept and the folder of tables, and returns the documents that it keeps; the last
one returns their tokens. ``run`` applies them to the ``documents`` table and writes every
step's result, so a failed step starts from the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairmill.llm import byte_bpe, jobs, line_labels, mixing, near_duplicates, toxicity
from pairmill.llm.tables import prepare_workers
from pairmill.session import written
from pairmill.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below the toxicity limit; null and empty texts stay."""
    prepare_workers(spark)
    labels = read_table(spark, tables_dir, "labels").where(~jobs.held_out())
    return docs.where(toxicity.score(docs["text"], toxicity.fit(docs, labels)) < jobs.TOXIC_SCORE)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that consist of content; null, empty and very short texts go."""
    prepare_workers(spark)
    model = line_labels.fit(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(line_labels.quality(docs["text"], model)["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group that shares four fifths of its five-word shingles."""
    prepare_workers(spark)
    return near_duplicates.without_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or thinned out until their sources have the wanted weights."""
    return mixing.mix(docs, jobs.SOURCE_WEIGHTS)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Byte-level tokens of every document, with its id and source."""
    prepare_workers(spark)
    ids = byte_bpe.encode(docs["text"], byte_bpe.shared_ranks(spark))
    return docs.select("doc_id", "source", ids.alias("ids")).select(
        "doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("byte tokens", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of the training corpus made from the ``documents`` table of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
