"""Steps that several operators share: prepared workers, labelled samples and vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package

#: A word: a run of anything but space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable in Python workers and hand them texts in small batches.

    Whole texts can be long, and a worker holds a batch several times over while it works.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` labelled texts, chosen by a hash of ``doc_id``: ``order``, ``text``, ``label``.

    Null ids and null labels are left out; a document that is labelled twice has its
    highest label, and one whose id repeats gives its least text alone.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id")
              .agg(F.max(label).cast("double").alias("_label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    return texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("_label").alias("label")).select(
        F.xxhash64("doc_id").alias("order"), "text", "label")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file; ``folder`` defaults to the one named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
