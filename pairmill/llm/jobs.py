"""Every operator of this subpackage applied to the tables of a folder.

Each job takes ``(spark, tables_dir)`` and returns its full result for the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import read_table
from . import (
    byte_bpe,
    lexical_search,
    licences,
    line_labels,
    mixing,
    near_duplicates,
    piece_counts,
    secret_scan,
    sharding,
    token_files,
    toxicity,
    vector_duplicates,
    whitening,
)
from .tables import prepare_workers

SHARDS = 40
#: Weights that the sources take in turn.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: Tokens above which a document is reported as too long.
TOKEN_LIMIT = 4096
#: Least score that counts as toxic.
TOXIC_SCORE = 0.7
END_ID = 2


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_workers(spark)
    return read_table(spark, tables_dir, "documents")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, for readers that each take some shards."""
    placed = sharding.shard_documents(_documents(spark, tables_dir), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def label_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures of every document and whether it is kept for its content."""
    docs = _documents(spark, tables_dir)
    model = line_labels.fit(docs, read_table(spark, tables_dir, "labels"))
    figures = docs.select("doc_id", line_labels.quality(F.col("text"), model).alias("q"))
    return figures.select("doc_id", "q.*")


def link_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with one label that point almost the same way."""
    prepare_workers(spark)
    return vector_duplicates.link_vectors(read_table(spark, tables_dir, "embeddings"), threshold=0.93)


def write_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files and report what they hold for every document."""
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(_documents(spark, tables_dir), path,
                             token_files.shared_tokenizer(spark), END_ID)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(_documents(spark, tables_dir), width=4, percent=80)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document by a model that never saw the held-out third."""
    docs, labels = _documents(spark, tables_dir), read_table(spark, tables_dir, "labels")
    model = toxicity.fit(docs, labels.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity.score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def encode_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the text they decode to."""
    ranks = byte_bpe.shared_ranks(spark)
    encoded = byte_bpe.encode_documents(_documents(spark, tables_dir), ranks)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document."""
    return licences.scan_licences(_documents(spark, tables_dir))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and which exceed the limit."""
    return piece_counts.count_tokens(_documents(spark, tables_dir),
                                     piece_counts.shared_model(spark), TOKEN_LIMIT)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    mixed = mixing.mixed_sizes(_documents(spark, tables_dir), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents whose words come closest to each benchmark item."""
    return lexical_search.search(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"), k=20)


def whiten_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding in its first 32 whitened components."""
    prepare_workers(spark)
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"), components=32)


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, by a scan that starts a new ledger."""
    scanned = secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"), fresh_dir(spark, "secret-ledger"))
    kinds = ("assign", "access", "hex")

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind))

    base = F.filter("findings", lambda x: x["kind"].isin(*kinds))
    counts = [number(kind).cast("long").alias(f"n_{kind}") for kind in kinds]
    return scanned.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                          listed(F.col("findings")).alias("spans"))
