"""Incremental pair mining: Structured Streaming jobs that mine each shard as it arrives.

Two queries. The mining query reads landing files, each holding one whole shard
(threads are local to a shard, so a shard can be mined on its own), runs the batch
miner on every micro-batch and appends all of the batch's claims (pair, shard path)
to a mined folder; a commit log makes a replayed batch add nothing. The resolution
query streams that folder and appends every pair to the pair table when it first occurs.
Its state is Spark's own for dropped duplicates and holds a hash a pair, no texts, so a
batch touches only its own keys and no Python runs. The shard of a pair's first occurrence
may still arrive later; readers take it from the claims, by hash. What they see (one row
per pair, least shard path) is the same for any arrival order and equals the batch build's
unique pairs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairmill.operators import filters, threads
from pairmill.operators.pairs import pair_hash
from pairmill.plans.build import BuildConfig
from pairmill.session import ensure_checkpoint_dir
from pairmill.sources import shards as shard_src
from pairmill.streaming import claims

PAIR_SCHEMA = "pair_hash binary, instruction string, response string"
CLAIM_SCHEMA = f"{PAIR_SCHEMA}, first_shard string"
LANDING_SCHEMA = ("shard string, row_idx bigint, id string, parent_id string, link_id string, "
                  "body string, score string")
#: Landed bytes mined together. Every batch has a fixed cost of some seconds, so a backlog of
#: many small shards is not mined one by one; a shard larger than this is a batch of its own.
BYTES_PER_BATCH = 4 << 30


def mine_shard_batch(batch: DataFrame, manifest: DataFrame, cfg: BuildConfig = BuildConfig()) -> DataFrame:
    """Best claim per pair mined from the whole shards in ``batch``: (hash, pair, least shard path)."""
    scanned = shard_src.attach_manifest(batch, manifest).select(
        "shard", "shard_idx", "row_idx", "id", "parent_id", "link_id", "body", "score")
    usable = filters.usable_comments(scanned, cfg.min_score, cfg.min_len, cfg.max_len)
    top = threads.top_pairs_per_thread(threads.reply_parent_edges(usable, "shard", best=cfg.k), "shard", cfg.k, cfg.masks)
    paths = manifest.select(F.col("shard_idx").alias("child_shard_idx"), F.col("path").alias("first_shard"))
    return (top.join(paths, "child_shard_idx")
            .groupBy("instruction", "response").agg(F.min("first_shard").alias("first_shard"))
            .select(pair_hash().alias("pair_hash"), "instruction", "response", "first_shard"))


def resolved_pairs(spark: SparkSession, mined: str, table: str) -> DataFrame:
    """One row per pair of ``table`` with the least shard path that ``mined`` has for it."""
    firsts = (claims.read_claims(spark, mined, "pair_hash binary, first_shard string")
              .groupBy("pair_hash").agg(F.min("first_shard").alias("first_shard")))
    # Two resolution queries that run at the same time may both store a pair.
    pairs = claims.read_claims(spark, table, PAIR_SCHEMA).dropDuplicates(["pair_hash"])
    return pairs.join(firsts, "pair_hash").select("instruction", "response", "first_shard")


def _trigger(writer, once: bool, interval: str):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)


def _settle(spark: SparkSession, rows: DataFrame, listing: DataFrame, mined: str, query: str, batch_id: int,
            cfg: BuildConfig) -> None:
    """Mine the whole shards in ``rows`` that are listed by now, and park the others."""
    listed = listing.select(F.col("path").alias("shard")).distinct()
    manifest = shard_src.select_shards(listing, cfg.community).checkpoint(eager=True)
    unlisted = rows.join(listed, "shard", "left_anti")
    if not unlisted.isEmpty():
        claims.append_batch(unlisted.select(*rows.columns), f"{mined.rstrip('/')}/_parked", query, batch_id)
    claims.append_batch(mine_shard_batch(rows, manifest, cfg), mined, query, batch_id)


def mine_parked_shards(spark: SparkSession, listing: DataFrame, mined: str, cfg: BuildConfig = BuildConfig()) -> None:
    """Mine shards that landed before they were listed and are listed by now.

    A shard that is mined again after a failure only repeats claims, which changes nothing.
    """
    root = mined.rstrip("/")
    parked = claims.read_claims(spark, f"{root}/_parked", LANDING_SCHEMA)
    done = claims.read_claims(spark, f"{root}/_unparked", "shard string")
    ready = (parked.select("shard").distinct().join(done, "shard", "left_anti")
             .join(listing.select(F.col("path").alias("shard")), "shard", "left_semi")).checkpoint(eager=True)
    if ready.isEmpty():
        return
    run = uuid.uuid4().hex
    rows = parked.join(ready, "shard", "left_semi").dropDuplicates(["shard", "row_idx"])
    manifest = shard_src.select_shards(listing, cfg.community).checkpoint(eager=True)
    claims.append_batch(mine_shard_batch(rows, manifest, cfg), mined, run, 0)
    claims.append_batch(ready, f"{root}/_unparked", run, 0)


def start_shard_mining(spark: SparkSession, landing: str, listing: Callable[[], DataFrame], mined: str, checkpoint: str,
                       cfg: BuildConfig = BuildConfig(), files_per_batch: int | None = None, once: bool = True,
                       interval: str = "1 minute"):
    """Start the mining query over ``landing`` (Parquet files, one shard each).

    Appends every batch's claims to ``mined``. ``listing`` reads the file listing; it is
    called for every batch, and a shard that is not listed yet is parked until it is. A batch
    takes ``files_per_batch`` shards or, without that, about ``BYTES_PER_BATCH`` of them. With
    ``once`` the query stops when no file is left; otherwise it runs every ``interval``.
    Returns the started query.
    """
    ensure_checkpoint_dir(spark)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        query, files = claims.query_of(batch), listing()
        mine_parked_shards(spark, files, mined, cfg)
        if not claims.is_committed(spark, mined, query, batch_id):
            _settle(spark, batch, files, mined, query, batch_id, cfg)

    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    stream = spark.readStream.schema(LANDING_SCHEMA).option(*limit).parquet(landing)
    return _trigger(stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint),
                    once, interval).start()


def start_claim_resolution(spark: SparkSession, mined: str, table: str, checkpoint: str, once: bool = True,
                           interval: str = "1 minute"):
    """Start the resolution query: pairs of ``mined`` that are new are appended to ``table``.

    Every mined claim file is read once; a claim repeated by a replayed mining batch is a
    duplicate like any other. Returns the started query.
    """
    stream = spark.readStream.schema(PAIR_SCHEMA).parquet(f"{mined.rstrip('/')}/batch=*/attempt=*")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        query = claims.query_of(batch)
        if claims.is_committed(spark, table, query, batch_id):
            # The pairs are stored already; the batch still runs so that the state
            # stores advance (or, from a fresh checkpoint, are rebuilt).
            batch.write.format("noop").mode("overwrite").save()
            return
        if claims.others_wrote(spark, table, query):
            batch = batch.join(claims.read_claims(spark, table, "pair_hash binary"), "pair_hash", "left_anti")
        claims.append_batch(batch, table, query, batch_id)

    writer = (stream.dropDuplicates(["pair_hash"]).writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, once, interval).start()


def catch_up(spark: SparkSession, landing: str, listing: Callable[[], DataFrame], mined: str, table: str,
             checkpoint_root: str, cfg: BuildConfig = BuildConfig(), files_per_batch: int | None = None) -> None:
    """Process every shard landed so far: mine the new ones, then resolve their claims."""
    root = checkpoint_root.rstrip("/")
    start_shard_mining(spark, landing, listing, mined, f"{root}/mining", cfg, files_per_batch).awaitTermination()
    mine_parked_shards(spark, listing(), mined, cfg)
    start_claim_resolution(spark, mined, table, f"{root}/resolution").awaitTermination()
