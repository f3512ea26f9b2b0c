"""Shards by jump consistent hashing.

A stable key and the number of shards alone decide a row's shard, without a table of
ring positions. With one more shard, a row either stays or moves to the new shard, and
only the necessary fraction moves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import with_positions
from ..session import written



def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard 0 to ``shards - 1`` of every unsigned 64-bit key (Lamping and Veach, 2014)."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    landing = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = landing[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        stretch = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
        landing[moving] = ((shard[moving] + 1) * stretch).astype(np.int64)
        moving = moving[landing[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a key of any type; null keys count as one key."""
    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Place every document in a shard and give it a slot there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16 for the record's head;
    a null text has no bytes), ``text_crc32`` (0 for a null text), ``shard``, ``slot``
    (gapless from 0 in each shard, in ``doc_id`` order, nulls first) and ``grown_shard``
    (the shard with one more shard). Rows that repeat a ``doc_id`` share its shard and
    have slots of their own. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = written(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard")), "sharded")
    slots = with_positions(placed, "shard", [F.col("doc_id"), F.col("text_crc32")], "slot")
    return slots.select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
