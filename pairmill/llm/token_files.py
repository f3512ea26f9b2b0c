"""Token files in directly addressable codes.

Ids are split into chunks of one byte. Level 0 holds the low byte of every id with one
continuation bit each; an id that needs more has its next byte on the next level, and so
on. The place of an id on the next level is the number of continuation bits set before
it, which a rank directory gives at once. So any id, or any range of ids, is read without
decoding what stands before it.

A file set is a folder with two Parquet tables. ``segments`` holds whole documents in
ascending ``doc_id`` order, about ``SEGMENT_TOKENS`` ids a row: ``part`` and ``before`` (ids
of the part before the segment), ``doc_ids``, ``ends`` (where each document ends, counted
from the segment's start) and ``levels``. ``parts`` holds the ids of all parts before each part.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tokenizers
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import tokenizer_file

#: Ids after which a segment is closed; a longer document makes a longer segment.
SEGMENT_TOKENS = 1 << 18
#: Continuation bits between two entries of the rank directory.
RANK_BITS = 512
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

SEGMENTS = ("part int, before long, doc_ids array<long>, ends array<long>, "
            "levels array<struct<chunks: binary, more: binary, ranks: binary>>")
TOKENS = "part int, first long, doc_id long, n_tokens long, ids binary"


# The format ------------------------------------------------------------------------

def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Levels of some unsigned 32-bit ids."""
    levels = []
    while len(ids) or not levels:
        more = ids > 0xFF
        blocks = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.uint32) if len(more) else more
        ranks = np.concatenate([[0], np.cumsum(blocks)[:-1]]) if len(more) else more
        levels.append({"chunks": ids.astype(np.uint8).tobytes(),
                       "more": np.packbits(more, bitorder="little").tobytes(),
                       "ranks": ranks.astype("<u4").tobytes()})
        ids = ids[more] >> np.uint32(8)
    return levels


def unpack(levels: list, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop - 1``; reads only their own chunks on every level."""
    level = levels[0]
    ids = np.frombuffer(level["chunks"], np.uint8, stop - start, start).astype(np.uint32)
    if len(levels) > 1 and stop > start:
        bits = np.frombuffer(level["more"], np.uint8)[start // 8:(stop + 7) // 8]
        more = np.unpackbits(bits, bitorder="little")[start % 8:start % 8 + stop - start].astype(bool)
        found = int(np.count_nonzero(more))
        if found:
            at = _rank(level, start)
            ids[more] |= unpack(levels[1:], at, at + found) << np.uint32(8)
    return ids


def _rank(level: dict[str, bytes], at: int) -> int:
    """Continuation bits set before position ``at``."""
    block = at // RANK_BITS
    start = block * RANK_BITS // 8
    bits = int.from_bytes(level["more"][start:(at + 7) // 8], "little") & ((1 << (at - block * RANK_BITS)) - 1)
    return int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little") + bits.bit_count()


# Tokens ----------------------------------------------------------------------------

class WordIds(dict):
    """Ids of every word looked up, as little-endian unsigned 32-bit integers.

    The tokenizer must drop white space and ignore case, so that the words of a text are
    encoded alone. ``stems`` remembers what the tokenizer returned; words that differ from a
    stem by capitals or one closing mark are derived from it.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer) -> None:
        self.tokenizer, self.tokenize = tokenizer, tokenizer.model.tokenize
        self.stems: dict[str, bytes] = {}
        self.letters: dict[str, str | None] = {}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        text = word.decode("utf-8")
        lower = text if "Σ" in text else text.lower()  # the one letter whose small form depends on its place
        if text.isalpha():
            value = self.stem(lower)
        elif text[-1] in ".,!?" and lower[:-1].isalpha():  # a combining mark would join the closing one
            value = self.stem(lower[:-1]) + self.stem(text[-1])
        else:
            value = self.stem(text)
        self[word] = value
        return value

    def stem(self, text: str) -> bytes:
        value = self.stems.get(text)
        if value is None:
            if len(self.stems) >= REMEMBERED_WORDS:
                self.stems.clear()
            plain = [self.letters[c] if c in self.letters else self.letter(c) for c in text]
            if None in plain:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            else:
                ids = [token.id for token in self.tokenize("".join(plain))]
            value = self.stems[text] = np.array(ids, "<u4").tobytes()
        return value

    def letter(self, char: str) -> str | None:
        """How the model sees a Latin letter that the normaliser leaves alone; None for any other character.

        Such letters neither combine with each other nor end a word, so a word of them needs
        no further normalising or splitting.
        """
        plain = char.isalpha() and char < "\u0250" and self.tokenizer.normalizer.normalize_str(char) == char
        self.letters[char] = self.tokenizer.pre_tokenizer.pre_tokenize_str(char)[0][0] if plain else None
        return self.letters[char]


@lru_cache(maxsize=2)
def _words(tokenizer_json: bytes) -> WordIds:
    """The table of one tokenizer, kept by the worker from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
    return WordIds(tokenizers.Tokenizer.from_str(tokenizer_json.decode("utf-8")))


def shared_tokenizer(spark: SparkSession, name: str = "word_bpe_49k.json", folder: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file (under 2 MB), so that executors need no copy of their own."""
    return spark.sparkContext.broadcast(tokenizer_file(name, folder))


def write_tokens(docs: DataFrame, path: str, tokenizer: Broadcast, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` to each and write a file set to ``path``.

    A null or empty text is its end id alone. Rows that repeat a ``doc_id`` are documents of
    their own; null ids come first. Other columns are ignored.
    """
    end = int(end_id).to_bytes(4, "little")

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, part, before = _words(tokenizer.value).__getitem__, TaskContext.get().partitionId(), 0
        doc_ids, ends, texts, count = [], [], [], 0

        def segment() -> pd.DataFrame:
            levels = pack(np.frombuffer(b"".join(texts), "<u4"))
            return pd.DataFrame({"part": [part], "before": [before], "doc_ids": [doc_ids], "ends": [ends],
                                 "levels": [levels]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].array, batch["text"].array, strict=True):
                encoded = b"".join(map(words, text.encode("utf-8").split())) + end
                count += len(encoded) // 4
                texts.append(encoded)
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                ends.append(count)
                if count >= SEGMENT_TOKENS:
                    yield segment()
                    before, doc_ids, ends, texts, count = before + count, [], [], [], 0
        if texts:
            yield segment()

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # Nullable integers reach pandas as floats, which would round large ids.
    as_text = rows.repartitionByRange("doc_id", F.length("text")).sortWithinPartitions("doc_id", "text").select(
        F.col("doc_id").cast("string"), "text")
    as_text.mapInPandas(segments, SEGMENTS).write.option("compression", "zstd").parquet(f"{path}/segments")

    sizes = docs.sparkSession.read.schema(SEGMENTS).parquet(f"{path}/segments").groupBy("part").agg(
        F.max(F.col("before") + F.element_at("ends", -1)).alias("n_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).cast("long").alias("start"),
                 "n_tokens").write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a file set: ``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ends = np.asarray(row.ends, np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                ids = [unpack(row.levels, a, b).tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pd.DataFrame({"part": row.part, "first": row.before + starts,
                                    "doc_id": pd.array(row.doc_ids, "Int64"), "n_tokens": ends - starts, "ids": ids})

    segments = spark.read.schema(SEGMENTS).parquet(f"{path}/segments")
    parts = spark.read.schema("part int, start long").parquet(f"{path}/parts")
    return segments.mapInPandas(documents, TOKENS).join(parts, "part").select(
        "doc_id", (F.col("start") + F.col("first")).alias("start"), "n_tokens", "ids")
