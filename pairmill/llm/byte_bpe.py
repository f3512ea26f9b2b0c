"""Byte-level BPE encoding and decoding as a reduction of a tree.

Encoded texts form a monoid: two encoded neighbours join into the encoding of their
concatenation. A piece is encoded by halves; at the join, a window over the boundary is
encoded anew and grows until the tokens outside it are stable. Decoding concatenates up
the same kind of tree.

Why a stable boundary suffices: merges inside two neighbouring tokens do not depend on
anything outside them until a merge crosses an outer boundary. If every pair of adjacent
tokens encodes to itself, no first crossing merge exists, so the whole sequence is the
encoding of its bytes.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import tokenizer_file

#: Cuts a text into the pieces that are encoded separately; belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Parts of at most this many bytes are merged directly.
LEAF_BYTES = 8
#: Texts that a worker looks up in each of its tables before it forgets those not used since the last time.
REMEMBERED = 400_000
#: Windows of at most this many bytes are merged one pair at a time and remembered.
SHORT = 32
#: Tokens joined at once when decoding.
DECODED_LEAF = 1 << 16


class PieceIds(dict):
    """Token ids of every piece looked up, as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.older: dict[str, bytes] = {}
        self.short: dict[bytes, tuple[bytes, ...]] = {}
        self.older_short: dict[bytes, tuple[bytes, ...]] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        value = self.older.get(piece)
        if value is None:
            data = piece.encode("utf-8")
            tokens = (data,) if data in self.ranks else self.encoded(data)
            value = b"".join([self.ranks[token].to_bytes(4, "little") for token in tokens])
        self[piece] = value
        return value

    def encoded(self, data: bytes) -> tuple[bytes, ...]:
        """Tokens of some bytes: merged directly if short, else the join of two encoded halves."""
        if len(data) <= LEAF_BYTES:
            return self.window((data,))
        half = len(data) // 2
        return self.joined(self.encoded(data[:half]), self.encoded(data[half:]))

    def joined(self, left: tuple[bytes, ...], right: tuple[bytes, ...]) -> tuple[bytes, ...]:
        """Tokens of two encoded neighbours together."""
        start, stop = 1, 1
        while True:
            start, stop = min(start, len(left)), min(stop, len(right))
            window = self.window(left[len(left) - start:] + right[:stop])
            if start < len(left) and not self.stable(left[-start - 1], window[0]):
                start *= 2
            elif stop < len(right) and not self.stable(window[-1], right[stop]):
                stop *= 2
            else:
                return left[:len(left) - start] + window + right[stop:]

    def stable(self, first: bytes, second: bytes) -> bool:
        """Whether two adjacent tokens encode to themselves."""
        return self.window((first, second)) == (first, second)

    def window(self, tokens: tuple[bytes, ...]) -> tuple[bytes, ...]:
        """Tokens of the concatenation of a few tokens, merged from single bytes."""
        data = b"".join(tokens)
        known = self.short.get(data)
        if known is None:
            parts = [data[i:i + 1] for i in range(len(data))]
            if len(data) > SHORT:
                return tuple(self.merged(parts))
            if len(self.short) >= REMEMBERED:
                self.older_short, self.short = self.short, {}
            known = self.short[data] = self.older_short.get(data) or tuple(self.merged_singly(parts))
        return known

    def merged_singly(self, parts: list[bytes]) -> list[bytes]:
        """What ``merged`` returns, faster for a few parts: only the neighbours of a new token are looked up."""
        rank, none = self.ranks.get, len(self.ranks)
        pairs = [rank(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
        while pairs:
            least = min(pairs)
            if least == none:
                break
            at = pairs.index(least)
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            if at:
                pairs[at - 1] = rank(parts[at - 1] + parts[at], none)
            if at < len(pairs):
                pairs[at] = rank(parts[at] + parts[at + 1], none)
        return parts

    def merged(self, parts: list[bytes]) -> list[bytes]:
        """Merge the adjacent pair of lowest rank, leftmost first, until no pair is a token."""
        ranks, none = self.ranks, len(self.ranks)
        while len(parts) > 1:
            pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
            least = min(pairs)
            if least == none:
                break
            merged, at = [], 0
            while at < len(parts):
                if at == len(pairs) or pairs[at] != least:
                    merged.append(parts[at])
                    at += 1
                    continue
                token = parts[at] + parts[at + 1]
                at += 2
                # A pair that the new token opens may rank lower still; then it comes first.
                lower = (merged and ranks.get(merged[-1] + token, none) < least
                         or at < len(parts) and ranks.get(token + parts[at], none) < least)
                merged.append(token)
                if lower:
                    merged.extend(parts[at:])
                    break
            parts = merged
        return parts


def decoded(tokens: list[bytes]) -> bytes:
    """Concatenate decoded tokens up a tree of halves."""
    if len(tokens) <= DECODED_LEAF:
        return b"".join(tokens)
    half = len(tokens) // 2
    return decoded(tokens[:half]) + decoded(tokens[half:])


@lru_cache(maxsize=2)
def _ids(ranks_file: bytes) -> PieceIds:
    """The table of one rank file, kept by the worker from task to task."""
    lines = (line.split() for line in ranks_file.splitlines() if line)
    return PieceIds({base64.b64decode(token): int(rank) for token, rank in lines})


@lru_cache(maxsize=2)
def _tokens(ranks_file: bytes) -> list[bytes]:
    ranks = _ids(ranks_file).ranks
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def shared_ranks(spark: SparkSession, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> Broadcast:
    """Broadcast a rank file (under 1 MB), so that executors need no copy of their own."""
    return spark.sparkContext.broadcast(tokenizer_file(name, folder))


def encode(text: Column, ranks: Broadcast, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a whole text as little-endian unsigned 32-bit integers; null counts as empty.

    Special tokens are ordinary text.
    """
    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        table, pieces = _ids(ranks.value), regex.compile(pattern).findall
        return pd.Series([b"".join(map(table.__getitem__, pieces(x))) for x in texts], dtype=object)

    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, ranks: Broadcast) -> Column:
    """Bytes that encoded token ids stand for."""
    @F.pandas_udf("binary")
    def data(encoded: pd.Series) -> pd.Series:
        token = _tokens(ranks.value).__getitem__
        return pd.Series([decoded(list(map(token, np.frombuffer(x, "<u4").tolist()))) for x in encoded], dtype=object)

    return data(ids)


def encode_documents(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every document; null and empty texts have no tokens."""
    return docs.select("doc_id", encode(F.col("text"), ranks).alias("ids")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")
