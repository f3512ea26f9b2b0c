"""Count a text's tokens by merging pairs from a heap, without making any token.

The symbols of a stretch of text form a linked list, and a heap holds the adjacent pairs
that the vocabulary knows. The best pair is merged until none is left; the count is the
initial number of symbols minus the merges.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import tokenizer_file

#: The mark that stands for a space inside the vocabulary.
SPACE = "▁"
#: Stretches of text that a worker remembers before it starts afresh.
REMEMBERED = 600_000


class StretchCounts(dict):
    """Number of tokens of every stretch of normalised text looked up."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor) -> None:
        self.normalize = model.normalize
        # A better pair has the higher score; the heap pops the least value.
        self.costs = {model.id_to_piece(i): -model.get_score(i) for i in range(model.get_piece_size())
                      if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        #: Characters that some piece holds side by side; between others no merge can happen.
        self.neighbours = {piece[i:i + 2] for piece in self.costs for i in range(len(piece) - 1)}
        after_space = any(pair[1] == SPACE != pair[0] for pair in self.neighbours)
        self.stretches = (re.compile("(?s).+") if after_space else re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")).findall

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, self.stretches(self.normalize(text))))

    def __missing__(self, stretch: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        cuts = [i for i in range(1, len(stretch)) if stretch[i - 1:i + 1] not in self.neighbours]
        if cuts:
            value = sum(map(self.__getitem__, map(stretch.__getitem__, map(slice, [0, *cuts], [*cuts, len(stretch)]))))
        else:
            value = self.symbols(stretch) - self.merges(stretch)
        self[stretch] = value
        return value

    def symbols(self, stretch: str) -> int:
        """Initial symbols: the characters, or the UTF-8 bytes of one that the vocabulary lacks."""
        return sum(1 if c in self.costs else len(c.encode("utf-8")) for c in stretch)

    def merges(self, stretch: str) -> int:
        """Merges made: the pair of highest score first, the leftmost of equal ones."""
        costs, size = self.costs, len(stretch)
        ends = list(range(1, size + 1))  # where the symbol that starts here ends; 0 once it is merged away
        before = list(range(-1, size))   # where the symbol before the one that starts here starts
        heap = [(costs[pair], i, i + 2) for i in range(size - 1) if (pair := stretch[i:i + 2]) in costs]
        heapify(heap)
        merges = 0
        while heap:
            _, start, stop = heappop(heap)
            middle = ends[start]
            if not middle or middle >= size or ends[middle] != stop:
                continue  # one of the two symbols has changed since
            merges += 1
            ends[start], ends[middle] = stop, 0
            if stop < size:
                before[stop] = start
                after = ends[stop]
                if (cost := costs.get(stretch[start:after])) is not None:
                    heappush(heap, (cost, start, after))
            if (previous := before[start]) >= 0 and (cost := costs.get(stretch[previous:stop])) is not None:
                heappush(heap, (cost, previous, stop))
        return merges


@lru_cache(maxsize=2)
def _counts(model_file: bytes) -> StretchCounts:
    """The table of one model file, kept by the worker from task to task."""
    return StretchCounts(sentencepiece.SentencePieceProcessor(model_proto=model_file))


def shared_model(spark: SparkSession, name: str = "piece_bpe_32k.model", folder: str | None = None) -> Broadcast:
    """Broadcast a model file (under 1 MB), so that executors need no copy of their own."""
    return spark.sparkContext.broadcast(tokenizer_file(name, folder))


def token_count(text: Column, model: Broadcast) -> Column:
    """Tokens of a whole text, without begin and end tokens; null counts as empty."""
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        table = _counts(model.value)
        return pd.Series([table.count(x) for x in texts], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, model: Broadcast, limit: int) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    One row per input row; a null or empty text has no bytes and no tokens.
    """
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       token_count(F.col("text"), model).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit)
