"""Ranked lexical search with two trees: the best documents for every query item, exactly.

Items and documents are vectors over the items' terms, and a score is their product. Both
are put into binary trees whose nodes hold the maximum of every coordinate below them. The
product of two nodes bounds all scores between them, so if it stays below what the weakest
of a node's items already has in its list, whole batches of pairs are skipped at once.

Every task searches its own documents; lists of tasks are merged at the end. A first search
over a small part of the documents gives every item a score that its list is sure to reach,
from which all other tasks start.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ..session import written


#: Distinct terms, counted by item, after which a block of items is closed. Documents are
#: searched once for every block; a longer item makes a longer block.
BLOCK_TERMS = 50_000
#: One document in this many belongs to the first search.
FIRST_SEARCH = 64
#: Documents in a leaf, and matrix entries of one tree of documents (16 MB).
LEAF, TREE_VALUES = 8, 1 << 22

#: Makes capitals A-Z small and everything in ASCII but letters and digits a space.
_PLAIN = bytes(ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(128)) + bytes(range(128, 256))


def words(text: str | None) -> list[bytes]:
    """Terms of a text in order: runs of ASCII letters and digits and of any characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()


def search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents for every item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Returns ``item_id``,
    ``rank`` (from 1), ``doc_id`` and ``score``, for scores above 0; equal scores rank by
    ``doc_id``, nulls last. A term that is rare among documents weighs more, and counts less
    for every further time that a document holds it, the less the longer the document is.

    Null texts and texts without terms match nothing. Items that repeat id and text are one
    item; documents that repeat an id rank each on their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    found, earlier = spark.createDataFrame([], "item_id long, item long, doc_id long, score long"), 0
    for block in _item_blocks(items):
        found = found.union(_search_block(docs, block, k).select("item_id", F.col("item") + earlier, "doc_id", "score"))
        earlier += len(block)
    return _ranked(found, k).select("item_id", "rank", "doc_id", "score")


def _item_blocks(items: DataFrame) -> Iterator[list[Row]]:
    """Items with their terms, in blocks of bounded size."""
    @F.pandas_udf("array<binary>")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(words)

    distinct = items.select("item_id", "text").where("text is not null").distinct()
    block, size = [], 0
    for row in distinct.select("item_id", terms("text").alias("terms")).where(F.size("terms") > 0).toLocalIterator():
        block.append(row)
        size += len(row.terms)
        if size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, items: list[Row], k: int) -> DataFrame:
    """``item_id``, ``item``, ``doc_id`` and ``score`` of each item's best documents, some of them too many."""
    spark = docs.sparkSession
    share = spark.sparkContext.broadcast
    counts = [Counter(map(bytes, row.terms)) for row in items]
    places = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
    vectors = written(docs.select("doc_id", _vector(share(places))(F.col("text")).alias("v")).select("doc_id", "v.*"), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(places))]
    queries = [{places[term]: times * weights[places[term]] for term, times in found.items()} for found in counts]

    matching, first = vectors.where(F.size("terms") > 0).withColumn("has_id", F.col("doc_id").isNotNull()).fillna(
        0, "doc_id"), F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SEARCH)) == 0
    floors = [1] * len(items)

    def best_of(part: DataFrame) -> DataFrame:
        lists = _searched(share((queries, floors)), n_docs, n_terms, k)
        return written(part.mapInPandas(lists, "item long, doc_id long, score long"), "found")

    early = best_of(matching.where(first))
    for row in _ranked(early, k).where(F.col("rank") == k).collect():
        floors[row.item] = row.score
    ids = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(items)], "item long, item_id long")
    return early.union(best_of(matching.where(~first))).join(F.broadcast(ids), "item")


def _vector(places: Broadcast):
    """Column function: number of terms of a whole text, and how often it holds each of the items' terms."""
    @F.pandas_udf("n long, terms array<int>, times array<int>")
    def vector(texts: pd.Series) -> pd.DataFrame:
        known, rows = places.value, []
        for text in texts:
            found = words(text)
            terms, times = np.unique(np.array([known[x] for x in found if x in known], np.int32), return_counts=True)
            rows.append((len(found), terms, times.astype(np.int32)))
        return pd.DataFrame(rows, columns=["n", "terms", "times"])

    return vector


def _searched(shared: Broadcast, n_docs: int, n_terms: int, k: int):
    """Function of a task's documents that returns each item's best ones among them."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries, floors = shared.value
        lists = BestLists(ItemTree(queries), floors, k)
        for batch in batches:
            size = max(LEAF, TREE_VALUES // lists.items.width)
            for start in range(0, len(batch), size):
                part = batch.iloc[start:start + size]
                lists.add(part[["has_id", "doc_id"]].to_numpy(object), _impacts(part, lists.items.width, n_docs, n_terms))
        items, ids, scores = zip(*lists.rows(), strict=True) if lists.rows() else ((), (), ())
        yield pd.DataFrame({"item": items, "doc_id": pd.array(ids, "Int64"), "score": scores})

    return run


def _impacts(docs: pd.DataFrame, width: int, n_docs: int, n_terms: int) -> np.ndarray:
    """What each term adds to a score before its weight: a row per document, a column per term."""
    terms, times = np.concatenate(docs["terms"].to_numpy()), np.concatenate(docs["times"].to_numpy()).astype(np.int64)
    rows = np.repeat(np.arange(len(docs)), docs["terms"].map(len))
    length = 75 + 25 * docs["n"].to_numpy(np.int64) * n_docs // n_terms
    matrix = np.zeros((len(docs), width), np.int32)
    matrix[rows, terms] = 1_000_000_000 * times // (1000 * times + 12 * length[rows])
    return matrix


def _by_halves(values: np.ndarray, combine: np.ufunc) -> list[np.ndarray]:
    """Levels of a binary tree, leaves first: every node combines its two children."""
    levels = [values]
    while len(levels[-1]) > 1:
        levels.append(combine.reduceat(levels[-1], np.arange(0, len(levels[-1]), 2), axis=0))
    return levels


def _maxima(a: dict[int, int], b: dict[int, int]) -> dict[int, int]:
    return {term: max(a.get(term, 0), b.get(term, 0)) for term in a | b}


class ItemTree:
    """Items in a binary tree; ``levels`` hold, leaves first, where each node's terms start, the terms and their maxima."""

    def __init__(self, queries: list[dict[int, int]]) -> None:
        self.width = 1 + max(max(query) for query in queries)
        # Items that share their weightiest terms become neighbours.
        self.order = sorted(range(len(queries)), key=lambda i: sorted(queries[i], key=queries[i].get, reverse=True)[:4])
        nodes, self.levels = [queries[i] for i in self.order], []
        while True:
            self.levels.append((np.cumsum([0] + [len(node) for node in nodes]),
                                np.array([term for node in nodes for term in node], np.int64),
                                np.array([weight for node in nodes for weight in node.values()], np.int64)))
            if len(nodes) == 1:
                break
            nodes = [reduce(_maxima, nodes[i:i + 2]) for i in range(0, len(nodes), 2)]

    def products(self, level: int, nodes: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Product of some nodes of a level with every row of ``vectors``."""
        starts, terms, weights = self.levels[level]
        sizes = starts[nodes + 1] - starts[nodes]
        first = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(starts[nodes] - first, sizes)
        return np.add.reduceat(vectors[:, terms[at]] * weights[at], first, axis=1)

    def children(self, level: int, nodes: np.ndarray) -> np.ndarray:
        below = np.concatenate([2 * nodes, 2 * nodes + 1])
        return np.sort(below[below < len(self.levels[level - 1][0]) - 1])


class BestLists:
    """The best documents of every item so far, found by descending both trees together."""

    def __init__(self, items: ItemTree, floors: list[int], k: int) -> None:
        self.items, self.k = items, k
        self.best: list[list[tuple[int, bool, int]]] = [[] for _ in items.order]
        #: Scores that the next entry of each list must reach, and the least of them for every node.
        self.weakest = _by_halves(np.array([floors[i] for i in items.order], np.int64), np.minimum)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Search some documents: whether each has an id, the id, and its impacts."""
        # Documents that are alike become neighbours, so their maxima stay low.
        order = np.argsort(vectors.argmax(axis=1), kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        leaves = np.maximum.reduceat(self.vectors, np.arange(0, len(order), LEAF), axis=0)
        self.maxima = _by_halves(leaves, np.maximum)
        self.visit(len(self.maxima) - 1, 0, len(self.items.levels) - 1, np.array([0]))

    def visit(self, doc_level: int, doc_node: int, level: int, nodes: np.ndarray) -> None:
        """Compare one node of documents with nodes of items, and go on with those that may improve a list."""
        bounds = self.items.products(level, nodes, self.maxima[doc_level][doc_node:doc_node + 1])[0]
        nodes = nodes[bounds >= self.weakest[level][nodes]]
        if not len(nodes):
            return
        if not doc_level and not level:
            self.compare(doc_node * LEAF, nodes)
            return
        if level:
            nodes, level = self.items.children(level, nodes), level - 1
        if not doc_level:
            self.visit(0, doc_node, level, nodes)
            return
        for child in (2 * doc_node, 2 * doc_node + 1):
            if child < len(self.maxima[doc_level - 1]):
                self.visit(doc_level - 1, child, level, nodes)

    def compare(self, start: int, nodes: np.ndarray) -> None:
        """Score the documents of one leaf for some items."""
        scores = self.items.products(0, nodes, self.vectors[start:start + LEAF])
        weakest, changed = self.weakest[0], False
        for row, column in zip(*np.nonzero(scores >= weakest[nodes]), strict=True):
            item, (has_id, doc_id) = nodes[column], self.ids[start + row]
            entry = (int(scores[row, column]), has_id, -doc_id)
            if len(self.best[item]) < self.k:
                heapq.heappush(self.best[item], entry)
            else:
                heapq.heappushpop(self.best[item], entry)
            if len(self.best[item]) == self.k and self.best[item][0][0] > weakest[item]:
                weakest[item], changed = self.best[item][0][0], True
        if changed:
            self.weakest = _by_halves(weakest, np.minimum)

    def rows(self) -> list[tuple[int, int | None, int]]:
        return [(self.items.order[i], -negated if has_id else None, score)
                for i, entries in enumerate(self.best) for score, has_id, negated in entries]
