"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

Every text becomes a set of word shingles; equal sets are one node from the start. Nodes
that share a band of their min-max signatures are candidates, candidates are linked if
their full sets reach the threshold, and groups are the connected components of the links.

A group of copies is never expanded into all pairs. The nodes of a bucket are first
compared with its first node only. Nodes that these links did not bring together then meet
a few nodes of their bucket, drawn anew in every round: at first as many as keep the pairs
near the number of bucket entries, later more, and in the last round all.
All nodes prefer the same partners, so a tightly linked group grows together in the first
rounds, even if its buckets begin with a node that is unlike the others. The compared pairs of
a loosely linked group grow somewhat faster than its nodes: 6.0 times for 5 times the copies.
A parity sketch in the join condition drops nearly all pairs that are unlike, and none that
are alike.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import written
from .shingles import MinMaxSignature, parity_sketch, shingle_set, similar

#: 40 bands of 3 permutations, so of 6 values each: two sets of similarity 0.8 miss each
#: other in every band with a chance of (1 - 0.8 ** 6) ** 40, about 5 in a million.
BANDS, ROWS, SEED = 40, 3, 7
#: After the second round, every round has at least this many times more partners in a bucket.
GROWTH = 8
#: 64-bit words of a parity sketch.
SKETCH_WORDS = 32
_SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]


def near_duplicates(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are alike.

    Two documents are linked if their sets have a Jaccard similarity of ``percent``
    hundredths or more. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the least ``doc_id`` reachable by links, its own included) and ``kept``
    (``doc_id = component_id``), and ``text_key`` (a hash that tells rows with one id apart).
    Texts without words, or null, have no shingles and link
    with nothing. Rows that repeat an id link with all their texts. Rows without an id take
    part; a group in which no row has an id has a null ``component_id`` and is kept. Other
    columns are ignored.
    """
    return _grouped(docs, width, percent).drop("stays")


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``near_duplicates`` with ``stays``: true for one id and text of every group, and for rows without shingles."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    sketched = written(texts.select("doc_id", "text_key", _sketch(width)(F.col("text")).alias("s")).select(
        "doc_id", "text_key", "s.*"), "sketches")
    nodes = written(sketched.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("least")), "nodes")
    # One row stands for each node; equal rows may repeat it, which changes nothing below.
    chosen = written(_once_without_id(sketched).join(
        nodes.select(F.col("node").alias("_node"), "least"),
        (F.col("node") == F.col("_node")) & F.col("doc_id").eqNullSafe(F.col("least.doc_id"))
        & (F.col("text_key") == F.col("least.text_key")))
                     .select(*sketched.columns), "chosen")
    buckets = _buckets(chosen)
    members = written(chosen.drop("bands").join(buckets.select("node").distinct(), "node", "left_semi"), "members")
    # Members grow with the corpus, so both sides are shuffled whatever their size.
    member_texts = written(
        _once_without_id(texts).join(members.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "node").hint("merge"),
                   F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
        .select("node", "text"), "member-texts")

    return _labelled(sketched, nodes, _grown_together(buckets, members, member_texts, width, percent))


def _grown_together(buckets: DataFrame, members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``node`` and ``root`` of all nodes that links join to others."""
    roots = buckets.select("node", F.col("node").alias("root")).where("false")
    entries, partners = buckets.count(), None
    while True:
        placed = _placed(buckets, roots)
        seekers, most = placed.where("outside").agg(F.count("*"), F.max("size")).first()
        if not seekers:
            return roots
        partners = 0 if partners is None else min(max(GROWTH * partners, entries // seekers), most)
        pairs = _crossing(placed, members, percent, partners)
        # Until the last round, each node tries one partner, the same as others do; what fails is met again.
        pairs = (pairs.groupBy("a").agg(F.min_by("b", _drawn("b", partners)).alias("b")) if partners < most
                 else pairs.distinct())
        links = _confirmed(pairs, texts, width, percent)
        roots = written(connected_components(roots.toDF("a", "b").union(links)), "roots")
        if partners >= most:
            return roots


def _drawn(node: str, partners: int) -> Column:
    """Place of a node in the random order of a round, from 0 to below 2 ** 31."""
    return F.pmod(F.xxhash64(node, F.lit(partners)), F.lit(1 << 31))


def _once_without_id(rows: DataFrame) -> DataFrame:
    """Rows with an id, and each text without one once: its copies would all meet each other in a join."""
    return rows.where("doc_id is not null").union(rows.where("doc_id is null").dropDuplicates(["text_key"]))


def _sketch(width: int):
    """Column function: size, 64-bit name, band keys and parity sketch of a text's shingle set."""
    signature = MinMaxSignature(BANDS, ROWS, SEED)

    @F.pandas_udf(f"n_shingles long, node long, bands array<long>, {', '.join(f'{s} long' for s in _SKETCH)}")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text, width)
            if len(shingles):
                name = xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)
                rows.append((len(shingles), name, signature.keys(shingles), *parity_sketch(shingles, SKETCH_WORDS)))
            else:
                rows.append((0, None, None, *[0] * SKETCH_WORDS))
        columns = zip(["n_shingles", "node", "bands", *_SKETCH], zip(*rows, strict=True), strict=True)
        return pd.DataFrame({name: pd.array(values, "Int64") if name == "node" else pd.Series(values)
                             for name, values in columns})

    return sketch


def _buckets(chosen: DataFrame) -> DataFrame:
    """``band``, ``node``, ``first`` (least node) and ``size`` of every bucket with more than one node."""
    banded = chosen.select("node", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("size"))
              .where("first < last").drop("last"))
    return written(banded.join(shared, "band"), "buckets")


def _side(members: DataFrame, side: str) -> DataFrame:
    """Sizes and sketches of nodes as one side of a pair."""
    return members.select(F.col("node").alias(side), F.struct("n_shingles", *_SKETCH).alias(f"_{side}"))


def _may_be_alike(percent: int) -> Column:
    """False only where the sketches of ``_a`` and ``_b`` prove a similarity below the threshold.

    Sets of similarity ``p`` percent differ in at most (100 - p) / (100 + p) of their summed
    sizes, and their sketches differ in no more bits than that.
    """
    differing = reduce(add, [F.bit_count(F.col(f"_a.{s}").bitwiseXOR(F.col(f"_b.{s}"))) for s in _SKETCH])
    return differing * (100 + percent) <= (F.col("_a.n_shingles") + F.col("_b.n_shingles")) * (100 - percent)


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    @F.pandas_udf("boolean")
    def alike(first: pd.Series, second: pd.Series) -> pd.Series:
        known: dict[str, object] = {}

        def shingles(text: str):
            # Rows arrive sorted by one side, so the last few sets serve most rows.
            if text not in known:
                if len(known) >= 64:
                    known.clear()
                known[text] = shingle_set(text, width)
            return known[text]

        return pd.Series([similar(shingles(a), shingles(b), percent) for a, b in zip(first, second, strict=True)],
                         dtype=bool)

    return (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("_ta")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("_tb")), "b")
            .where(alike("_ta", "_tb")).select("a", "b"))


def _placed(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Buckets with the component ``root`` of every node, and whether it is ``outside`` the first node's."""
    return written(
        buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        .join(roots.select(F.col("node").alias("first"), F.col("root").alias("first_root")), "first", "left")
        .select("band", "node", "first", "size", "root", (F.col("root") != F.coalesce("first_root", "first")).alias("outside")),
        "placed-buckets")


def _crossing(placed: DataFrame, members: DataFrame, percent: int, partners: int) -> DataFrame:
    """Candidate pairs ``a`` and ``b`` of different components, perhaps repeated.

    In every bucket, only nodes outside the first node's component look for partners, so a
    bucket filled by one component costs nothing. They meet the first node and about
    ``partners`` others.
    """
    met = (F.col("node") == F.col("first")) | (_drawn("node", partners) * F.col("size") < partners * (1 << 31))
    placed = placed.withColumn("met", met)

    def with_sketches(rows: DataFrame, side: str) -> DataFrame:
        # Each sketch is joined once and then follows its node to all its buckets.
        found = rows.groupBy("node", "root").agg(F.collect_list(F.struct("band", "outside", "met")).alias("places"))
        return (found.withColumnRenamed("node", side).join(_side(members, side), side)
                .select(side, f"_{side}", F.col("root").alias(f"{side}_root"), F.explode("places").alias(f"{side}_place")))

    seekers = placed.where("outside")
    sought = placed.where("met").join(seekers.select("band").distinct(), "band", "left_semi")
    # Two nodes that seek and are met would find each other twice.
    once = ~(F.col("b_place.outside") & F.col("a_place.met")) | (F.col("a") < F.col("b"))
    return (with_sketches(seekers, "a").join(with_sketches(sought, "b"), (
        F.col("a_place.band") == F.col("b_place.band")) & (F.col("a_root") != F.col("b_root")) & once & _may_be_alike(percent))
        .select("a", "b"))


def _labelled(sketched: DataFrame, nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Every input row with the least id of its component, and whether it is the component's row that stays."""
    roots = written(roots, "roots")
    least = roots.join(nodes, "node").groupBy("root").agg(F.min("least").alias("_least"))
    labels = written(nodes.join(roots.join(least, "root").select("node", "_least"), "node", "left").select(
        F.col("node").alias("_node"), F.coalesce("_least", "least").alias("_least")), "components")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("_least.doc_id"))
    is_least = F.col("doc_id").eqNullSafe(F.col("_least.doc_id")) & (F.col("text_key") == F.col("_least.text_key"))
    return sketched.join(labels, F.col("node") == F.col("_node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"),
        "text_key", (F.col("node").isNull() | is_least).alias("stays"))


def without_near_duplicates(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The rows of ``docs``, all columns kept, that stay when every group keeps one document.

    The document with the least id stays, one without an id only if no other has one; rows
    that repeat both its id and its text go.
    """
    others = written(_grouped(docs, width, percent).where("not stays").select(
        F.col("doc_id").alias("other_id"), F.col("text_key").alias("other_key")), "other-copies")
    # As one struct, the columns of docs cannot clash with those made here.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    left = rows.join(others, F.col("id").eqNullSafe(F.col("other_id")) & (F.col("key") == F.col("other_key")), "left_anti")
    repeat = F.row_number().over(Window.partitionBy("id", "key").orderBy("id"))
    return left.withColumn("repeat", repeat).where("repeat = 1").select("row.*")
