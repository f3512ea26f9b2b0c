"""Near-duplicate vectors by tiled comparison in principal-component order.

Vectors are turned so that their leading coordinates hold most of their length. Within a
label they are ordered by the first coordinate and cut into tiles; only tiles whose ranges
lie near enough are compared. A comparison adds up leading coordinates first, bounds what the
rest can add by the norms of the remaining coordinates, and drops a pair once its cosine
cannot reach the threshold. The turn changes the speed only, never the result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.ranking import with_positions
from ..session import written


#: Vectors in a tile, so at most twice as many in one comparison.
TILE = 1024
#: Vectors that the turn is fitted on at most, chosen by a hash of the vector.
MAX_FITTED = 4096
#: Coordinates added between two looks at the bound.
STEP = 8
#: Room for rounding in bounds; the last word has the cosine of the vectors as given.
SLACK = 1e-9


def principal_turn(vectors: np.ndarray) -> np.ndarray:
    """Orthogonal matrix whose columns are the principal directions of unit vectors, strongest first."""
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]


def linked_pairs(a: np.ndarray, b: np.ndarray, turn: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in ``a``, in ``b``) of all pairs whose cosine is ``threshold`` or more."""
    unit_a, unit_b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    turned_a, turned_b = unit_a @ turn, unit_b @ turn
    # Norm of the coordinates from each one to the last.
    rest_a, rest_b = (np.sqrt(np.cumsum((x**2)[:, ::-1], axis=1)[:, ::-1]) for x in (turned_a, turned_b))
    at = min(STEP, a.shape[1])
    so_far = turned_a[:, :at] @ turned_b[:, :at].T
    bound = so_far + np.outer(rest_a[:, at], rest_b[:, at]) if at < a.shape[1] else so_far
    i, j = np.nonzero(bound >= threshold - SLACK)
    products = so_far[i, j]
    while at < a.shape[1] and len(i):
        end = min(at + STEP, a.shape[1])
        products = products + np.einsum("pd,pd->p", turned_a[i, at:end], turned_b[j, at:end])
        at = end
        if at < a.shape[1]:
            alive = products + rest_a[i, at] * rest_b[j, at] >= threshold - SLACK
            i, j, products = i[alive], j[alive], products[alive]
    near = np.flatnonzero(products >= threshold - SLACK)
    i, j = i[near], j[near]
    norms = np.linalg.norm(a, axis=1)[i] * np.linalg.norm(b, axis=1)[j]
    exact = np.einsum("pd,pd->p", a[i], b[j]) / norms >= threshold
    return i[exact], j[exact]


def _least_linked(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Least position reachable from each of ``size`` positions by the links ``i``-``j``."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def link_vectors(vectors: DataFrame, threshold: float, max_fitted: int = MAX_FITTED) -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is ``threshold`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns one row per input row:
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the least ``vec_id``
    reachable by links, its own included) and ``kept`` (``vec_id = component_id``). Rows with a
    null label, and vectors that are null, empty, zero or hold a null or non-finite component,
    link with nothing; nor do vectors of different lengths. Equal vectors are compared once.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = written(vectors.select("vec_id", F.when(usable, F.struct("label", "embedding")).alias("v")).select(
        "vec_id", F.when(F.col("v").isNotNull(), F.xxhash64("v")).alias("node"),
        F.concat_ws(":", F.col("v.label").cast("string"), F.size("v.embedding").cast("string")).alias("group"),
        F.col("v.embedding").alias("embedding")), "vectors")
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("least_id"), F.count("*").alias("copies"), F.any_value("group").alias("group"),
        F.any_value("embedding").alias("embedding"))
    nodes = written(nodes, "vector-nodes")

    fitted = nodes.select("embedding", "node").orderBy("node").limit(max_fitted).toPandas()["embedding"]
    width = len(fitted.iloc[0]) if len(fitted) else 1
    sample = np.array([x for x in fitted if len(x) == width], np.float64).reshape(-1, width)
    turn = spark.sparkContext.broadcast(principal_turn(sample / np.linalg.norm(sample, axis=1, keepdims=True)))

    def turn_for(size: int) -> np.ndarray:
        return turn.value if len(turn.value) == size else np.eye(size)

    @F.pandas_udf("double")
    def lead(embeddings: pd.Series) -> pd.Series:
        """Angle to the first principal direction."""
        return pd.Series([math.acos(min(1.0, max(-1.0, float(np.asarray(x, np.float64) @ turn_for(len(x))[:, 0])
                                                 / float(np.linalg.norm(np.asarray(x, np.float64))))))
                          for x in embeddings], dtype="float64")

    placed = with_positions(nodes.withColumn("lead", lead("embedding")), "group", [F.col("lead"), F.col("node")], "at")
    tiled = written(placed.withColumn("tile", F.floor(F.col("at") / TILE)), "tiles")
    ranges = written(tiled.groupBy("group", "tile").agg(F.min("lead").alias("low"), F.max("lead").alias("high")),
                     "tile-ranges")
    # Two unit vectors are at least as far apart as their angles to any direction.
    later = ranges.select(F.col("group").alias("g"), F.col("tile").alias("other"), F.col("low").alias("other_low"))
    meetings = ranges.join(later, (F.col("group") == F.col("g")) & (F.col("tile") <= F.col("other"))
                           & (F.col("other_low") - F.col("high") <= math.acos(threshold) + 1e-6))
    seats = meetings.select("group", "tile", "other", F.explode(F.array_distinct(F.array("tile", "other"))).alias("seat"))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        first = (pair["seat"] == pair["tile"]).to_numpy()
        data = np.stack(pair["embedding"].to_numpy()).astype(np.float64)
        one = np.flatnonzero(first)
        two = np.flatnonzero(~first) if not first.all() else one
        i, j = linked_pairs(data[one], data[two], turn_for(data.shape[1]), threshold)
        i, j = one[i], two[j]
        if first.all():
            i, j = i[i < j], j[i < j]
        copies = pair["copies"].to_numpy()
        links = np.bincount(i, copies[j], len(pair)) + np.bincount(j, copies[i], len(pair))
        found, node = np.flatnonzero(links), pair["node"].to_numpy()
        return pd.DataFrame({"node": node[found], "links": links[found].astype(np.int64),
                             "root": node[_least_linked(len(pair), i, j)[found]]})

    linked = written(
        seats.join(tiled.select(F.col("group").alias("g"), F.col("tile").alias("t"), "node", "copies", "embedding"),
                   (F.col("group") == F.col("g")) & (F.col("seat") == F.col("t")))
        .select("group", "tile", "other", "seat", "node", "copies", "embedding")
        .groupBy("group", "tile", "other").applyInPandas(compare, "node long, links long, root long"), "vector-links")

    roots = written(connected_components(linked.select(F.col("node").alias("a"), F.col("root").alias("b"))), "roots")
    least = roots.join(nodes, "node").groupBy("root").agg(F.min("least_id").alias("component_id"))
    labels = written(
        nodes.select("node", "least_id", "copies")
        .join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(roots.join(least, "root").select("node", "component_id"), "node", "left")
        .select(F.col("node").alias("_node"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("_links"),
                F.coalesce("component_id", "least_id").alias("_least")), "vector-labels")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("_least"))
    return rows.join(labels, F.col("node") == F.col("_node"), "left").select(
        "vec_id", F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
