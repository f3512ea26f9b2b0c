"""Whitening of embeddings with distributed block matrices.

The centred vectors are the rows of a matrix in blocks. Its transpose times itself is the
scatter, small enough to be decomposed in one place, and its product with the whitening
matrix gives every vector in components that are uncorrelated and of variance one.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRow, IndexedRowMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import with_positions
from ..session import written


#: Values of one block, and blocks that are multiplied in one task: 4 MB and 64 MB.
BLOCK_VALUES, TASK_BLOCKS = 1 << 19, 16
#: Embeddings are put on a grid of this step before anything else, and moved by ``OFFSET``.
STEPS, OFFSET = 64, 1_000_000

WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
            "identity_error double")


def whiten(embeddings: DataFrame, components: int) -> DataFrame:
    """Embeddings in up to ``components`` whitened principal components.

    Every entry ``c`` counts as ``floor(64 * c) + 1000000``. Returns a row per vector and
    component: ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (vectors),
    ``deviation`` (squared distance from the mean times ``n`` squared, exact; null beyond 64
    bits), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (largest difference between the covariance of all whitened components
    and the identity).

    Vectors that are null or empty, or hold null or non-finite entries, are left out, and so are
    those of another length than most. Directions without variance give no component, so
    equal vectors, or none, give no rows. Repeated rows count, and come back, each time.
    Other columns are ignored.
    """
    spark = embeddings.sparkSession
    points = _on_grid(embeddings)
    sums = [row.s for row in points.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("s"))
            .orderBy("i").collect()]
    n = points.count()
    if not n:
        return spark.createDataFrame([], WHITENED)
    # n * x - S is exact, so nothing is lost to the size of the mean.
    shifted = points.select("vec_id", "row", F.zip_with("x", F.lit(sums), lambda x, s: x * F.lit(n) - s).alias("shifted"))
    squares = F.aggregate("shifted", F.lit(0).cast("decimal(38,0)"), lambda total, x: (
        total + (x.cast("decimal(19,0)") * x.cast("decimal(19,0)")).cast("decimal(38,0)")).cast("decimal(38,0)"))
    centred = written(shifted.select("vec_id", "row", squares.try_cast("long").alias("deviation"),
                                     F.transform("shifted", lambda x: x / F.lit(float(n))).alias("values")), "centred")

    matrix = _blocks(centred, n, len(sums))
    variances, directions = np.linalg.eigh(_scatter(matrix, n) / n)
    total, order = variances.sum(), np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > len(sums) * np.finfo(float).eps * variances.max()]
    if not len(order):
        return spark.createDataFrame([], WHITENED)
    weights = directions[:, order] / np.sqrt(variances[order])
    factor = DenseMatrix(*weights.shape, weights.ravel(order="F"))
    projected = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), factor)], 1), *weights.shape))
    whitened = written(spark.createDataFrame(
        projected.toIndexedRowMatrix().rows.map(lambda x: (x.index, x.vector.toArray().tolist())),
        "row long, values array<double>"), "whitened")
    error = np.abs(_scatter(_blocks(whitened, n, len(order)), n) / n - np.eye(len(order))).max()

    shares = F.lit([float(x) for x in variances[order] / total])
    return centred.drop("values").join(whitened, "row").select(
        "vec_id", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("at") + 1).alias("explained"), F.lit(float(error)).alias("identity_error"))


def _on_grid(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``x`` (whole numbers) and ``row`` (gapless from 0) of the vectors that take part."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < math.inf))
    usable = embeddings.where(finite & (F.size("embedding") > 0)).select(
        F.lit(0).alias("all"), "vec_id", F.transform("embedding", lambda c: (
            F.floor(c.cast("double") * STEPS) + OFFSET).cast("long")).alias("x"))
    common = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    usable = usable.where(F.size("x") == (common.width if common else 0))
    return written(with_positions(usable, "all", [F.col("vec_id")], "row"), "grid-vectors")


def _blocks(rows: DataFrame, n: int, width: int) -> BlockMatrix:
    """The ``values`` of some rows as a matrix, cut into blocks of whole rows."""
    indexed = rows.select("row", "values").rdd.map(lambda x: IndexedRow(x[0], x[1]))
    return IndexedRowMatrix(indexed, n, width).toBlockMatrix(max(1, BLOCK_VALUES // width), width)


def _scatter(matrix: BlockMatrix, n: int) -> np.ndarray:
    """Transpose times matrix; the blocks are dealt to as many tasks as their number needs.

    The Python method has no argument for that number, and without it one task gets all blocks.
    """
    tasks = math.ceil(n / matrix.rowsPerBlock / TASK_BLOCKS)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()
