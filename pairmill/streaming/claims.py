"""An append-only table of claims written from ``foreachBatch``, replay-safe without deletes.

Each micro-batch writes its rows to a fresh attempt folder and then commits it with one
line in the folder of its query and number. A batch that Spark replays after a restart is
found there at once, however many others there are, and adds nothing, while a query with a
new checkpoint, which counts its batches from 0 again, is another query. An attempt that
died before its commit line is never read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT_SCHEMA = "attempt string, query string, batch_id bigint"


def _commits(spark: SparkSession, table: str, below: str = "") -> DataFrame:
    """Commit lines below a folder of the log, none if it does not exist."""
    log = f"{table.rstrip('/')}/_commits"
    try:
        return spark.read.schema(COMMIT_SCHEMA).option("basePath", log).json(f"{log}/{below}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMIT_SCHEMA)


def query_of(batch: DataFrame) -> str:
    """Id of the streaming query that runs ``batch``; kept by its checkpoint across restarts."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def is_committed(spark: SparkSession, table: str, query: str, batch_id: int) -> bool:
    return not _commits(spark, table, f"query={query}/batch_id={batch_id}").isEmpty()


def others_wrote(spark: SparkSession, table: str, query: str) -> bool:
    """Whether other queries have written to a table to which every query writes all its batches."""
    return not _commits(spark, table, "query=*/batch_id=0").where(F.col("query") != query).isEmpty()


def improvements(rows: DataFrame, table: str, query: str, keys: list[str], order: list[str]) -> DataFrame:
    """Rows that beat what other queries have stored for their key (the least ``order`` wins).

    A query's own state already drops its repeated claims, so stored claims are read only
    if another query has written to the table.
    """
    spark = rows.sparkSession
    if not others_wrote(spark, table, query):
        return rows
    stored = (read_claims(spark, table, rows.schema).groupBy(*keys)
              .agg(F.min(F.struct(*order)).alias("_stored")))
    better = F.col("_stored").isNull() | (F.struct(*order) < F.col("_stored"))
    return rows.join(stored, keys, "left").where(better).select(*rows.columns)


def append_batch(rows: DataFrame, table: str, query: str, batch_id: int) -> None:
    """Write ``rows`` as batch ``batch_id`` of ``query`` and commit it."""
    root, attempt = table.rstrip("/"), uuid.uuid4().hex
    rows.write.mode("errorifexists").parquet(f"{root}/batch={batch_id}/attempt={attempt}")
    line = rows.sparkSession.range(1, numPartitions=1).select(F.lit(attempt).alias("attempt"))
    line.write.mode("append").json(f"{root}/_commits/query={query}/batch_id={batch_id}")


def read_claims(spark: SparkSession, table: str, schema: str | StructType) -> DataFrame:
    """All committed claim rows; ``schema`` may name only some of their columns."""
    wanted = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    committed = _commits(spark, table).groupBy("query", "batch_id").agg(F.min("attempt").alias("attempt"))
    if committed.isEmpty():
        return spark.createDataFrame([], wanted)
    root = table.rstrip("/")
    rows = (spark.read.schema(StructType([*wanted.fields]).add("attempt", "string")).option("basePath", root)
            .parquet(f"{root}/batch=*"))
    return rows.join(committed.select("attempt"), "attempt", "left_semi").select(*wanted.names)
