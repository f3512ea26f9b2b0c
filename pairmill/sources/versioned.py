"""Tables kept as immutable versions plus an append-only log of committed versions.

A writer puts each new version in a fresh folder and then appends one line naming it
to the table's log. Readers take the newest logged version. A new version therefore
replaces the old one for every reader without deleting or overwriting files, a writer
that dies before its log line leaves nothing visible, and a retried task never meets a
half-written folder that readers use.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version string, path string, n_rows bigint"


def new_version(root: str, prefix: str = "version") -> tuple[str, str]:
    """A fresh version id, ordered by creation time, and the folder it is written to."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return version, f"{root.rstrip('/')}/{prefix}={version}"


def commit(spark: SparkSession, root: str, version: str, path: str, n_rows: int | None = None,
           log: str = "_versions") -> None:
    """Append the written version to the table's log, making it the newest for readers."""
    # One row built in the JVM from literals; no Python worker is needed to write it.
    line = spark.range(1, numPartitions=1).select(F.lit(version).alias("version"), F.lit(path).alias("path"),
                                                  F.lit(n_rows).cast("bigint").alias("n_rows"))
    line.write.mode("append").json(f"{root.rstrip('/')}/{log}")


def newest_path(spark: SparkSession, root: str, log: str = "_versions") -> str | None:
    """Folder of the newest committed version, or None for a table never written."""
    try:
        lines = spark.read.schema(LOG_SCHEMA).json(f"{root.rstrip('/')}/{log}")
    except AnalysisException:
        # Nothing has been committed yet, so the log folder does not exist.
        return None
    row = lines.orderBy(F.col("version").desc()).select("path").first()
    return None if row is None else row["path"]


def read_newest_parquet(spark: SparkSession, root: str, log: str = "_versions") -> DataFrame | None:
    """The newest committed version of a Parquet table, or None before the first commit."""
    path = newest_path(spark, root, log)
    return None if path is None else spark.read.parquet(path)


def write_parquet_version(df: DataFrame, root: str, log: str = "_versions") -> str:
    """Write ``df`` as the table's next version and commit it; returns its folder."""
    version, path = new_version(root)
    df.write.mode("errorifexists").parquet(path)
    commit(df.sparkSession, root, version, path, log=log)
    return path
