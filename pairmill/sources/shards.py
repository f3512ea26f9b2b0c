"""Shard listings and comment scans.

A shard is one file of the dump. ``select_shards`` numbers the community's files in
binary path order, and every later tie rule orders rows by ``(shard_idx, row_idx)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairmill.schemas import COMMENT_FIELDS, COMMENT_SCHEMA


def select_shards(listing: DataFrame, community: str = "love_advice") -> DataFrame:
    """Choose the community's Parquet files from a listing and number them by path.

    A path is chosen when it contains ``/<community>-`` and ends with ``.parquet``
    (case-sensitive, raw path). ``shard_idx`` is the 0-based rank in binary order.
    The listing has one row per file, so the ordering window runs over metadata whose
    size is the file count, not the row count.
    """
    chosen = (listing
              .where(F.col("path").contains(f"/{community}-") & F.col("path").endswith(".parquet"))
              .select("path"))
    # Paths are unique in a listing; row_number over binary string order gives the index.
    return chosen.withColumn("shard_idx", (F.row_number().over(Window.orderBy("path")) - 1).cast("bigint"))


def first_n_shards(manifest: DataFrame, n: int | None) -> DataFrame:
    """Keep a prefix of the numbered manifest with Python slice meaning.

    ``n >= 0`` keeps shards with ``shard_idx < n``; ``n < 0`` drops the last ``|n|``.
    ``None`` keeps every shard.
    """
    if n is None:
        return manifest
    if n >= 0:
        return manifest.where(F.col("shard_idx") < n)
    total = manifest.count()  # a listing-sized action: one row per file
    return manifest.where(F.col("shard_idx") < total + n)


def attach_manifest(rows: DataFrame, manifest: DataFrame, path_col: str = "shard") -> DataFrame:
    """Keep rows whose file is in the manifest and add ``shard_idx``.

    The least and the greatest chosen path reach the scan as a range filter, so files and
    row groups outside it are skipped. A community's files follow each other in path
    order, so little else lies between. Spark chooses the join by the manifest's size.
    """
    m = manifest.select(F.col("path").alias("_path"), "shard_idx")
    ends = m.agg(F.min("_path").alias("first"), F.max("_path").alias("last")).first()
    within = F.lit(False) if ends["first"] is None else F.col(path_col).between(ends["first"], ends["last"])
    return rows.where(within).join(m, F.col(path_col) == F.col("_path")).drop("_path")


def scan_comments(comments: DataFrame, manifest: DataFrame) -> DataFrame:
    """The five comment fields of the chosen shards with their position.

    ``comments`` is a comment table with a ``shard`` path column and a ``row_idx``
    column. Only the needed columns reach the scan.
    """
    cols = ["shard", "row_idx", *COMMENT_FIELDS]
    scanned = attach_manifest(comments.select(*cols), manifest)
    return scanned.select("shard_idx", "row_idx", *COMMENT_FIELDS)


def _path_below(spark: SparkSession, root: str) -> Column:
    """Path of a row's file from ``root`` on, with a leading slash."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    file_system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    base = file_system.makeQualified(folder).toUri().getRawPath().rstrip("/")
    inside = F.substr(F.parse_url(F.col("_metadata.file_path"), F.lit("PATH")), F.lit(len(base) + 1))
    # Decoding would turn a plus sign into a space, so it is encoded first.
    return F.url_decode(F.replace(inside, F.lit("+"), F.lit("%2B")))


def list_comment_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of all Parquet files below ``root``: ``path`` (from ``root`` on) and ``size_bytes``.

    Only file metadata is read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(root))
    return files.select(_path_below(spark, root).alias("path"), F.col("_metadata.file_size").alias("size_bytes"))


def read_comment_files(spark: SparkSession, root: str) -> DataFrame:
    """Comment table over all Parquet files below ``root``, to be used with their listing.

    ``shard`` is the file as ``list_comment_files`` spells it and ``row_idx`` the row's
    position in the file. A filter on ``shard`` keeps Spark from opening the other files.
    """
    rows = (spark.read.schema(COMMENT_SCHEMA).option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").parquet(root))
    return rows.select(_path_below(spark, root).alias("shard"), F.col("_metadata.row_index").alias("row_idx"),
                       *COMMENT_FIELDS)
