"""JSON-lines pair files: validated loading, quarantine of bad lines, and the build sink.

Lines are validated inside the JVM with Spark's VARIANT parser, which ignores text after
the first value. A line is therefore parsed inside ``[`` ``]`` and inside an object: text
that closes one of the two early leaves the other broken.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairmill.functions.text import ASCII_WS
from pairmill.sources import versioned

#: Rows per JSON-lines file written by the sink (about 0.5 GB of pairs): one task writes
#: one file, so this bounds the work of every write task.
ROWS_PER_FILE = 250_000

#: Log of committed builds below an output folder.
BUILD_LOG = "_builds"

PAIR_FILE_SCHEMA = T.StructType([
    T.StructField("instruction", T.StringType()),
    T.StructField("response", T.StringType()),
    T.StructField("split", T.StringType()),
])


def _field(obj: F.Column, name: str) -> F.Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def _is_string(value: F.Column) -> F.Column:
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def parse_pair_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Validate raw pair-file lines and decode the valid ones.

    Adds ``reason`` (null for a valid line, else ``blank``, ``not_json``,
    ``missing_field`` or ``wrong_type``, the first that applies) and the decoded
    ``instruction`` and ``response`` strings of valid lines. A leading U+FEFF and
    surrounding ASCII whitespace are removed first; extra fields are ignored.
    """
    # A repeated key keeps its last value, as common JSON readers do.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    cleaned = F.trim(F.regexp_replace(F.col(line_col), "^\ufeff", ""), F.lit(ASCII_WS))

    def parsed(text: F.Column) -> F.Column:
        whole = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
        return F.struct(text.alias("c"), F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).alias("items"),
                        whole.isNotNull().alias("whole"))

    # Filters and projections are not moved below a generator, so each line is parsed once.
    df = (lines.withColumn("_p", F.explode(F.transform(F.array(cleaned), parsed)))
          .withColumn("_c", F.col("_p.c"))
          .withColumn("_items", F.try_variant_get("_p.items", "$", "array<variant>"))
          .withColumn("_o", F.when(F.col("_p.whole") & (F.size("_items") == 1), F.col("_items")[0])))
    is_obj = F.schema_of_variant("_o").startswith("OBJECT")
    fi, fr = _field(F.col("_o"), "instruction"), _field(F.col("_o"), "response")
    reason = (F.when(F.col("_c") == "", "blank")
              .when(F.col("_o").isNull() | ~F.coalesce(is_obj, F.lit(False)), "not_json")
              .when(fi.isNull() | fr.isNull(), "missing_field")
              .when(~_is_string(fi) | ~_is_string(fr), "wrong_type"))
    return (df.withColumn("reason", reason)
            .withColumn("instruction", F.when(F.col("reason").isNull(),
                                              F.try_variant_get("_o", "$.instruction", "string")))
            .withColumn("response", F.when(F.col("reason").isNull(),
                                           F.try_variant_get("_o", "$.response", "string")))
            .drop("_c", "_p", "_items", "_o"))


def load_pair_lines(lines: DataFrame) -> DataFrame:
    """Valid pair lines: file, line_no, instruction, response."""
    return (parse_pair_lines(lines).where(F.col("reason").isNull())
            .select("file", "line_no", "instruction", "response"))


def quarantine_pair_lines(lines: DataFrame) -> DataFrame:
    """Invalid pair lines with the raw line unchanged and the first failing reason."""
    return (parse_pair_lines(lines).where(F.col("reason").isNotNull())
            .select("file", "line_no", "line", "reason"))


def file_split(file_col: str = "file") -> F.Column:
    """``train`` or ``val`` from a pair file's name, else null."""
    f = F.col(file_col)
    return F.when(f.endswith("/train.jsonl"), "train").when(f.endswith("/val.jsonl"), "val")


def build_split(file_col: str = "file") -> F.Column:
    """``train`` or ``val`` from the ``split=`` folder a build writes its files into, else null."""
    found = F.regexp_extract(F.col(file_col), r"/split=(train|val)/", 1)
    return F.when(found != "", found)


def read_jsonl_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of JSON-lines files as (file, line_no, line), for validation.

    Line numbers are 1-based per file. Files are read as splittable text, split on
    ``\\n`` only (a carriage return stays in its line for validation to remove). A file
    may span several input blocks: each block's lines are counted, the counts of the
    earlier blocks of the same file give the block's first line number, and a line's
    place inside its block comes from the scan's row order, so no file is held whole by
    one task and numbering does not depend on how files are split.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"))
    # Rows of one block are read in order by one task, so their ids are consecutive.
    blocks = raw.groupBy("file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    line_no = F.col("_before") + (F.col("_id") - F.col("_first")) + 1
    return raw.join(offsets, ["file", "_block"]).select("file", line_no.cast("bigint").alias("line_no"), "line")


def write_pairs_jsonl(split: DataFrame, root: str, n_rows: int | None = None,
                      rows_per_file: int = ROWS_PER_FILE, extra: Sequence[str] = ()) -> str:
    """Write split pairs, and their ``extra`` columns, as JSON lines, one folder per split, in rank order.

    Each call writes a new build folder below ``root`` and then appends one row to the
    ``root/_builds`` log; readers use the newest logged build, so a new build replaces
    the earlier output for every reader without deleting anything, and a failed build
    never becomes visible. Returns the build folder.
    """
    spark = split.sparkSession
    n = split.count() if n_rows is None else n_rows
    parts = max(1, math.ceil(n / rows_per_file))
    build_id, target = versioned.new_version(root, "build")
    # Range partitioning on (split, rank) gives files whose name order is rank order.
    (split.repartitionByRange(parts, "split", "rank").sortWithinPartitions("split", "rank")
     .select("split", *extra, "instruction", "response")
     .write.mode("errorifexists").partitionBy("split").json(target))
    versioned.commit(spark, root, build_id, target, n, log=BUILD_LOG)
    return target


def latest_build(spark: SparkSession, root: str) -> str:
    """Folder of the newest build logged below ``root``."""
    path = versioned.newest_path(spark, root, BUILD_LOG)
    if path is None:
        raise FileNotFoundError(f"no build logged under {root}")
    return path


def read_pairs_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Read the newest build back with a declared schema; ``split`` comes from the folder."""
    return (spark.read.schema(PAIR_FILE_SCHEMA).option("mode", "FAILFAST")
            .json(latest_build(spark, root))
            .select("split", "instruction", "response"))
