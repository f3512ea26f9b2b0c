"""Scan text versions for secrets, each distinct content once, with built-in column functions only.

Every version of every document is addressed by the SHA-256 of its content, its blob. A
ledger records which rule versions have read which blobs and what they found. A scan reads
only the pairs of blob and rule version that the ledger lacks, and then joins what is known
of every blob to all versions that hold it. So a text that was copied, moved or restored
is never read twice, and a changed rule reads the old blobs again, alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import written



class Rule(NamedTuple):
    """Matches of ``pattern`` are secrets if ``group`` holds at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: Rules in the order in which equal starts are reported. Raise a rule's version with its pattern.
RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+))""", 2, 12),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
    Rule("private-key", 1, r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", 1, r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", 1, r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
)

#: One row a blob and scan. ``found`` lists the matches of each rule in order: the characters
#: since the match before, the match's own, and whether it is a secret.
LEDGER = "blob string, scan string, rules array<string>, found array<struct<rule: string, gap: int, size: int, secret: boolean>>"


def scan_secrets(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Secrets of every version, after scanning what ``ledger`` does not know yet.

    ``versions`` has a ``doc_id`` (or path) and a ``text``; ``ledger`` is a folder, new or
    left by earlier scans, to which this scan appends. Returns one row per input row, repeated
    ones too: ``doc_id``, ``blob`` and ``findings``, an array of ``start`` (code points),
    ``place`` (of the rule among ``rules``), ``kind`` and ``stop`` (exclusive), in this order.
    Null and empty texts have no findings. Other columns are ignored.
    """
    spark = versions.sparkSession
    blobs = versions.select("doc_id", "text", F.sha2("text", 256).alias("blob"))
    # The first copy in every input part is chosen before the shuffle, so copies do not gather.
    contents = blobs.where("text is not null").select("blob", "text").dropDuplicates(["blob"])
    _scan_unseen(contents, read_ledger(spark, ledger), rules).write.mode("append").parquet(ledger)
    # Written, the findings have a known size: few are broadcast, so a blob with many copies stays spread out.
    known = written(findings(read_ledger(spark, ledger), rules).groupBy("blob").agg(
        F.array_sort(F.collect_list(F.struct("start", "place", "kind", "stop"))).alias("findings")), "findings")
    none = F.array().cast("array<struct<start: bigint, place: int, kind: string, stop: bigint>>")
    return blobs.drop("text").join(known, "blob", "left").select("doc_id", "blob", F.coalesce("findings", none).alias("findings"))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows; none if nothing was scanned yet."""
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).select(F.from_json(F.lit(None).cast("string"), LEDGER).alias("row")).select("row.*")


def findings(ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``blob``, ``start``, ``place``, ``kind`` and ``stop`` of every secret that the given rule versions found."""
    current = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule.name, i)])
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    matches = ledger.where(F.size("found") > 0).select("blob", "scan", F.posexplode("found").alias("at", "match")).select(
        "blob", "scan", "at", "match.*", current[F.col("match.rule")].alias("place")).where("place is not null")
    before = Window.partitionBy("blob", "scan", "rule").orderBy("at")
    # Scans that ran at the same time may both have read a blob; their findings are equal.
    return (matches.withColumn("stop", F.sum(F.col("gap") + F.col("size")).over(before)).where("secret")
            .select("blob", (F.col("stop") - F.col("size")).alias("start"), "place",
                    F.element_at(kinds, F.col("place") + 1).alias("kind"), "stop").distinct())


def _scan_unseen(contents: DataFrame, ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Ledger rows for the blobs that some rule version has not read; only these rules read them."""
    seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    names = F.array(*[F.lit(rule.name) for rule in rules])
    unseen = contents.join(seen, "blob", "left").withColumn(
        "rules", F.when(F.col("seen").isNull(), names).otherwise(F.array_except(names, "seen"))).where(F.size("rules") > 0)
    nothing = F.array().cast("array<struct<rule: string, gap: int, size: int, secret: boolean>>")
    found = [F.when(F.array_contains("rules", rule.name) & F.col("text").rlike(rule.pattern), _matches(F.col("text"), rule))
             .otherwise(nothing) for rule in rules]
    return unseen.select("blob", F.lit(uuid.uuid4().hex).alias("scan"), "rules", F.concat(*found).alias("found"))


def _matches(text: Column, rule: Rule) -> Column:
    """Matches of a rule from left to right, each with the characters between it and the one before."""
    whole, group = (F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(i)) for i in (0, rule.group))
    sizes = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), whole.alias("whole"), group.alias("part"))
    # What stands after the last match has no match of its own.
    return F.transform(F.filter(sizes, lambda x: x["whole"].isNotNull()), lambda x: F.struct(
        F.lit(rule.name).alias("rule"), F.length(x["gap"]).alias("gap"), F.length(x["whole"]).alias("size"),
        (F.length(x["part"]) >= rule.least).alias("secret")))
