"""Reading comment shards straight from Parquet files, and raw lines of JSON-lines files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from table_folders import tables
from pairmill.__main__ import main
from pairmill.operators import ranking
from pairmill.plans.build import BuildConfig, build_pair_dataset, read_build
from pairmill.schemas import COMMENT_FIELDS
from pairmill.session import fresh_dir
from pairmill.sources import pair_files, shards
from pairmill.sources.tables import read_table


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _write_file(df, path: str) -> None:
    """Write a table as one Parquet file of the given name."""
    tmp = fresh_dir(df.sparkSession, "part")
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(_local(tmp)) if f.endswith(".parquet")][0]
    os.makedirs(os.path.dirname(path), exist_ok=True)
    os.link(os.path.join(_local(tmp), part), path)


def test_comment_files_keep_their_names_and_positions(spark):
    root = fresh_dir(spark, "dump +1")
    # Made-up comment files for the test, with names that URIs and patterns would change.
    names = ["comments/love_advice-0000.parquet", "comments/love_advice-0001 (1).parquet",
             "comments/love_advice-0002+[a]%20{b}.parquet", "love_advice-0003.parquet", "comments/other-0000.parquet"]
    for i, name in enumerate(names):
        rows = [(f"c{i}_{j}", "t3_x", "t3_x", f"body {j}", str(j)) for j in range(5)]
        _write_file(spark.createDataFrame(rows, "id string, parent_id string, link_id string, body string, score string"),
                    os.path.join(_local(root), name))
    listing = shards.list_comment_files(spark, root)
    assert {r["path"]: r["size_bytes"] for r in listing.collect()} == {
        f"/{name}": os.path.getsize(os.path.join(_local(root), name)) for name in names}
    got = shards.scan_comments(shards.read_comment_files(spark, root), shards.select_shards(listing)).collect()
    assert sorted((r["shard_idx"], r["row_idx"], r["id"]) for r in got) == [
        (i, j, f"c{i}_{j}") for i in range(4) for j in range(5)]


def test_a_build_from_files_equals_the_build_from_the_table(spark, capsys):
    comments, listing = (read_table(spark, tables("sf0.001"), name) for name in ("comments", "shards"))
    root, out = fresh_dir(spark, "dump"), fresh_dir(spark, "dump-pairs")
    chosen = shards.select_shards(listing).orderBy("shard_idx").limit(2).collect()
    for row in chosen:
        rows = comments.where(F.col("shard") == row["path"]).orderBy("row_idx").select(*COMMENT_FIELDS)
        _write_file(rows, f"{_local(root)}/{row['path']}")
    assert main(["build", "--dump", root, "--out", f"{out}/files"]) == 0
    build_pair_dataset(comments, listing, f"{out}/table", BuildConfig(shards=2))
    got, want = (sorted(map(tuple, read_build(f"{out}/{name}", spark).collect())) for name in ("files", "table"))
    assert got == want and got


def test_jsonl_lines_read_back_as_written(spark):
    # Made-up pairs for the test.
    pairs = spark.createDataFrame([(f"q{i} é", f"r{i}\n") for i in range(30)], "instruction string, response string")
    split = ranking.split_train_val(ranking.shuffle_rank_pairs(pairs, 1), 0.1)
    out = fresh_dir(spark, "lines")
    folder = pair_files.write_pairs_jsonl(split, out)
    lines = pair_files.read_jsonl_lines(spark, f"{folder}/split=*/*.json")
    assert lines.count() == 30
    assert lines.where(F.col("line_no") < 1).count() == 0
    parsed = pair_files.load_pair_lines(lines)
    assert sorted(map(tuple, parsed.select("instruction", "response").collect())) == sorted(
        map(tuple, pairs.collect()))


def test_jsonl_line_numbers_across_input_blocks(spark):
    # Made-up pair-file text for the test: a byte-order mark, carriage returns, blank
    # lines and non-ASCII text, long enough to span many input blocks.
    body = ["\ufeff" + '{"instruction": "first", "response": "line"}\r']
    for i in range(2, 3001):
        body.append("" if i % 97 == 0 else f'{{"instruction": "q{i} é", "response": "r{i}"}}' + ("\r" if i % 5 == 0 else ""))
    folder = _local(fresh_dir(spark, "multi-block"))
    os.makedirs(folder)
    for name, lines in (("a.jsonl", body), ("b.jsonl", body[:7])):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "4096")
    try:
        got = pair_files.read_jsonl_lines(spark, folder)
        assert got.rdd.getNumPartitions() > 10
        rows = sorted((os.path.basename(r["file"]), r["line_no"], r["line"]) for r in got.collect())
    finally:
        spark.conf.set(key, old)
    want = sorted([("a.jsonl", i + 1, t) for i, t in enumerate(body)]
                  + [("b.jsonl", i + 1, t) for i, t in enumerate(body[:7])])
    # The reader may drop a leading byte-order mark; validation removes it anyway.
    assert [(f, n, t.lstrip("\ufeff")) for f, n, t in rows] == [(f, n, t.lstrip("\ufeff")) for f, n, t in want]
