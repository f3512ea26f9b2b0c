"""Pair-file validation against Python's json module, and the JSON-lines sink round trip."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from table_folders import tables
from pairmill.operators import ranking
from pairmill.session import fresh_dir
from pairmill.sources import pair_files
from pairmill.sources.tables import read_table


def python_reason(line):
    text = line[1:] if line.startswith("﻿") else line
    text = text.strip(" \t\n\r\x0b\x0c")
    if text == "":
        return "blank", None, None
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json", None, None
    if not isinstance(obj, dict):
        return "not_json", None, None
    if "instruction" not in obj or "response" not in obj:
        return "missing_field", None, None
    if not isinstance(obj["instruction"], str) or not isinstance(obj["response"], str):
        return "wrong_type", None, None
    return None, obj["instruction"], obj["response"]


# Made-up lines for the test: a byte-order mark, padding and a carriage return,
# truncated JSON, trailing text, arrays, missing and mistyped fields, escapes.
ODD_LINES = [
    '﻿{"instruction": "a", "response": "b"}',
    '  {"response": "b", "instruction": "a", "extra": [1, 2]}\r',
    '{"instruction": "a", "response": "b"',
    '{"instruction": "a", "response": "b"} trailing',
    '[{"instruction": "a", "response": "b"}]',
    '{"instruction": "a"}',
    '{"instruction": 5, "response": "b"}',
    '{"instruction": null, "response": "b"}',
    '{"instruction": "caf\\u00e9 \\"q\\"\\n", "response": "\\ud83d\\ude00"}',
    "   ",
    "",
    "null",
    '"just a string"',
]


def test_validation_matches_python_on_made_up_lines(spark):
    df = spark.createDataFrame([("f/train.jsonl", i + 1, line) for i, line in enumerate(ODD_LINES)],
                               "file string, line_no bigint, line string")
    got = {r["line_no"]: (r["reason"], r["instruction"], r["response"])
           for r in pair_files.parse_pair_lines(df).collect()}
    assert got == {i + 1: python_reason(line) for i, line in enumerate(ODD_LINES)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validation_matches_python_on_tables(spark, scale):
    lines = read_table(spark, tables(scale), "pair_lines")
    for r in pair_files.parse_pair_lines(lines).collect():
        assert (r["reason"], r["instruction"], r["response"]) == python_reason(r["line"]), r["line"][:200]


def test_load_and_quarantine_partition_the_lines(spark):
    lines = read_table(spark, tables("odd"), "pair_lines")
    good = pair_files.load_pair_lines(lines).select("file", "line_no")
    bad = pair_files.quarantine_pair_lines(lines).select("file", "line_no")
    assert good.count() + bad.count() == lines.count()
    assert good.join(bad, ["file", "line_no"]).count() == 0


def test_jsonl_round_trip_keeps_values_and_rank_order(spark):
    # Made-up pairs for the test, with non-ASCII text, quotes, newlines and an empty string.
    rows = [("héllo \"x\"\n", "wörld\t😀"), ("[link]", ""), ("a", "b"), ("b", "a")] + [
        (f"q{i}", f"r{i}") for i in range(40)]
    pairs = spark.createDataFrame(rows, "instruction string, response string")
    ranked = ranking.shuffle_rank_pairs(pairs, seed=7)
    split = ranking.split_train_val(ranked, 0.05)
    out = fresh_dir(spark, "roundtrip")
    pair_files.write_pairs_jsonl(split, out)
    back = pair_files.read_pairs_jsonl(spark, out)
    assert sorted(map(tuple, back.select("instruction", "response", "split").collect())) == sorted(
        map(tuple, split.select("instruction", "response", "split").collect()))
    # Within each split folder, files in name order hold lines in rank order.
    folder = pair_files.latest_build(spark, out)
    with_file = (spark.read.schema(pair_files.PAIR_FILE_SCHEMA).json(folder)
                 .withColumn("f", F.input_file_name()))
    ranks = dict(((r["instruction"], r["response"]), r["rank"]) for r in split.collect())
    for name in ("train", "val"):
        seq = [ranks[(r["instruction"], r["response"])] for r in
               with_file.where(F.col("split") == name).collect()]
        assert seq == sorted(seq)


def test_new_build_replaces_old_for_readers(spark):
    out = fresh_dir(spark, "replace")
    one = spark.createDataFrame([("a", "b", 1, "val")], "instruction string, response string, rank bigint, split string")
    two = spark.createDataFrame([("c", "d", 1, "val"), ("e", "f", 2, "train")],
                                "instruction string, response string, rank bigint, split string")
    pair_files.write_pairs_jsonl(one, out)
    pair_files.write_pairs_jsonl(two, out)
    assert sorted(map(tuple, pair_files.read_pairs_jsonl(spark, out).collect())) == [
        ("train", "e", "f"), ("val", "c", "d")]


def test_large_builds_write_several_files_in_rank_order(spark):
    # Made-up pairs for the test.
    pairs = spark.createDataFrame([(f"q{i}", f"r{i}") for i in range(120)], "instruction string, response string")
    split = ranking.split_train_val(ranking.shuffle_rank_pairs(pairs, seed=3), 0.2)
    out = fresh_dir(spark, "many-files")
    folder = pair_files.write_pairs_jsonl(split, out, rows_per_file=15)
    ranks = dict(((r["instruction"], r["response"]), r["rank"]) for r in split.collect())
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    for name in ("train", "val"):
        files = sorted(f for f in os.listdir(os.path.join(local, f"split={name}")) if f.endswith(".json"))
        seq = []
        for f in files:
            with open(os.path.join(local, f"split={name}", f), encoding="utf-8") as fh:
                seq += [ranks[(o["instruction"], o["response"])] for o in map(json.loads, fh)]
        assert seq == sorted(seq)
        if name == "train":
            assert len(files) > 1
    assert sorted(map(tuple, pair_files.read_pairs_jsonl(spark, out).select("instruction", "response").collect())) \
        == sorted(map(tuple, pairs.collect()))


def test_text_after_the_object_and_repeated_keys(spark):
    # Made-up lines: the first five hold more than one JSON value, the last two are valid.
    bad = ['{"instruction":"a","response":"b"}] junk', '{"instruction":"a","response":"b"} junk',
           '{"instruction":"a","response":"b"}} junk', '{"instruction":"a","response":"b"},{"x":1}',
           '{"instruction":"a","response":"b"},"w":{}']
    good = ['{"instruction":"a","response":"b","extra":1,"extra":2}', '{"response":"b","instruction":"a"}']
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(bad + good)], "file string, line_no long, line string")
    rows = pair_files.parse_pair_lines(lines).orderBy("line_no").collect()
    assert [r["reason"] for r in rows] == ["not_json"] * len(bad) + [None] * len(good)
    assert [(r["instruction"], r["response"]) for r in rows[len(bad):]] == [("a", "b")] * len(good)


def test_each_line_is_parsed_twice_at_most(spark):
    lines = spark.createDataFrame([("f", 1, "{}")], "file string, line_no long, line string")
    plan = pair_files.load_pair_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") + plan.count("parse_json") <= 2
