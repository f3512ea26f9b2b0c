"""The whole pipeline and its stages on small tables with every oddity."""

from __future__ import annotations

import random
from zlib import crc32

import pytest

import corpus_pipeline
from pairmill.llm import jobs
from pairmill.llm.tables import labelled_sample
from pairmill.session import written
from pairmill.session import fresh_dir

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def folder(spark, documents):
    """Made-up documents: prose of two sources, copies of it, insults and menus, with their labels."""
    draw = random.Random(6)
    words = [f"word{i}" for i in range(3000)]

    def prose(n=90):
        return ". ".join(" ".join(draw.choice(words) for _ in range(15)).capitalize() for _ in range(n // 15)) + "."

    clean = [(i, prose(), "web" if i % 3 else "books") for i in range(120)]
    copies = [(200 + i, clean[5][1] + (f" Edited{i}." if i % 2 else ""), "web") for i in range(12)]
    toxic = [(300 + i, prose(30) + " you stupid worthless idiot, shut up " * 3 + prose(30), "web") for i in range(60)]
    menus = [(400 + i, "\n".join(draw.choice(["Home | About | Login", "Share | Tweet", "Cookies | Terms"]) for _ in range(30)), "web")
             for i in range(60)]
    odd = [(900, None, "web"), (901, "", None), (None, prose(), "web"), (902, clean[9][1] * 40, "books"), clean[7], clean[7]]
    path = fresh_dir(spark, "tables")
    documents(clean + copies + toxic + menus + odd).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 300), int(300 <= i < 400)) for i, *_ in clean + toxic + menus] + [(5, 1, 0), (None, 1, 1), (901, None, None)]
    spark.createDataFrame(labels, LABELS).write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_takes_what_the_one_before_kept(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = written(stage(spark, docs, folder), "stage")
        assert result.columns == docs.columns
        assert {row.text for row in result.select("text").collect()} <= {row.text for row in docs.select("text").collect()}
        docs, kept[name] = result, [row.doc_id for row in result.collect()]
    clean = set(range(120))
    assert not {i for i in kept["toxicity"] if i and 300 <= i < 400} and len(clean & set(kept["toxicity"])) > 115
    assert not {i for i in kept["quality rules"] if i and 400 <= i < 500} and len(clean & set(kept["quality rules"])) > 110
    assert {900, 901} & set(kept["quality rules"]) == set()
    assert not {i for i in kept["near duplicates"] if i and 200 <= i < 300} and kept["near duplicates"].count(7) == 1
    assert set(kept["source mix"]) <= set(kept["near duplicates"])
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert len(tokens) == docs.count() and all(row.n_tokens * 4 == len(row.ids) for row in tokens)


def test_pipeline_runs_whole_and_on_nothing(spark, folder):
    rows = corpus_pipeline.run(spark, folder)
    assert rows.columns == ["doc_id", "source", "n_tokens", "ids"] and rows.count() > 60
    empty = fresh_dir(spark, "tables")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
    for job in (jobs.shard_documents, jobs.label_lines, jobs.score_toxicity, jobs.encode_bytes, jobs.count_tokens):
        assert job(spark, empty).count() == 0


def test_held_out_documents_are_a_fixed_third(spark):
    rows = spark.range(3000).withColumnRenamed("id", "doc_id").select("doc_id", jobs.held_out().alias("held_out")).collect()
    assert all(row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows)
    assert 900 < sum(row.held_out for row in rows) < 1100


def test_a_repeated_id_gives_one_labelled_text(spark, documents):
    docs = documents([(1, "b"), (1, "a"), (2, None), (3, "c")])
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0), (2, 0, 0), (3, None, 0)], LABELS)
    rows = labelled_sample(docs, labels, "quality", 10).orderBy("text").collect()
    assert [(row.text, row.label) for row in rows] == [("", 0.0), ("a", 1.0)]
