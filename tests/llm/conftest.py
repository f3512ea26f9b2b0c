"""Session and helpers for the corpus operators' tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from pairmill.session import build_session, ship_package

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
    # Names that the operators use for results of their own.
    T.StructField("score", T.DoubleType()), T.StructField("kept", T.BooleanType()),
    T.StructField("node", T.StringType()), T.StructField("size", T.StringType()),
])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "pairmill-llm-tests", {"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    ship_package(session)
    yield session


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) or (doc_id, text, source) rows."""
    def make(rows):
        full = [(*row, "web")[:3] + (0.5, True, "x", "y") for row in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return make


#: Made-up texts with every oddity that an operator must survive.
ODD_ROWS = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (None, "a row without an id"), (5, "again and again"),
            (5, "again and again"), (6, "again and again"), (7, "word " * 30_000), (8, "ünïcode 文字 🎉 \x1c\xa0 end")]


@pytest.fixture
def odd(documents):
    return documents(ODD_ROWS)


@pytest.fixture(autouse=True)
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
