"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

#: The five comment fields a pair build reads; the score is stored as text.
COMMENT_FIELDS = ["id", "parent_id", "link_id", "body", "score"]

COMMENT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in COMMENT_FIELDS])

#: A training pair: the cleaned parent text and the cleaned reply text.
PAIR_SCHEMA = T.StructType([
    T.StructField("instruction", T.StringType()),
    T.StructField("response", T.StringType()),
])

MESSAGE = T.StructType([
    T.StructField("role", T.StringType()),
    T.StructField("content", T.StringType()),
])
MESSAGES = T.ArrayType(MESSAGE)

TOKEN_IDS = T.ArrayType(T.IntegerType())
