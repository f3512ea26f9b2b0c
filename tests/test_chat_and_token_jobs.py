"""Chat, request, conversation and token-array jobs against their reference SQL."""

from __future__ import annotations

import pytest

from table_folders import tables
from oracle import diff, duck, duck_rows, same_rows, spark_rows
from pairmill.plans import chat_jobs, chat_sql, model_jobs, model_sql

CASES = ([(chat_jobs, chat_sql, n[:-4].lower()) for n in dir(chat_sql) if n.endswith("_SQL")]
         + [(model_jobs, model_sql, n[:-4].lower()) for n in dir(model_sql) if n.endswith("_SQL")])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("jobs,sql,name", CASES, ids=[c[2] for c in CASES])
def test_job_matches_sql(spark, scale, jobs, sql, name):
    root = tables(scale)
    df = getattr(jobs, name)(spark, root)
    got = spark_rows(df)
    want = duck_rows(duck(root), getattr(sql, name.upper() + "_SQL"), df.columns)
    assert same_rows(got, want), diff(got, want)
