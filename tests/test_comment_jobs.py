"""Every comment and pair job against its reference SQL, over the shared test tables."""

from __future__ import annotations

import pytest

from table_folders import tables
from oracle import diff, duck, duck_rows, same_rows, spark_rows
from pairmill.plans import comment_jobs, comment_sql

NAMES = sorted(n[:-4].lower() for n in dir(comment_sql) if n.endswith("_SQL"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, scale, name):
    root = tables(scale)
    df = getattr(comment_jobs, name)(spark, root)
    got = spark_rows(df)
    want = duck_rows(duck(root), getattr(comment_sql, name.upper() + "_SQL"), df.columns)
    assert same_rows(got, want), diff(got, want)


def test_flagship_schema(spark):
    df = comment_jobs.build_pair_dataset(spark, tables("sf0.001"))
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("instruction", "string"), ("response", "string"), ("split", "string")]
    assert df.count() > 0
