"""Waiting times from two streams: outputs before their request, late ones, and replays."""

from __future__ import annotations

import datetime

from pairmill.session import fresh_dir
from pairmill.streaming import latency


def test_waits_do_not_depend_on_arrival(spark):
    # Made-up requests and outputs.
    day = datetime.datetime(2023, 5, 1)
    at = {name: day + datetime.timedelta(seconds=s) for name, s in
          {"a": 10, "b": 3599, "c": 3600, "d": 9000}.items()}
    requests = [[(1, at["a"]), (3, at["c"])], [(2, at["b"]), (4, at["d"])]]
    later = datetime.timedelta(seconds=2.5)
    outputs = [[(2, 1, [5, 6], at["b"] + later), (1, 1, [5, 6], at["a"] + 4 * later), (9, 1, [5], at["a"])],
               [(1, 1, [5, 6], at["a"] + 2 * later), (3, 2, [5], at["c"] + later), (4, 0, None, at["d"] + later)]]
    landing, table, ckpt = [fresh_dir(spark, "landing") for _ in range(2)], fresh_dir(spark, "latency"), fresh_dir(spark, "ckpt")
    for asked, answered in zip(requests, outputs):
        spark.createDataFrame(asked, latency.REQUEST_SCHEMA).write.mode("append").parquet(landing[0])
        spark.createDataFrame(answered, latency.OUTPUT_SCHEMA).write.mode("append").parquet(landing[1])
        latency.start_matching(spark, *landing, table, ckpt).awaitTermination()
    want = [(day, 2, 2, 3.75, 5.0), (day + datetime.timedelta(hours=1), 1, 0, None, None),
            (day + datetime.timedelta(hours=2), 1, 0, None, None)]
    assert sorted(map(tuple, latency.hourly_latency(spark, table).collect())) == want
    # A new checkpoint reads every file again.
    latency.start_matching(spark, *landing, table, fresh_dir(spark, "ckpt")).awaitTermination()
    assert sorted(map(tuple, latency.hourly_latency(spark, table).collect())) == want
