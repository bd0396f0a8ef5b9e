"""Watermarks, late data, output modes and restart on made-up messages.

Times are seconds after 2024-01-01T00:00:00Z. Each run adds one file to the
topic folder and runs the query to completion on the same checkpoint.
"""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from newsflow.sources.topic import read_topic_stream

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
RUNS = [
    [(1, "a"), (24, "a"), (25, "b"), (29, None)],
    [(30, "a"), (62, "b")],
    [(3, "a"), (61, "b")],
    [(200, "z")],
]
UPDATE = [
    {(0, "a", 2), (25, "b", 1), (25, None, 1)},
    {(25, "a", 1), (50, "b", 1)},
    {(50, "b", 2)},
    {(200, "z", 1)},
]
APPEND = [set(), {(0, "a", 2), (0, "b", 1), (0, None, 1), (30, "a", 1)}, set(), {(60, "b", 2)}]

SCHEMA = ("key binary, value binary, topic string, partition int, offset long, "
          "timestamp timestamp, timestampType int")


def message(source):
    if source is None:
        return b"oops"
    return json.dumps({"keywords": "k", "title": "t", "source": source, "author": None,
                       "description": "d", "date_published": None, "content": "c"}).encode()


def secs(ts):
    return int((ts.replace(tzinfo=dt.timezone.utc) - T0.replace(tzinfo=dt.timezone.utc)).total_seconds())


def test_stream_enrich_matches_batch_across_restarts(spark):
    from pyspark.sql import functions as F

    from newsflow.operators import articles as A
    from newsflow.operators import messages as MO
    from newsflow.sources import csv_store, tables
    from newsflow.streaming import enrich as SE
    from tests.conftest import data_dir

    dump = tables.news_messages(spark, data_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out = os.path.join(root, "topic"), os.path.join(root, "out")
    # Three deliveries; every record of the middle one is delivered again in
    # the last, as a producer retry of a stored copy would be.
    parts = [dump.where(F.col("offset") % 3 == k) for k in range(3)]
    parts[2] = parts[2].unionByName(parts[1])
    for part in parts:
        part.write.mode("append").parquet(src)
        _, table = SE.run_enrich(spark, read_topic_stream(spark, "world-news", path=src), out)
        table.awaitTermination()
    accepted, _ = MO.decode_strict(MO.topic_records(dump))
    want = A.enrich_decoded(accepted)
    assert sorted(SE.read_stage(spark, out).collect()) == sorted(want.collect())
    got_csv = sorted(tuple(r) for r in csv_store.read_enriched_csv(spark, os.path.join(out, "csv")).collect())
    want_csv = sorted(tuple(r) for r in csv_store.blank_nulls(want.drop("partition", "offset")).collect())
    assert got_csv == want_csv
