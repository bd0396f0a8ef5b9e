"""Publishing: message payloads against a plain-Python computation, and the
topic writer's keys, compression and topic switching."""

import json
import os
import re
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from newsflow.plans import ingest
from newsflow.sources.topic import TopicWriter, read_topic
from tests.conftest import data_dir


def py_clean(text):
    # Python's str.split() splits on the same white-space set as the cleaner.
    return re.sub(r"[^a-z0-9 ]", "", " ".join((text or "").lower().split()))


def test_producer_messages_match_python(spark):
    folder = data_dir("sf0.01")
    requests = {r["request_id"]: r["keywords"]
                for r in pq.read_table(f"{folder}/search_requests.parquet").to_pylist()}
    want = {}
    for resp in pq.read_table(f"{folder}/search_responses.parquet").to_pylist():
        for pos, a in enumerate(resp["articles"] or [], start=1):
            src = a["source"]
            want[(resp["response_id"], pos)] = {
                "keywords": py_clean(py_clean(requests.get(resp["request_id"]))),
                "title": py_clean(a["title"]), "source": src["name"] if src else None,
                "author": a["author"], "description": py_clean(a["description"]),
                "date_published": a["publishedAt"], "content": py_clean(a["content"])}
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = ingest.producer_publish(spark, folder, out_dir=os.path.join(out, "topic")).collect()
    assert len(got) == len(want)
    for r in got:
        assert r.topic == "world-news" and r.key is None
        assert json.loads(r.value) == want[(r.response_id, r.position)]
    published = read_topic(spark, "world-news", path=os.path.join(out, "topic"))
    assert published.count() == len(want)


def test_topic_writer_keys_compression_and_switch(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.createDataFrame([('{"a": 1}', "s1"), ('{"b": "\u00e9"}', None)], "value string, slug string")
    writer = TopicWriter("world-news", path=root, compression="gzip")
    writer.publish(rows, key=F.encode("slug", "UTF-8"))
    writer.change_topic("science-desk")
    writer.publish(rows)
    for codec in ("zstd", "none", "snappy"):
        TopicWriter("codec-" + codec, path=root, compression=codec).publish(rows)
    world = read_topic(spark, "world-news", path=root).collect()
    got = {(bytes(r.key) if r.key is not None else None, bytes(r.value).decode()) for r in world}
    assert got == {(b"s1", '{"a": 1}'), (None, '{"b": "\u00e9"}')}
    assert read_topic(spark, "science-desk", path=root).where(F.col("key").isNotNull()).count() == 0
    for codec in ("zstd", "none", "snappy"):
        assert read_topic(spark, "codec-" + codec, path=root).count() == 2


def test_topic_publish_job_reads_back_values(spark):
    folder = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = ingest.topic_publish(spark, folder, key_by_source=True, compression="lz4",
                               out_dir=os.path.join(root, "t"))
    rows = got.collect()
    assert len(rows) == pq.read_table(f"{folder}/news_articles.parquet").num_rows
    ids = {r["source"]["id"] if r["source"] else None
           for r in pq.read_table(f"{folder}/news_articles.parquet").to_pylist()}
    assert {bytes(r.key).decode() if r.key is not None else None for r in rows} <= ids
    assert all(set(json.loads(r.value)) == {"keywords", "title", "source", "author", "description",
                                            "date_published", "content"} for r in rows)


def test_folder_tail_yields_only_messages_after_start(spark):
    import datetime as dt

    from newsflow.sources.topic import read_topic_stream
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    topic, sink = os.path.join(root, "topic"), os.path.join(root, "got")
    old = spark.createDataFrame([('{"old": 1}',), ('{"old": 2}',)], "value string")
    TopicWriter("world-news", path=topic).publish(old)
    start = dt.datetime.now(dt.timezone.utc)
    tail = read_topic_stream(spark, "world-news", path=topic, starting="latest", since=start)
    q = (tail.select(F.col("value").cast("string").alias("v")).writeStream.format("parquet")
         .option("path", sink).option("checkpointLocation", os.path.join(root, "ck"))
         .trigger(processingTime="1 second").start())
    try:
        q.processAllAvailable()
        new = spark.createDataFrame([('{"new": 1}',)], "value string")
        TopicWriter("world-news", path=topic).publish(new)
        q.processAllAvailable()
    finally:
        q.stop()
    assert [r.v for r in spark.read.parquet(sink).collect()] == ['{"new": 1}']
