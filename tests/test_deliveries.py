"""Later deliveries merged into the store, and continuous publishing, against plain Python."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newsflow.operators import messages as MO
from newsflow.plans import deliveries as jobs
from newsflow.plans import ingest
from newsflow.schemas import ARTICLE_FIELDS, REDELIVERIES
from newsflow.session import new_work_dir
from newsflow.sources.topic import TopicWriter, read_topic, read_topic_stream
from newsflow.streaming import deliveries as D
from tests.conftest import data_dir


def refuse(constant):
    raise ValueError(constant)


def read_article(value):
    """The article in a payload as Python's own parser reads it, or None."""
    try:
        article = json.loads((value or b"").decode(), parse_constant=refuse)
    except ValueError:
        return None
    good = isinstance(article, dict) and set(article) == set(ARTICLE_FIELDS) and isinstance(article["keywords"], str)
    return article if good else None


def first_articles(folder, topic):
    found = {}
    later = sorted(pq.read_table(f"{folder}/news_redeliveries.parquet").to_pylist(), key=lambda r: r["delivered_at"])
    for r in pq.read_table(f"{folder}/news_messages.parquet").to_pylist() + later:
        if r["topic"] == topic and (article := read_article(r["value"])):
            found.setdefault((r["partition"], r["offset"]), article)
    return found


def check(rows, want):
    assert len(rows) == len(want)
    for r in rows:
        for name in ("title", "source", "author", "description", "date_published", "content"):
            value = want[r.partition, r.offset][name]
            assert value is None and r[name] is None or not isinstance(value, str) or r[name] == value


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_first_readable_delivery_counts(spark, folder):
    path = data_dir(folder)
    check(jobs.late_delivery_merge(spark, path).collect(), first_articles(path, "world-news"))


def test_batches_restarts_and_repeated_deliveries_change_nothing(spark):
    path, out = data_dir("sf0.01"), new_work_dir(spark, "test_merge")
    dump = MO.topic_records(ingest.topic_dump(spark, path)).withColumn("delivered", F.lit(D.FIRST))
    D.merge(dump, f"{out}/store", "dump", 0)
    later = spark.read.parquet(f"{path}/news_redeliveries.parquet")
    cut = later.approxQuantile("offset", [0.5], 0)[0]
    middle = later.selectExpr("percentile(unix_micros(delivered_at), 0.5)").first()[0]
    early = F.unix_micros("delivered_at") < middle

    def deliver(rows, checkpoint):
        rows.write.mode("append").parquet(f"{out}/arrived")
        stream = read_topic_stream(spark, "world-news", path=f"{out}/arrived", schema=REDELIVERIES, max_files_per_trigger=1)
        D.start_merge(stream, f"{out}/store", f"{out}/{checkpoint}", available_now=True).awaitTermination()

    # Some early deliveries arrive after the late ones.
    deliver(later.where(early & (F.col("offset") < cut)), "one")
    deliver(later.where(~early).repartition(3), "one")
    deliver(later.where(early & (F.col("offset") >= cut)), "one")
    want = first_articles(path, "world-news")
    check(D.stored_articles(spark, f"{out}/store").collect(), want)
    stored = spark.read.parquet(f"{out}/store/accepted").count()
    deliver(later.limit(0), "two")
    assert spark.read.parquet(f"{out}/store/accepted").count() == stored
    check(D.stored_articles(spark, f"{out}/store").collect(), want)
    assert D.rejected_deliveries(spark, f"{out}/store").where("reason = 'not_json'").count() > 0


def test_pages_are_published_once_as_they_arrive(spark):
    source, folder, out = data_dir("sf0.01"), new_work_dir(spark, "test_pages"), new_work_dir(spark, "test_topic")
    pages = spark.read.parquet(f"{source}/search_responses.parquet")
    spark.read.parquet(f"{source}/search_requests.parquet").write.parquet(f"{folder}/search_requests.parquet")
    for half in (0, 1):
        pages.where(F.col("response_id") % 2 == half).write.mode("append").parquet(f"{folder}/search_responses.parquet")
        got = jobs.stream_publish(spark, folder, out_dir=out)
    # Another publisher fills the same topic, and one batch is written a second time.
    other = TopicWriter("world-news", path=f"{out}/topic")
    other.publish(spark.createDataFrame([("{}",)], "value string"))
    for _ in range(2):
        other.publish_batch(spark.range(40).selectExpr("'{}' as value").repartition(3), 5, 77)
    rows = read_topic(spark, "world-news", path=f"{out}/topic").collect()
    assert len({(r.partition, r.offset) for r in rows}) == len(rows) == got.count() + 41
    want = [json.loads(r.value) for r in ingest.producer_messages(spark, source).collect()] + [{}] * 41
    assert sorted(json.dumps(json.loads(bytes(r.value)), sort_keys=True) for r in rows) == sorted(
        json.dumps(v, sort_keys=True) for v in want)
