"""Jobs that keep the topic and the stored articles up to date as data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions import messages as M
from newsflow.operators import messages as MO
from newsflow.operators import responses as R
from newsflow.plans.ingest import topic_dump
from newsflow.schemas import REDELIVERIES, SEARCH_RESPONSES
from newsflow.session import new_work_dir
from newsflow.sources import tables as T
from newsflow.sources.topic import TopicWriter, read_topic, read_topic_stream
from newsflow.streaming import deliveries as D
from newsflow.streaming import redeliveries
from newsflow.streaming.publish import start_publish


def late_delivery_merge(spark: SparkSession, data_dir: str, topic: str = MO.DEFAULT_TOPIC,
                        out_dir: str | None = None) -> DataFrame:
    """Store the topic's articles, then merge later deliveries in: each record once, by its first readable delivery.

    The store and the checkpoint lie in ``out_dir``; give the same folder again to go on from there."""
    out = out_dir or new_work_dir(spark, "late_delivery_merge")
    D.merge(MO.topic_records(topic_dump(spark, data_dir, topic), topic).withColumn("delivered", F.lit(D.FIRST)),
            f"{out}/store", "dump", 0)
    later = read_topic_stream(spark, topic, path=T.stream_path(data_dir, "news_redeliveries"), schema=REDELIVERIES)
    D.start_merge(later, f"{out}/store", f"{out}/checkpoint", available_now=True).awaitTermination()
    return D.stored_articles(spark, f"{out}/store")


def redelivery_delays(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How long after its first delivery each topic record arrived again, and whether its payload was the same.

    The store and the checkpoint lie in ``out_dir``; give the same folder again to go on from there."""
    out = out_dir or new_work_dir(spark, "redelivery_delays")
    redeliveries.note_first(T.news_messages(spark, data_dir), f"{out}/store")
    later = spark.readStream.schema(REDELIVERIES).parquet(T.stream_path(data_dir, "news_redeliveries"))
    redeliveries.start(later, f"{out}/store", f"{out}/checkpoint", available_now=True).awaitTermination()
    return redeliveries.delays(spark, f"{out}/store")


def stream_publish(spark: SparkSession, data_dir: str, topic: str = MO.DEFAULT_TOPIC,
                   out_dir: str | None = None, servers: str | None = None) -> DataFrame:
    """Publish the articles of search result pages as the pages arrive; returns what a reader of the topic gets.

    Messages go to the broker at ``servers``, else to the topic folder in
    ``out_dir``, which also holds the checkpoint."""
    out = out_dir or new_work_dir(spark, "stream_publish")
    pages = spark.readStream.schema(SEARCH_RESPONSES).parquet(T.stream_path(data_dir, "search_responses"))
    articles = R.normalized_response_articles(pages, T.search_requests(spark, data_dir))
    writer = TopicWriter(topic, servers=servers, path=f"{out}/topic")
    start_publish(articles.select(M.encode_article().alias("value")), writer, f"{out}/checkpoint",
                  available_now=True).awaitTermination()
    got = read_topic(spark, topic, servers=servers, path=f"{out}/topic")
    return got.select("topic", "partition", "offset", "key", F.col("value").cast("string").alias("value"))
