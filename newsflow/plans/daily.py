"""The whole path of the news, day by day: publish, consume, enrich and store.

A ledger in the output folder holds, for every day that is done, how far its run
consumed the topic. A run takes only what no run before it has consumed, writes
its own partition of the news table, and enters itself in the ledger last. So a
day that is done adds nothing when it is run again, and one that was interrupted
starts over and replaces what it had written.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions import messages as M
from newsflow.operators import articles as A
from newsflow.operators import messages as MO
from newsflow.operators import responses as R
from newsflow.schemas import ENRICHED_FIELDS
from newsflow.session import new_work_dir
from newsflow.sources import catalog, csv_store
from newsflow.sources import tables as T
from newsflow.sources.topic import BATCH_OFFSETS, TopicWriter, read_topic

#: The partition of a topic folder that this job publishes to; each day is a batch of its own.
PARTITION = 0
LEDGER = "day date, partition int, span long, last long"


def _ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(f"{out_dir}/ledger/start")
    return spark.read.schema(LEDGER).option("recursiveFileLookup", "true").parquet(f"{out_dir}/ledger")


def run_day(spark: SparkSession, responses: DataFrame, requests: DataFrame, day: datetime.date, out_dir: str,
            topic: str = MO.DEFAULT_TOPIC, servers: str | None = None) -> bool:
    """Bring the articles fetched on one UTC day into the news table; False if that day is already done.

    ``out_dir`` holds the ledger, the table's files, rejected messages and, without
    a broker at ``servers``, the topic."""
    ledger = _ledger(spark, out_dir)
    if not ledger.where(F.col("day") == F.lit(day)).isEmpty():
        return False
    fetched = responses.where(_utc_day("fetched_at") == F.lit(day))
    messages = R.normalized_response_articles(fetched, requests).select(M.encode_article().alias("value"))
    writer = TopicWriter(topic, servers=servers, path=f"{out_dir}/topic")
    if servers:
        writer.publish(messages)
    else:
        writer.publish_batch(messages, (day - datetime.date(1970, 1, 1)).days, PARTITION)

    # Messages of a span of offsets are published at once, so its last consumed offset tells what is new.
    records = MO.topic_records(read_topic(spark, topic, servers=servers, path=f"{out_dir}/topic"), topic)
    records = records.withColumn("span", F.floor(F.col("offset") / BATCH_OFFSETS))
    done = ledger.groupBy("partition", "span").agg(F.max("last").alias("last"))
    fresh = records.join(done, ["partition", "span"], "left").where("last is null or offset > last").drop("last")
    staged = f"{out_dir}/stage/{day}"
    A.enrich_checked(MO.decode_checked(fresh, keep=("partition", "offset", "span"))).write.mode("overwrite").parquet(staged)
    rows = spark.read.parquet(staged)
    accepted = rows.where(F.col("reason") == "accepted")
    csv_store.write_enriched_csv(accepted, f"{out_dir}/table/day={day}", "overwrite")
    entry = rows.groupBy("partition", "span").agg(F.max("offset").alias("last"))
    # A day without messages is done too.
    days = spark.createDataFrame([(day,)], "day date").join(entry, F.lit(True), "left")
    days.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/ledger/{day}")
    return True


def _utc_day(time: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def daily_ingest(spark: SparkSession, data_dir: str, topic: str = MO.DEFAULT_TOPIC,
                 out_dir: str | None = None, servers: str | None = None) -> DataFrame:
    """Run every day on which pages were fetched, in order, and return the news table with the day of each row."""
    out = out_dir or new_work_dir(spark, "daily_ingest")
    responses, requests = T.search_responses(spark, data_dir), T.search_requests(spark, data_dir)
    days = responses.select(_utc_day("fetched_at").alias("day")).where("day is not null").distinct()
    for row in days.orderBy("day").collect():
        run_day(spark, responses, requests, row.day, out, topic, servers)
    name = catalog.claim_news_table(spark, f"{out}/table", by_day=True)
    return csv_store.blank_nulls(spark.table(name)).select("day", *ENRICHED_FIELDS)
