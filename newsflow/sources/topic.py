"""The article topic: reading and publishing messages.

With ``servers`` set, reads and writes go through Spark's Kafka connector
(``format('kafka')``). Without a broker, a topic is a folder of parquet
files in the Kafka source's record layout (key, value, topic, partition,
offset, timestamp, timestampType): the same columns, so every downstream
operator is identical. A table dump of the topic is such a folder.

Every publisher writes to a partition of its own, so no offset is given out
twice though publishers know nothing of each other. A partition is a subfolder,
in which each batch has its place: writing a batch again replaces it.
"""

from __future__ import annotations

import datetime
import json
import secrets
import uuid
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsflow.schemas import MESSAGES

# Compression codecs of Kafka producers and their parquet equivalent for the
# folder form of a topic.
KAFKA_COMPRESSION = ("none", "gzip", "snappy", "lz4", "zstd")
PARQUET_CODEC = {"none": "uncompressed", "gzip": "gzip", "snappy": "snappy", "lz4": "lz4", "zstd": "zstd"}


def kafka_options(servers: str, topic: str, starting: str = "earliest",
                  group_id: str | None = None) -> dict[str, str]:
    """Options of the Kafka source for one topic.

    ``starting`` is 'earliest' (replay the topic) or 'latest' (only messages
    produced after the reader starts); ``group_id`` joins a consumer group.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting}
    if group_id:
        opts["kafka.group.id"] = group_id
    return opts


def read_topic(spark: SparkSession, topic: str | None, *, servers: str | None = None,
               path: str | None = None) -> DataFrame:
    """All records of ``topic`` as a batch DataFrame, from the earliest offset.

    ``path`` is a folder (or file) of message-layout parquet. ``topic`` None
    keeps every topic.
    """
    if servers:
        return spark.read.format("kafka").options(**kafka_options(servers, topic)).load()
    df = spark.read.schema(MESSAGES).option("recursiveFileLookup", "true").parquet(path)
    return df if topic is None else df.where(F.col("topic") == topic)


def read_topic_stream(spark: SparkSession, topic: str | None, *, servers: str | None = None,
                      path: str | None = None, schema: StructType = MESSAGES,
                      starting: str = "earliest", group_id: str | None = None,
                      max_files_per_trigger: int | None = None,
                      since: datetime.datetime | None = None, marker: str | None = None) -> DataFrame:
    """Records of ``topic`` as a streaming DataFrame.

    From Kafka it starts at ``starting`` ('earliest' replays the topic,
    'latest' tails it) and may join consumer group ``group_id``. From a folder
    it reads each message file once, in arrival order, ``max_files_per_trigger``
    files per micro-batch; 'latest' then yields only records produced at or
    after the reader starts (record time at or after ``since``, by default
    now), and the checkpoint plays the consumer group's part. A tail that is to
    go on after a stop names a ``marker`` folder beside its checkpoint: it keeps
    the time of the first start, so messages sent meanwhile arrive too. ``schema``
    may add columns to those of a message.
    """
    if servers:
        return (spark.readStream.format("kafka")
                .options(**kafka_options(servers, topic, starting, group_id)).load())
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(path)
    if starting == "latest":
        start = F.lit(since or datetime.datetime.now(datetime.timezone.utc))
        if marker:
            start = F.timestamp_micros(F.lit(first_start(spark, marker)))
        df = df.where(F.col("timestamp") >= start)
    return df if topic is None else df.where(F.col("topic") == topic)


def first_start(spark: SparkSession, marker: str) -> int:
    """The time, in microseconds, at which the reader with this marker folder first started, written there then."""
    now = spark.createDataFrame([(datetime.datetime.now(datetime.timezone.utc),)], "started timestamp")
    now.write.mode("ignore").parquet(marker)
    return spark.read.schema("started timestamp").parquet(marker).select(
        F.unix_micros("started").alias("t")).first()[0]


#: Offsets that one batch of a stream may give out.
BATCH_OFFSETS = 1 << 32


def as_records(messages: DataFrame, topic: str, key: Column | None, partition: int, offset: Column) -> DataFrame:
    """Message rows (``value`` text or bytes, optional ``key``) in record layout."""
    value = F.col("value")
    if dict(messages.dtypes).get("value") != "binary":
        value = F.encode(value, "UTF-8")
    k = F.lit(None).cast("binary") if key is None else key.cast("binary")
    return messages.select(
        k.alias("key"), value.alias("value"), F.lit(topic).alias("topic"), F.lit(partition).alias("partition"),
        offset.alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))


def publisher_partition(spark: SparkSession, checkpoint: str) -> int:
    """The partition of the stream with this checkpoint, from the id that Spark keeps there."""
    stored = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first().value
    return uuid.UUID(json.loads(stored)["id"]).int >> 97


class TopicWriter:
    """Publishes DataFrames of messages to a topic, which can be switched.

    ``servers`` selects a Kafka broker; otherwise ``path`` is the topic folder.
    ``compression`` is the producer codec (none, gzip, snappy, lz4, zstd); it
    changes how messages are stored, never their key or value.
    """

    def __init__(self, topic: str, *, servers: str | None = None, path: str | None = None,
                 compression: str | None = None):
        if not servers and not path:
            raise ValueError("give a Kafka broker (servers) or a topic folder (path)")
        codec = (compression or "none").lower()
        if codec not in KAFKA_COMPRESSION:
            raise ValueError(f"unknown compression {compression!r}")
        self.topic = topic
        self.servers = servers
        self.path = path
        self.compression = codec

    def change_topic(self, topic: str) -> None:
        """Send later messages to ``topic``."""
        self.topic = topic

    def publish(self, messages: DataFrame, key: Column | None = None) -> None:
        """Append one message per row of ``messages`` (a ``value`` column) to the topic."""
        if self.servers:
            out = messages.select((key.cast("binary") if key is not None else F.lit(None).cast("binary"))
                                  .alias("key"), F.col("value"))
            (out.write.format("kafka")
             .option("kafka.bootstrap.servers", self.servers)
             .option("topic", self.topic)
             .option("kafka.compression.type", self.compression)
             .save())
            return
        while True:
            partition = secrets.randbits(31)
            try:
                self._write(as_records(messages, self.topic, key, partition, F.monotonically_increasing_id()),
                            partition, 0, "errorifexists")
                return
            except AnalysisException as error:
                if error.getCondition() != "PATH_ALREADY_EXISTS":
                    raise

    def publish_batch(self, messages: DataFrame, batch: int, partition: int) -> None:
        """Publish a stream's batch to a topic folder; the same batch again takes its own place.

        Offsets are counted on from task to task, within the batch's own range."""
        place = F.monotonically_increasing_id()
        rows = messages.select("value", F.shiftright(place, 33).cast("int").alias("task"),
                               place.bitwiseAND(F.lit((1 << 33) - 1)).alias("index")).persist()
        try:
            counts = {r["task"]: r["count"] for r in rows.groupBy("task").count().collect()}
            starts = [0, *accumulate(counts.get(task, 0) for task in range(max(counts, default=0) + 1))]
            if starts[-1] > BATCH_OFFSETS:
                raise ValueError(f"a batch of {starts[-1]} messages has no room for its offsets: take fewer files a batch")
            offset = F.get(F.lit(starts), F.col("task")) + F.col("index") + batch * BATCH_OFFSETS
            self._write(as_records(rows, self.topic, None, partition, offset.cast("long")), partition, batch, "overwrite")
        finally:
            rows.unpersist()

    def _write(self, records: DataFrame, partition: int, batch: int, mode: str) -> None:
        (records.write.mode(mode).option("compression", PARQUET_CODEC[self.compression])
         .parquet(f"{self.path.rstrip('/')}/{partition}/{batch}"))
