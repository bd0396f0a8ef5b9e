"""Continuous publishing: rows of a stream become topic messages as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from newsflow.sources.topic import TopicWriter, publisher_partition


def start_publish(messages: DataFrame, writer: TopicWriter, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Publish the ``value`` of every row of a stream.

    In a topic folder each message stands once, whatever stops and restarts on
    the same checkpoint happen and whoever else publishes there. A message broker
    gets every message too, but may get those of an interrupted batch again."""
    if writer.servers:
        stream = (messages.select("value").writeStream.format("kafka").option("topic", writer.topic)
                  .option("kafka.bootstrap.servers", writer.servers)
                  .option("kafka.compression.type", writer.compression))
    else:
        def publish(batch: DataFrame, number: int) -> None:
            writer.publish_batch(batch, number, publisher_partition(batch.sparkSession, checkpoint))

        stream = messages.writeStream.foreachBatch(publish)
    stream = stream.option("checkpointLocation", checkpoint)
    return (stream.trigger(availableNow=True) if available_now else stream).start()
