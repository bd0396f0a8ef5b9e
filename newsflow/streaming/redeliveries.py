"""How long after its first delivery a topic record arrives again.

Every delivery is noted once as a narrow row: the record's key, its time and a
digest of its payload, never the payload itself. A batch of the stream finds its
records' first deliveries in the notes, so there is no limit on how late a copy
may come and no streaming state that grows. Notes of a batch that is run again
after a stop replace those of its first run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsflow.streaming.deliveries import stream_id

KEY = ["topic", "partition", "offset"]
#: ``first`` holds the time and payload digest of the record's first delivery; ``dumped`` marks the first dump.
NOTE = ("topic string, partition int, offset long, delivered_at timestamp, digest string, "
        "first struct<at: timestamp, digest: string>, dumped boolean, again boolean")


def _digest(value: str) -> Column:
    return F.sha2(F.col(value), 256)


def note_first(records: DataFrame, store: str) -> None:
    """Note the records of the first dump, each delivered at its own time."""
    first = F.struct(F.col("timestamp").alias("at"), _digest("value").alias("digest"))
    (records.groupBy(*KEY).agg(F.min(first).alias("first"))
     .select(*KEY, F.col("first.at").alias("delivered_at"), "first.digest", "first",
             F.lit(True).alias("dumped"), F.lit(False).alias("again"))
     .write.mode("overwrite").parquet(f"{store}/source_run=dump/batch=0"))


def _notes(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(f"{NOTE}, source_run string, batch long").parquet(store)


def note(deliveries: DataFrame, store: str, run: str, batch: int) -> None:
    """Note the deliveries of a batch that are not noted yet."""
    new = (deliveries.groupBy(*KEY, "delivered_at").agg(F.min(F.struct(_digest("value").alias("digest"))).alias("d"))
           .select(*KEY, "delivered_at", "d.digest").persist())
    try:
        low, high = new.agg(F.min("offset"), F.max("offset")).first()
        before = (_notes(deliveries.sparkSession, store).where(F.col("offset").between(low, high))
                  .where((F.col("source_run") != run) | (F.col("batch") != batch)))
        fresh = new.join(before.where("not dumped").select(*KEY, "delivered_at"), [*KEY, "delivered_at"], "left_anti")
        # The dump may hold a record by now whose first delivery was a later one before.
        known = before.where("not again").groupBy(*KEY).agg(
            F.min_by("first", F.struct(~F.col("dumped"), "delivered_at")).alias("known"))
        earliest = fresh.groupBy(*KEY).agg(F.min(F.struct(F.col("delivered_at").alias("at"), "digest")).alias("earliest"))
        again = F.col("known").isNotNull() | (F.col("delivered_at") != F.col("earliest.at"))
        (fresh.join(earliest, KEY).join(known, KEY, "left")
         .select(*KEY, "delivered_at", "digest", F.coalesce("known", "earliest").alias("first"),
                 F.lit(False).alias("dumped"), again.alias("again"))
         .write.mode("overwrite").parquet(f"{store}/source_run={run}/batch={batch}"))
    finally:
        new.unpersist()


def start(deliveries: DataFrame, store: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Note a stream of records with ``delivered_at`` that arrive in that order, resuming from the checkpoint."""
    def note_batch(batch: DataFrame, number: int) -> None:
        note(batch, store, stream_id(batch.sparkSession, checkpoint), number)

    stream = deliveries.writeStream.foreachBatch(note_batch).option("checkpointLocation", checkpoint)
    return (stream.trigger(availableNow=True) if available_now else stream).start()


def delays(spark: SparkSession, store: str) -> DataFrame:
    """One row per delivery after a record's first, with its delay in seconds and whether the payload was the same."""
    micros = F.unix_micros("delivered_at") - F.unix_micros("first.at")
    return _notes(spark, store).where("again").select(
        *KEY, "delivered_at", F.col("first.at").alias("first_at"), (micros / 1_000_000).alias("delay_seconds"),
        F.col("digest").eqNullSafe(F.col("first.digest")).alias("same_value"))
