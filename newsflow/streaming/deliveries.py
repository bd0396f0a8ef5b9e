"""Late deliveries of topic records, merged into a store of articles.

A record may be delivered many times, seconds or days apart, and be unreadable
at first. Its first accepted delivery is stored; all others change nothing. The
store itself remembers what it holds, so no streaming state grows with it: a
batch looks up its own records among the stored keys, within its range of
offsets, which the files' statistics narrow down to a few.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from newsflow.operators import articles as A
from newsflow.operators import messages as MO
from newsflow.schemas import ENRICHED, ENRICHED_FIELDS, STAGE

KEY = ("partition", "offset")
#: Rank of the records that were there before any delivery.
FIRST = -(1 << 62)

STORED = StructType([STAGE["partition"], STAGE["offset"], StructField("delivered", LongType()), *ENRICHED.fields,
                     StructField("source_run", StringType()), StructField("batch", LongType())])


def merge(deliveries: DataFrame, store: str, run: str, batch: int) -> None:
    """Add the records of one topic that the store lacks; merging the same batch again replaces it.

    ``deliveries`` are message records with ``delivered``, which ranks them in
    time. A delivery that arrives after its batch's turn, yet was sent before the
    stored one, is added too and then counts. Rejected deliveries go to the
    quarantine with their reason."""
    spark = deliveries.sparkSession
    rows = A.enrich_checked(MO.decode_checked(deliveries, keep=(*KEY, "delivered"))).persist()
    try:
        place = f"source_run={run}/batch={batch}"
        (rows.where(F.col("reason") != "accepted").select(*KEY, "delivered", "reason", "value_text")
         .write.mode("overwrite").parquet(f"{store}/rejected/{place}"))
        accepted = rows.where(F.col("reason") == "accepted").select(*KEY, "delivered", *ENRICHED_FIELDS)
        first = Window.partitionBy(*KEY).orderBy("delivered")
        accepted = accepted.withColumn("turn", F.row_number().over(first)).where("turn = 1").drop("turn")
        low, high = accepted.agg(F.min("offset"), F.max("offset")).first()
        if low is not None:
            there = (_stored(spark, store).where(F.col("offset").between(low, high))
                     .where((F.col("source_run") != run) | (F.col("batch") != batch))
                     .groupBy(*KEY).agg(F.min("delivered").alias("held")))
            accepted = (accepted.join(there, list(KEY), "left")
                        .where(F.col("held").isNull() | (F.col("delivered") < F.col("held"))).drop("held"))
        accepted.write.mode("overwrite").parquet(f"{store}/accepted/{place}")
    finally:
        rows.unpersist()


def _stored(spark: SparkSession, store: str) -> DataFrame:
    # An empty folder of another batch makes the path exist before the first one is stored.
    empty = spark.createDataFrame([], StructType([f for f in STORED.fields if f.name not in ("source_run", "batch")]))
    empty.write.mode("ignore").parquet(f"{store}/accepted/source_run=none/batch=0")
    return spark.read.schema(STORED).parquet(f"{store}/accepted")


def stored_articles(spark: SparkSession, store: str) -> DataFrame:
    """The stored articles, one row per record."""
    first = Window.partitionBy(*KEY).orderBy("delivered")
    return (_stored(spark, store).withColumn("turn", F.row_number().over(first)).where("turn = 1")
            .select(*KEY, *ENRICHED_FIELDS))


def rejected_deliveries(spark: SparkSession, store: str) -> DataFrame:
    """The deliveries that could not be read, with the reason and their text."""
    return spark.read.parquet(f"{store}/rejected").select(*KEY, "reason", "value_text")


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark keeps in a stream's checkpoint; it tells the batches of several streams apart."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first().value)["id"]


def start_merge(deliveries: DataFrame, store: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Merge a stream of records with ``delivered_at`` into the store, resuming from the checkpoint."""
    def merge_batch(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        merge(batch.withColumn("delivered", F.unix_micros("delivered_at")), store, stream_id(spark, checkpoint), number)

    stream = deliveries.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    return (stream.trigger(availableNow=True) if available_now else stream).start()
