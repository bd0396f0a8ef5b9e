"""Continuous enrichment: topic records in, enriched CSV rows out.

Stateless per record: each record is decoded strictly and enriched once into
a parquet stage (keyed by partition and offset, with the rejected records and
their reason as the quarantine); a second stream appends the accepted rows to
CSV files for the news table. Both sinks are Spark file sinks, exactly-once
across restarts on their checkpoints. Copies of a record are dropped by
a dedupe keyed on the record, whose keys are kept for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsflow.operators import articles as A
from newsflow.operators import messages as MO
from newsflow.schemas import ENRICHED_FIELDS, STAGE
from newsflow.sources import csv_store


def dedupe_records(records: DataFrame) -> DataFrame:
    """Drop every later copy of a record (same topic, partition, offset), however late it comes.

    The state holds one key per record and never expires; keep it in the
    RocksDB state store, which is not bound by memory.
    """
    return records.dropDuplicates(list(MO.RECORD_KEY))


def enriched_stage(records: DataFrame) -> DataFrame:
    """Every record decoded strictly and enriched, with ``status``
    (accepted or rejected), ``reason`` and, for rejected ones, the payload text."""
    checked = MO.decode_checked(dedupe_records(records))
    status = F.when(F.col("reason") == "accepted", F.lit("accepted")).otherwise(F.lit("rejected"))
    return A.enrich_checked(checked).withColumn("status", status)


def start_stage(records: DataFrame, stage_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Stream the enriched records into a parquet stage partitioned by status.

    The ``status=rejected`` part is the quarantine. The file sink's log makes
    the stage exactly-once across restarts.
    """
    writer = (enriched_stage(records).writeStream.outputMode("append").format("parquet")
              .partitionBy("status").option("path", stage_path)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_table_csv(spark, stage_path: str, stage_schema, csv_path: str, checkpoint: str,
                    available_now: bool = False) -> StreamingQuery:
    """Stream the accepted stage rows into CSV files for the news table (the
    ten table columns, a header per file). Reading a file sink's folder as a
    stream sees only its committed files."""
    accepted = (spark.readStream.schema(stage_schema).parquet(stage_path)
                .where(F.col("status") == "accepted").select(*ENRICHED_FIELDS))
    writer = (accepted.writeStream.outputMode("append").format("csv")
              .options(**csv_store.CSV_OPTIONS).option("path", csv_path)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_enrich(spark, records: DataFrame, out_dir: str, available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the stage and table-CSV streams under ``out_dir``.

    Writes ``<out_dir>/stage`` (enriched records and quarantine),
    ``<out_dir>/csv`` and their checkpoints. With ``available_now`` the stage
    stream finishes before the CSV stream starts, so the CSV gets everything
    staged; otherwise both run until stopped.
    """
    stage_df = enriched_stage(records)
    stage = start_stage(records, f"{out_dir}/stage", f"{out_dir}/checkpoint/stage", available_now)
    if available_now:
        stage.awaitTermination()
    table = start_table_csv(spark, f"{out_dir}/stage", stage_df.schema, f"{out_dir}/csv",
                            f"{out_dir}/checkpoint/csv", available_now)
    return stage, table


def read_stage(spark, out_dir: str) -> DataFrame:
    """The accepted, enriched rows of the stage, with partition and offset."""
    return (spark.read.schema(STAGE).parquet(f"{out_dir}/stage").where(F.col("status") == "accepted")
            .select("partition", "offset", *ENRICHED_FIELDS))
