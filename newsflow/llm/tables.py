"""Parquet readers of the training-data tables and written intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.session import new_work_dir
from newsflow.sources.tables import table_path


#: Whole texts are long: ten thousand of them, Spark's usual batch, take many times this much memory in each task.
BATCH_BYTES = 1 << 22


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table by name. From then on, the session sends rows to Python in batches of about BATCH_BYTES at most."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, job: str) -> DataFrame:
    """The table as stored once in the cluster's shared folder: later steps read it
    instead of repeating the work, also after executors are lost."""
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
