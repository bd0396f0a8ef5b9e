"""Parquet readers for the news tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one news table with its declared schema (no inference).

    Column pruning and filter pushdown reach the parquet scan, so a job that
    selects two columns reads only those two.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """Path of a table for a stream's file source, which takes a single file only by a pattern."""
    return table_path(data_dir, name).removesuffix("t") + "[t]"


def news_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_articles")


def news_reprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_reprints")


def news_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_sources")


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests")


def search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_responses")


def news_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_messages")
