"""Ingest jobs: publish articles to the topic, consume the topic into
enriched CSV files, and load those files into the news catalog table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions import duck_sql as Q
from newsflow.functions import messages as M
from newsflow.operators import articles as A
from newsflow.operators import messages as MO
from newsflow.operators import responses as R
from newsflow.operators import search as S
from newsflow.schemas import ENRICHED_FIELDS, STAGE
from newsflow.session import new_work_dir
from newsflow.sources import catalog, csv_store
from newsflow.sources import tables as T
from newsflow.sources.topic import TopicWriter, read_topic


def topic_dump(spark: SparkSession, data_dir: str, topic: str | None = MO.DEFAULT_TOPIC,
               servers: str | None = None) -> DataFrame:
    """All records of the article topic, copies included: from the broker at ``servers``, else the stored dump."""
    return read_topic(spark, topic, servers=servers, path=T.table_path(data_dir, "news_messages"))


def producer_messages(spark: SparkSession, data_dir: str, topic: str = MO.DEFAULT_TOPIC) -> DataFrame:
    """One JSON article message per element of every stored response page,
    stamped with its search's keywords (cleaned twice)."""
    normalized = R.normalized_response_articles(T.search_responses(spark, data_dir),
                                                T.search_requests(spark, data_dir))
    return normalized.select("response_id", "position", F.lit(topic).alias("topic"),
                             F.lit(None).cast("binary").alias("key"), M.encode_article().alias("value"))


def producer_publish(spark: SparkSession, data_dir: str, topic: str = MO.DEFAULT_TOPIC,
                     out_dir: str | None = None) -> DataFrame:
    """Publish every stored search result page as article messages.

    Messages go to the topic folder ``out_dir`` (a fresh folder under the
    checkpoint root by default). Returns the published rows with their
    response and position.
    """
    msgs = producer_messages(spark, data_dir, topic)
    TopicWriter(topic, path=out_dir or new_work_dir(spark, "producer_publish")).publish(msgs)
    return msgs


def search_messages(spark: SparkSession, data_dir: str, keywords: str | None = "halvern",
                    language: str | None = "en", sources: str | None = None,
                    date_from: str | None = None, date_to: str | None = None,
                    topic: str = MO.DEFAULT_TOPIC) -> DataFrame:
    """The article messages of one corpus search: every hit, normalised."""
    hits = S.article_search(T.news_articles(spark, data_dir), T.news_sources(spark, data_dir),
                            keywords, language, sources, date_from, date_to)
    normalized = A.normalize_articles(hits, keywords)
    return normalized.select("article_id", F.lit(topic).alias("topic"),
                             F.lit(None).cast("binary").alias("key"), M.encode_article().alias("value"))


def search_publish(spark: SparkSession, data_dir: str, keywords: str | None = "halvern",
                   language: str | None = "en", sources: str | None = None,
                   date_from: str | None = None, date_to: str | None = None,
                   topic: str = MO.DEFAULT_TOPIC, out_dir: str | None = None) -> DataFrame:
    """Search the corpus once and publish every hit as an article message."""
    msgs = search_messages(spark, data_dir, keywords, language, sources, date_from, date_to, topic)
    TopicWriter(topic, path=out_dir or new_work_dir(spark, "search_publish")).publish(msgs)
    return msgs


def topic_publish(spark: SparkSession, data_dir: str, topic: str = MO.DEFAULT_TOPIC,
                  key_by_source: bool = False, compression: str | None = None,
                  keywords: str = A.DEFAULT_KEYWORDS, out_dir: str | None = None) -> DataFrame:
    """Publish encoded corpus articles and read back what a topic reader gets.

    With ``key_by_source`` the message key is the source slug as UTF-8.
    """
    slug_key = F.encode(F.col("source.id"), "UTF-8").alias("slug_key")
    normalized = A.normalize_articles(T.news_articles(spark, data_dir), keywords, keep=(slug_key,))
    msgs = normalized.select(M.encode_article().alias("value"), "slug_key")
    path = out_dir or new_work_dir(spark, "topic_publish")
    writer = TopicWriter(topic, path=path, compression=compression)
    writer.publish(msgs, key=F.col("slug_key") if key_by_source else None)
    got = read_topic(spark, topic, path=path)
    return got.select("topic", "key", F.col("value").cast("string").alias("value"))


def consume_to_csv(spark: SparkSession, records: DataFrame, out_dir: str, mode: str = "create",
                   fail_on_reject: bool = False, compression: str = "none") -> DataFrame:
    """Decode records strictly, enrich the accepted ones and write them as CSV.

    One pass over the records parses, validates and enriches them into a
    parquet stage, ``<out_dir>/stage/status=accepted|rejected/run=...``; the rejected
    part is the quarantine (reason and payload text). The CSV folder
    ``<out_dir>/csv`` (ten table columns, header per file) is then written
    from the accepted part, so payloads are parsed once. With
    ``fail_on_reject`` the job stops at the first rejected record instead.
    ``mode`` (create, append, overwrite) applies to both folders; the CSV files
    are written with ``compression``. Writes to the
    CSV folder, and returns, the accepted rows of this run alone.
    """
    checked = MO.decode_checked(records, fail_on_reject=fail_on_reject)
    status = F.when(F.col("reason") == "accepted", F.lit("accepted")).otherwise(F.lit("rejected"))
    run = f"run-{uuid.uuid4().hex}"
    staged = A.enrich_checked(checked).withColumn("status", status).withColumn("run", F.lit(run))
    stage = f"{out_dir}/stage"
    staged.write.mode(csv_store.save_mode(mode)).partitionBy("status", "run").option("compression", "zstd").parquet(stage)
    done = (spark.read.schema(STAGE).parquet(stage).where((F.col("status") == "accepted") & (F.col("run") == run))
            .drop("reason", "value_text", "run"))
    csv_store.write_enriched_csv(done, f"{out_dir}/csv", mode, compression)
    return done.select("partition", "offset", *ENRICHED_FIELDS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected records of a consumer or stream-enrichment output folder:
    partition, offset, the reason and the payload text."""
    return (spark.read.schema(STAGE).parquet(f"{out_dir}/stage").where(F.col("status") == "rejected")
            .select("partition", "offset", "reason", "value_text"))


def consumer_enrich_csv(spark: SparkSession, data_dir: str, topic: str = MO.DEFAULT_TOPIC,
                        mode: str = "create", fail_on_reject: bool = False,
                        out_dir: str | None = None, servers: str | None = None,
                        compression: str = "none") -> DataFrame:
    """Consume the article topic into enriched CSV files for the news table.

    Writes ``<out_dir>/csv`` and the parquet stage with the quarantine.
    """
    out = out_dir or new_work_dir(spark, "consumer_enrich_csv")
    records = MO.records_once(topic_dump(spark, data_dir, topic, servers), topic)
    return consume_to_csv(spark, records, out, mode, fail_on_reject, compression)


def build_news_table(spark: SparkSession, data_dir: str, topic: str = MO.DEFAULT_TOPIC,
                     out_dir: str | None = None) -> str:
    """Consume the topic into CSV, register the news table and load the files.

    The table is external, over ``<out_dir>/table``; the consumer's CSV files
    in ``<out_dir>/csv`` are loaded into it and left in place. Both are gzip
    files, since they hold all texts twice. Returns the table name.
    """
    out = out_dir or new_work_dir(spark, "news_table")
    # Taken first: files that arrive while the topic is consumed make the table out of date.
    key = _load_key(spark, data_dir, topic)
    consumer_enrich_csv(spark, data_dir, topic, out_dir=out, compression="gzip")
    name = catalog.claim_news_table(spark, f"{out}/table", compression="gzip")
    catalog.load_into_table(spark, f"{out}/csv", name)
    _LOADED[key] = f"{out}/table"
    return name


# Folders of the tables loaded in this Spark application, by application, data, topic and state of the topic's files.
_LOADED: dict[tuple, str] = {}


def _load_key(spark: SparkSession, data_dir: str, topic: str) -> tuple:
    """Changes whenever a file of the topic is added, removed or rewritten; no message is read for it."""
    files = (spark.read.format("binaryFile").load(T.table_path(data_dir, "news_messages"))
             .select("path", "length", "modificationTime"))
    state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), topic, *state)


def news_table(spark: SparkSession, data_dir: str, topic: str = MO.DEFAULT_TOPIC) -> DataFrame:
    """The news table loaded from the topic, built on first use.

    Reports read the files of the table that ingest loaded, wherever the table
    points by now. The topic is consumed again only once its files have changed.
    """
    folder = _LOADED.get(_load_key(spark, data_dir, topic))
    if folder:
        return csv_store.read_enriched_csv(spark, folder)
    return catalog.read_news_table(spark, build_news_table(spark, data_dir, topic))


def news_table_load(spark: SparkSession, data_dir: str, topic: str = MO.DEFAULT_TOPIC) -> DataFrame:
    """The rows of the news table after consuming and loading the topic."""
    return catalog.read_news_table(spark, build_news_table(spark, data_dir, topic))


# --- the same results in DuckDB SQL over the news tables -------------------

CONSUMER_ENRICH_CSV_SQL = f"WITH {Q.consumer_rows()} SELECT * FROM consumed"

NEWS_TABLE_LOAD_SQL = f"WITH {Q.news_table()} SELECT * FROM news"
