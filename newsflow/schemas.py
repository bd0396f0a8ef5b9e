"""Declared schemas of the news tables, the message layout and derived records.

Schemas are declared once and passed to every reader so that nothing is
inferred at run time and the parquet scan reads only the declared columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

SOURCE_REF = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
])

# One raw article as the search service returns it.
RAW_ARTICLE = T.StructType([
    T.StructField("source", SOURCE_REF),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("urlToImage", T.StringType()),
    T.StructField("publishedAt", T.StringType()),
    T.StructField("content", T.StringType()),
])

NEWS_SOURCES = T.StructType([
    T.StructField("source_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("country", T.StringType()),
])

NEWS_ARTICLES = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("source", SOURCE_REF),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("urlToImage", T.StringType()),
    T.StructField("publishedAt", T.StringType()),
    T.StructField("content", T.StringType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("keywords", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("sources", T.StringType()),
    T.StructField("date_from", T.StringType()),
    T.StructField("date_to", T.StringType()),
    T.StructField("pages", T.IntegerType()),
])

SEARCH_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_code", T.StringType()),
    T.StructField("total_results", T.IntegerType()),
    T.StructField("articles", T.ArrayType(RAW_ARTICLE)),
])

# Records of the article topic, in the layout of Spark's Kafka source.
MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Records as a connector delivered them later, with the time of delivery.
REDELIVERIES = T.StructType(MESSAGES.fields + [T.StructField("delivered_at", T.TimestampType())])

#: Articles by other sources that carry a story on.
NEWS_REPRINTS = T.StructType([T.StructField("reprint_id", T.LongType()), *NEWS_ARTICLES.fields[1:]])

TABLE_SCHEMAS = {
    "news_sources": NEWS_SOURCES,
    "news_articles": NEWS_ARTICLES,
    "news_reprints": NEWS_REPRINTS,
    "search_requests": SEARCH_REQUESTS,
    "search_responses": SEARCH_RESPONSES,
    "news_messages": MESSAGES,
    "news_redeliveries": REDELIVERIES,
}

# The seven fields of a normalised article, in message and table order.
ARTICLE_FIELDS = ("keywords", "title", "source", "author", "description",
                  "date_published", "content")

ARTICLE = T.StructType([T.StructField(name, T.StringType()) for name in ARTICLE_FIELDS])

# Per-article word statistics added by enrichment.
STAT_FIELDS = ("most_common_word", "most_common_count", "keyword_count")

# The ten columns of the enriched article and of the news table, in order.
ENRICHED = T.StructType(list(ARTICLE.fields) + [
    T.StructField("most_common_word", T.StringType()),
    T.StructField("most_common_count", T.IntegerType()),
    T.StructField("keyword_count", T.IntegerType()),
])

ENRICHED_FIELDS = tuple(f.name for f in ENRICHED.fields)

# What a consumer stages of each record: the enriched row, or why it was rejected and its text.
STAGE = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                      T.StructField("reason", T.StringType()), *ENRICHED.fields,
                      T.StructField("value_text", T.StringType()), T.StructField("status", T.StringType()),
                      T.StructField("run", T.StringType())])

# DDL form of ENRICHED, for CREATE TABLE statements.
ENRICHED_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in ENRICHED.fields)

WINDOW_COUNT = T.StructType([
    T.StructField("start", T.TimestampType()),
    T.StructField("end", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("count", T.LongType()),
])
