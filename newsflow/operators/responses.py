"""Stored search responses: flatten pages into raw articles, count hits,
pile up all searches, and turn pages into article messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.operators import articles as A

RAW_FIELDS = ("author", "title", "description", "url", "urlToImage", "publishedAt", "content")


def raw_article_scan(responses: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """One raw article row per element of each response's article list.

    Error pages (null list) and empty pages give no rows; a page stored twice
    gives its articles twice. ``position`` is the 1-based index in the list.
    The explode is row-local: no shuffle.
    """
    exploded = responses.select(*keep, F.posexplode("articles").alias("pos", "a"))
    return exploded.select(
        *keep,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("a.source.id").alias("source_id"),
        F.col("a.source.name").alias("source_name"),
        *[F.col(f"a.{n}").alias(n) for n in RAW_FIELDS],
    )


def search_hit_count(responses: DataFrame) -> DataFrame:
    """Article elements fetched per stored search, over all its pages.

    Counted from the array sizes without exploding; the per-request sum is a
    two-phase aggregation.
    """
    n = F.when(F.col("articles").isNull(), F.lit(0)).otherwise(F.size("articles"))
    return (responses.groupBy("request_id")
            .agg(F.sum(n).cast("long").alias("hits")))


def fetch_status(responses: DataFrame) -> DataFrame:
    """Pages fetched and articles received per UTC fetch day, status and error code.

    An operations view of the search service: how many page fetches failed,
    with which code, and how much each day returned. Two-phase aggregation.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / 86_400_000_000).cast("int"))
    n = F.when(F.col("articles").isNull(), F.lit(0)).otherwise(F.size("articles"))
    return (responses.groupBy(day.alias("day"), "status", "error_code")
            .agg(F.count(F.lit(1)).alias("pages"), F.sum(n).cast("long").alias("articles")))


def union_searches(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """All articles of all stored searches and pages, duplicates kept.

    Each element carries its request's typed keywords (null when the request
    is missing from the log). The log is joined by request id; Spark
    broadcasts it only when its measured size is under the broadcast limit.
    """
    rows = raw_article_scan(responses, keep=("request_id", "response_id", "page"))
    kw = requests.select("request_id", "keywords")
    return (rows.join(kw, "request_id", "left")
            .select("request_id", "response_id", "page", "position", "keywords", "url", "title"))


def response_articles(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Raw articles of every page, with the nested ``source`` struct restored
    and the request's typed keywords: the producer's input."""
    exploded = responses.select("request_id", "response_id", F.posexplode("articles").alias("pos", "a"))
    rows = exploded.select("request_id", "response_id", (F.col("pos") + 1).cast("int").alias("position"),
                           "a.*")
    return rows.join(requests.select("request_id", F.col("keywords").alias("typed_keywords")),
                     "request_id", "left")


def normalized_response_articles(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Every page's articles normalised and stamped with their search's keywords."""
    rows = response_articles(responses, requests)
    return A.normalize_articles(rows, F.col("typed_keywords"), keep=("response_id", "position"))
