"""The article catalogue: one current entry per article that any search found.

The catalogue is stored as sightings, one row per page and article url, to which
newly fetched pages are appended. An entry is worked out from all sightings of
its url, so it doesn't matter in how many updates they came.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions import text as X

ARTICLE = ("title", "source", "author", "description", "publishedAt", "content")
SIGHTINGS = ("response_id long, request_id long, fetched_at timestamp, url string, sightings long, "
             "latest struct<fetched_at:timestamp,response_id:long,position:int>, article struct<"
             + ",".join(f"{name}:string" for name in ARTICLE) + ">")


def sightings(responses: DataFrame) -> DataFrame:
    """One row per page and url in its article list, with the last article of that url; null urls are left out."""
    rows = responses.select("response_id", "request_id", "fetched_at", F.posexplode("articles").alias("position", "a"))
    article = F.struct(*[F.col("a.source.name" if name == "source" else f"a.{name}").alias(name) for name in ARTICLE])
    return (rows.where("a.url is not null")
            .groupBy("response_id", "request_id", "fetched_at", F.col("a.url").alias("url"))
            .agg(F.count(F.lit(1)).alias("sightings"), F.max("position").alias("position"),
                 F.max_by(article, "position").alias("article"))
            .select("response_id", "request_id", "fetched_at", "url", "sightings",
                    F.struct("fetched_at", "response_id", "position").alias("latest"), "article"))


def read_sightings(spark: SparkSession, path: str) -> DataFrame:
    """The stored sightings; none if nothing has been stored yet."""
    try:
        return spark.read.schema(SIGHTINGS).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SIGHTINGS)


def update(responses: DataFrame, path: str) -> None:
    """Add the pages whose response_id isn't stored yet; a repeated update adds nothing."""
    known = read_sightings(responses.sparkSession, path).select("response_id").distinct()
    sightings(responses.join(known, "response_id", "left_anti")).write.mode("append").parquet(path)


def entries(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per url: its latest article, when and how often it was found, and by which keywords.

    Requests missing from ``requests`` count as searches but add no keywords.
    """
    # Per search first: a url that very many pages hold is folded before it meets its keywords.
    found = stored.groupBy("url", "request_id").agg(
        F.max_by("article", "latest").alias("article"), F.max("latest").alias("latest"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.sum("sightings").alias("sightings"))
    words = (requests.select("request_id", X.clean_twice("keywords").alias("k")).where("k != ''")
             .groupBy("request_id").agg(F.collect_set("k").alias("words")))
    return (found.join(words, "request_id", "left").groupBy("url").agg(
        F.max_by("article", "latest").alias("article"), F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"), F.sum("sightings").alias("sightings"),
        F.count("request_id").alias("searches"), F.flatten(F.collect_set("words")).alias("words"))
        .select("url", "article.*", "first_seen", "last_seen", "sightings", "searches",
                F.array_sort(F.array_distinct("words")).alias("keywords")))
