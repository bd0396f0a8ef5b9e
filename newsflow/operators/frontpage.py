"""Each day's leading stories: those that most sources carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions import dates as D
from newsflow.functions import text as X


def carried_articles(articles: DataFrame, reprints: DataFrame) -> DataFrame:
    """Corpus articles and reprints in one table; ``article_id`` is a text that tells both apart."""
    columns = ["title", "description", "content", "url", "source", "publishedAt"]
    parts = [rows.select(F.concat(F.lit(f"{origin}-"), F.col(key)).alias("article_id"), F.lit(origin).alias("origin"),
                         F.col(key).alias("id"), *columns)
             for rows, origin, key in ((articles, "article", "article_id"), (reprints, "reprint", "reprint_id"))]
    return parts[0].union(parts[1])


def front_page(carried: DataFrame, clusters: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stories of each UTC publication day with the most sources, then the most distinct urls.

    ``clusters`` gives each article its story as ``cluster_id``. Title, url and
    source are those of the day's earliest article with a title, null if there is
    none. Articles without a valid publication time are left out.
    """
    rows = (carried.withColumn("ts", D.parse_published_at("publishedAt")).where("ts is not null")
            .select("article_id", "origin", "id", "title", "url", "ts", F.col("source.name").alias("source"))
            .join(clusters.select("article_id", F.col("cluster_id").alias("story")), "article_id"))
    titled = F.regexp_replace("title", X.WHITESPACE_RUN, "") != ""
    lead = F.min_by(F.struct("title", "url", "source"), F.when(titled, F.struct("ts", "url", "origin", "id")))
    stories = rows.groupBy(D.utc_day("ts").alias("day"), "story").agg(
        F.count_distinct("source").alias("sources"), F.count_distinct("url").alias("articles"), lead.alias("lead"))
    order = Window.partitionBy("day").orderBy(F.desc("sources"), F.desc("articles"), "story")
    return (stories.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("day", "story", "rank", "lead.*", "sources", "articles"))
