"""Words that rise in the news: each day's articles compared with the week before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions import dates as D
from newsflow.functions import text as X

#: The mark that the search service puts behind a text it has cut.
CUT_MARK = r"\[\+\d+ chars\]\s*\z"


def trending_words(articles: DataFrame, n: int = 10, before: int = 7) -> DataFrame:
    """The ``n`` words of each UTC publication day that rose most against the ``before`` days.

    ``score`` is the two-proportion z statistic of the shares of articles that
    hold the word. Only words that rose are listed, ties in word order. Articles
    without a valid publication time are left out, and so are days without any
    article in the days before.
    """
    day = F.unix_date(D.utc_day(D.parse_published_at("publishedAt")))
    dated = articles.select(day.alias("day"), "content").where("day is not null")
    totals = dated.groupBy("day").agg(F.count(F.lit(1)).alias("all_now"))
    earlier = (totals.select(F.explode(F.sequence(F.col("day") + 1, F.col("day") + before)).alias("day"), "all_now")
               .groupBy("day").agg(F.sum("all_now").alias("all_before")))
    words = F.array_distinct(X.space_tokens(X.clean_text(F.regexp_replace("content", CUT_MARK, ""))))
    week = Window.partitionBy("word").orderBy("day").rangeBetween(-before, -1)
    counts = (dated.select("day", F.explode(words).alias("word")).groupBy("day", "word")
              .agg(F.count(F.lit(1)).alias("articles"))
              .select("*", F.coalesce(F.sum("articles").over(week), F.lit(0)).alias("articles_before")))
    shares = counts.join(totals, "day").join(earlier, "day").withColumn(
        "p", (F.col("articles") + F.col("articles_before")) / (F.col("all_now") + F.col("all_before")))
    rise = F.col("articles") / F.col("all_now") - F.col("articles_before") / F.col("all_before")
    spread = F.sqrt(F.col("p") * (1 - F.col("p")) * (1 / F.col("all_now") + 1 / F.col("all_before")))
    scored = shares.withColumn("score", F.when(F.col("p") < 1, rise / spread).otherwise(0.0)).where("score > 0")
    order = Window.partitionBy("day").orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select(F.date_from_unix_date("day").alias("day"), "word", "rank", "articles", "articles_before", "score"))
