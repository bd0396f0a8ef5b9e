"""Reports over the news table: counts and leading-word totals per source.

Every report is one aggregation (two-phase: partial counts per task, then a
shuffle of the partial rows only) followed, for the ranked ones, by a top-k
that keeps ``n`` rows per task before the final merge. Ties are broken by the
group key in code-point order, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions import text as X


def source_counts(news: DataFrame) -> DataFrame:
    """Articles per source (every distinct value, '' included)."""
    return news.groupBy("source").agg(F.count(F.lit(1)).alias("count_of_news"))


def word_totals(news: DataFrame) -> DataFrame:
    """Sum of each article's leading-word count, per leading word.

    Only each article's winning word counts; rows with a null word are left out.
    """
    return (news.where(F.col("most_common_word").isNotNull())
            .groupBy("most_common_word")
            .agg(F.sum("most_common_count").cast("long").alias("occurrences")))


def source_word_totals(news: DataFrame) -> DataFrame:
    """Sum of leading-word counts per (source, leading word)."""
    return (news.where(F.col("most_common_word").isNotNull() & F.col("most_common_count").isNotNull())
            .groupBy("source", "most_common_word")
            .agg(F.sum("most_common_count").cast("long").alias("occurrences")))


def top_sources(news: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` sources with the most articles."""
    return (source_counts(news)
            .orderBy(F.col("count_of_news").desc(), F.col("source").asc()).limit(n))


def top_words(news: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` leading words with the highest totals (null totals last)."""
    return (word_totals(news)
            .orderBy(F.col("occurrences").desc_nulls_last(), F.col("most_common_word").asc()).limit(n))


def source_words_first_n(news: DataFrame, n: int = 15) -> DataFrame:
    """The first ``n`` (source, word) totals ordered by source, then total.

    The limit is global, so the rows come from the alphabetically first sources.
    """
    return (source_word_totals(news)
            .orderBy(F.col("source").asc(), F.col("occurrences").desc(), F.col("most_common_word").asc())
            .limit(n))


def top_words_per_source(news: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` leading words with the highest totals within each source.

    ``rank`` is the 1-based place. The totals are already one row per
    (source, word); the ranking window is planned as a per-partition group
    limit before the shuffle, so a source with many words sends only its
    first ``n`` rows per task.
    """
    w = Window.partitionBy("source").orderBy(F.col("occurrences").desc(), F.col("most_common_word").asc())
    return (source_word_totals(news)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n))


def keyword_hit_totals(news: DataFrame) -> DataFrame:
    """Articles and total keyword hits per stored keywords string."""
    return (news.groupBy("keywords")
            .agg(F.count(F.lit(1)).alias("articles"),
                 F.sum("keyword_count").cast("long").alias("keyword_hits")))


def word_frequencies(news: DataFrame) -> DataFrame:
    """True occurrences of every content token (as stored) over all rows.

    Tokens are exploded per row and counted with a two-phase aggregation, so
    a very frequent word is summed inside each task before the shuffle.
    """
    return (news.select(F.explode(X.tokens("content")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


def corpus_top_words(news: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most frequent content words, by true frequency."""
    return (word_frequencies(news)
            .orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(n))


def leading_word_totals(enriched: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` leading words with the highest totals ('' counts as a word)."""
    return (enriched.groupBy("most_common_word")
            .agg(F.sum("most_common_count").cast("long").alias("occurrences"))
            .orderBy(F.col("occurrences").desc(), F.col("most_common_word").asc()).limit(n))
