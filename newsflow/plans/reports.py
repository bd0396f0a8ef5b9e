"""Report jobs over the news table built from the article topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.functions import duck_sql as Q
from newsflow.operators import articles as A
from newsflow.operators import reports as RP
from newsflow.operators import search as S
from newsflow.plans.ingest import news_table
from newsflow.sources import tables as T


def preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A few rows of the news table, to check that loading worked."""
    return news_table(spark, data_dir).limit(n)


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per source in the news table."""
    return RP.source_counts(news_table(spark, data_dir))


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of each article's leading-word count, per leading word, in the news table."""
    return RP.word_totals(news_table(spark, data_dir))


def source_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of leading-word counts per source and leading word in the news table."""
    return RP.source_word_totals(news_table(spark, data_dir))


def top_sources(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` sources with the most articles in the news table."""
    return RP.top_sources(news_table(spark, data_dir), n)


def top_words(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` leading words with the highest summed counts in the news table."""
    return RP.top_words(news_table(spark, data_dir), n)


def source_words_first_n(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The first ``n`` (source, word) totals ordered by source, then total (global limit)."""
    return RP.source_words_first_n(news_table(spark, data_dir), n)


def top_words_per_source(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The ``n`` leading words with the highest totals within each source, ranked."""
    return RP.top_words_per_source(news_table(spark, data_dir), n)


def keyword_hit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles and total keyword hits per stored keywords string in the news table."""
    return RP.keyword_hit_totals(news_table(spark, data_dir))


def corpus_top_words(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most frequent content words of the news table, by true frequency."""
    return RP.corpus_top_words(news_table(spark, data_dir), n)


def search_top_words(spark: SparkSession, data_dir: str, language: str | None = "en",
                     keywords: str = A.DEFAULT_KEYWORDS, n: int = 5) -> DataFrame:
    """Leading-word totals of the enriched corpus articles of one language."""
    kept = S.filter_language(T.news_articles(spark, data_dir), language)
    return RP.leading_word_totals(A.enrich_articles(A.normalize_articles(kept, keywords)), n)


# --- the same results in DuckDB SQL over the news tables -------------------

_NEWS = f"WITH {Q.news_table()}"

SOURCE_COUNTS_SQL = f"{_NEWS} SELECT source, count(*) AS count_of_news FROM news GROUP BY source"

_WORD_TOTALS = ("SELECT most_common_word, CAST(sum(most_common_count) AS BIGINT) AS occurrences FROM news "
                "WHERE most_common_word IS NOT NULL GROUP BY most_common_word")
WORD_TOTALS_SQL = f"{_NEWS} {_WORD_TOTALS}"

_SOURCE_WORD_TOTALS = ("SELECT source, most_common_word, CAST(sum(most_common_count) AS BIGINT) AS occurrences "
                       "FROM news WHERE most_common_word IS NOT NULL AND most_common_count IS NOT NULL "
                       "GROUP BY source, most_common_word")
SOURCE_WORD_TOTALS_SQL = f"{_NEWS} {_SOURCE_WORD_TOTALS}"

TOP_SOURCES_SQL = (f"{_NEWS} SELECT source, count(*) AS count_of_news FROM news GROUP BY source "
                   f"ORDER BY count_of_news DESC, source COLLATE C LIMIT 5")

TOP_WORDS_SQL = (f"{_NEWS}, t AS ({_WORD_TOTALS}) SELECT * FROM t "
                 f"ORDER BY occurrences DESC NULLS LAST, most_common_word COLLATE C LIMIT 5")

SOURCE_WORDS_FIRST_N_SQL = (f"{_NEWS}, t AS ({_SOURCE_WORD_TOTALS}) SELECT * FROM t "
                            f"ORDER BY source COLLATE C, occurrences DESC, most_common_word COLLATE C LIMIT 15")

TOP_WORDS_PER_SOURCE_SQL = f"""{_NEWS}, t AS ({_SOURCE_WORD_TOTALS}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY source ORDER BY occurrences DESC,
  most_common_word COLLATE C) AS INTEGER) AS rank FROM t)
SELECT * FROM r WHERE rank <= 15"""

KEYWORD_HIT_TOTALS_SQL = (f"{_NEWS} SELECT keywords, count(*) AS articles, "
                          f"CAST(sum(keyword_count) AS BIGINT) AS keyword_hits FROM news GROUP BY keywords")

CORPUS_TOP_WORDS_SQL = f"""{_NEWS}, w AS (SELECT unnest({Q.tokens('content')}) AS word FROM news)
SELECT word, count(*) AS occurrences FROM w GROUP BY word ORDER BY occurrences DESC, word COLLATE C LIMIT 5"""

SEARCH_TOP_WORDS_SQL = f"""WITH {Q.enriched_corpus()}
SELECT e.most_common_word, CAST(sum(e.most_common_count) AS BIGINT) AS occurrences
FROM enriched e JOIN news_articles a USING (article_id) WHERE a.language = 'en'
GROUP BY e.most_common_word ORDER BY occurrences DESC, e.most_common_word COLLATE C LIMIT 5"""
