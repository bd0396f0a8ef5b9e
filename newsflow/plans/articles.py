"""Article jobs: cleaning, tokens, normalisation, word statistics, labels, messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.functions import duck_sql as Q
from newsflow.functions import text as X
from newsflow.operators import articles as A
from newsflow.operators import messages as MO
from newsflow.sources import tables as T


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned title, description and content of every corpus article."""
    return A.clean_article_text(T.news_articles(spark, data_dir))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every white-space token of every article's raw content, with its position."""
    return A.tokenize_content(T.news_articles(spark, data_dir))


def normalize_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored search's keywords cleaned twice, as stamped on messages."""
    return T.search_requests(spark, data_dir).select(
        "request_id", X.clean_twice("keywords").alias("keywords_clean"))


def normalize_articles(spark: SparkSession, data_dir: str, keywords: str = A.DEFAULT_KEYWORDS) -> DataFrame:
    """Corpus articles normalised and stamped with ``keywords``."""
    return A.normalize_articles(T.news_articles(spark, data_dir), keywords)


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each cleaned-content word in each article."""
    return A.term_frequencies(T.news_articles(spark, data_dir))


def most_common_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's leading cleaned-content word and its count."""
    return A.most_common_words(T.news_articles(spark, data_dir))


def keyword_count(spark: SparkSession, data_dir: str, keywords: str = A.DEFAULT_KEYWORDS) -> DataFrame:
    """Each article's cleaned-content tokens equal to the cleaned keywords."""
    return A.keyword_counts(T.news_articles(spark, data_dir), keywords)


def enrich_articles(spark: SparkSession, data_dir: str, keywords: str = A.DEFAULT_KEYWORDS) -> DataFrame:
    """Normalised corpus articles with their word statistics."""
    return A.enrich_articles(A.normalize_articles(T.news_articles(spark, data_dir), keywords))


def article_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline label of every corpus article."""
    return A.article_labels(T.news_articles(spark, data_dir))


def encode_messages(spark: SparkSession, data_dir: str, keywords: str = A.DEFAULT_KEYWORDS) -> DataFrame:
    """The JSON message payload of every normalised corpus article."""
    return MO.encode_messages(A.normalize_articles(T.news_articles(spark, data_dir), keywords))


# --- the same results in DuckDB SQL over the news tables -------------------

CLEAN_TEXT_SQL = (f"SELECT article_id, {Q.clean('title')} AS title_clean, "
                  f"{Q.clean('description')} AS description_clean, {Q.clean('content')} AS content_clean "
                  f"FROM news_articles")

TOKENIZE_SQL = f"""WITH t AS (SELECT article_id, {Q.tokens('content')} AS tok FROM news_articles)
SELECT article_id, CAST(unnest(range(1, len(tok) + 1)) AS INTEGER) AS position, unnest(tok) AS token FROM t"""

NORMALIZE_KEYWORDS_SQL = f"SELECT request_id, {Q.clean(Q.clean('keywords'))} AS keywords_clean FROM search_requests"

NORMALIZE_ARTICLES_SQL = f"WITH {Q.normalized_articles()} SELECT * FROM norm"

TERM_FREQUENCIES_SQL = f"""WITH t AS (SELECT article_id, unnest({Q.space_tokens(Q.clean('content'))}) AS word
  FROM news_articles)
SELECT article_id, word, count(*) AS count FROM t GROUP BY article_id, word"""

MOST_COMMON_WORD_SQL = f"""WITH c AS (SELECT article_id, {Q.clean('content')} AS content FROM news_articles),
{Q.word_stats('c', 'article_id', 'content', "''")}
SELECT __k AS article_id, most_common_word, most_common_count FROM stats"""

KEYWORD_COUNT_SQL = f"""SELECT article_id, CAST(len(list_filter({Q.space_tokens(Q.clean('content'))},
  lambda t: t = 'halvern')) AS INTEGER) AS keyword_count FROM news_articles"""

ENRICH_ARTICLES_SQL = f"WITH {Q.enriched_corpus()} SELECT * FROM enriched"

ARTICLE_LABEL_SQL = (f"SELECT article_id, {Q.clean('title')} || ' - ' || coalesce(source.name, 'None') "
                     f"|| ' - ' || coalesce(publishedAt, 'None') AS label FROM news_articles")
