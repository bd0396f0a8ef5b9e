"""Corpus analytics jobs: one-pass estimates, story clusters, language id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsflow.operators import clusters as C
from newsflow.operators import frontpage
from newsflow.operators import language as L
from newsflow.operators import passages as P
from newsflow.operators import sketches as K
from newsflow.operators import trends
from newsflow.sources import tables as T


def approx_top_corpus_words(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Estimated twenty most frequent words of the cleaned corpus content, in one pass."""
    return K.approx_top_words(T.news_articles(spark, data_dir), n)


def approx_content_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile content length (code points) per language."""
    return K.content_length_quantiles(T.news_articles(spark, data_dir))


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of corpus articles that report the same story, across re-fetches and sources."""
    return C.story_clusters(T.news_articles(spark, data_dir))


def front_page(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each day's leading stories, those that most sources carry, with a headline for each."""
    carried = frontpage.carried_articles(T.news_articles(spark, data_dir), T.news_reprints(spark, data_dir))
    return frontpage.front_page(carried, C.story_clusters(carried), n)


def trending_words(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The words that rise most in each day's news compared with the week before."""
    return trends.trending_words(T.news_articles(spark, data_dir), n)


def copied_passages(spark: SparkSession, data_dir: str, m: int = 50) -> DataFrame:
    """The passages of at least ``m`` letters and digits that reprints took over from corpus articles."""
    return P.copied_passages(T.news_articles(spark, data_dir), T.news_reprints(spark, data_dir), m)


def source_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much others take over from each source, reprints by influential sources counting for more."""
    articles, reprints = T.news_articles(spark, data_dir), T.news_reprints(spark, data_dir)
    return P.source_influence(articles, reprints, P.copied_passages(articles, reprints))


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """A language code predicted from the text for every corpus article, learnt from the labelled ones."""
    return L.identify_languages(T.news_articles(spark, data_dir))
