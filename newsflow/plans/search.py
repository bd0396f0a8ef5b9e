"""Search jobs over the article corpus and the stored search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.functions import dates as D
from newsflow.functions import duck_sql as Q
from newsflow.operators import catalogue, ranking
from newsflow.operators import responses as R
from newsflow.operators import search as S
from newsflow.session import new_work_dir
from newsflow.sources import tables as T


def filter_keywords(spark: SparkSession, data_dir: str, keywords: str | None = "halvern") -> DataFrame:
    """Corpus articles containing every cleaned keyword token in title, description or content."""
    return S.filter_keywords(T.news_articles(spark, data_dir), keywords).select("article_id")


def filter_language(spark: SparkSession, data_dir: str, language: str | None = "en") -> DataFrame:
    """Corpus articles in one language (exact code; English by default)."""
    return S.filter_language(T.news_articles(spark, data_dir), language).select("article_id", "language")


def filter_sources(spark: SparkSession, data_dir: str, sources: str | None = S.DEFAULT_SOURCES) -> DataFrame:
    """Corpus articles from a comma-separated list of source slugs (slug or listed name)."""
    hits = S.filter_sources(T.news_articles(spark, data_dir), T.news_sources(spark, data_dir), sources)
    return hits.select("article_id", F.col("source.name").alias("source_name"))


def filter_dates(spark: SparkSession, data_dir: str, date_from: str | None = "2026-05-06",
                 date_to: str | None = "2026-05-09") -> DataFrame:
    """Corpus articles published within an inclusive range of UTC days."""
    return S.filter_dates(T.news_articles(spark, data_dir), date_from, date_to).select(
        "article_id", "published_at")


def article_search(spark: SparkSession, data_dir: str, keywords: str | None = "halvern",
                   language: str | None = "en", sources: str | None = None,
                   date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Corpus articles passing every set search filter (keywords, language, sources, dates)."""
    return S.article_search(T.news_articles(spark, data_dir), T.news_sources(spark, data_dir),
                            keywords, language, sources, date_from, date_to).select("article_id")


def search_page(spark: SparkSession, data_dir: str, keywords: str | None = "halvern",
                language: str | None = "en", sources: str | None = None,
                date_from: str | None = None, date_to: str | None = None,
                page: int = 2, size: int = 100) -> DataFrame:
    """One numbered page of search hits, newest first, with each hit's rank."""
    hits = S.article_search(T.news_articles(spark, data_dir), T.news_sources(spark, data_dir),
                            keywords, language, sources, date_from, date_to)
    return S.search_page(hits, page, size)


def search_hit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article elements fetched per stored search over all its pages."""
    return R.search_hit_count(T.search_responses(spark, data_dir))


def raw_article_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw article row per element of every stored response page."""
    return R.raw_article_scan(T.search_responses(spark, data_dir))


def union_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All articles of all stored searches and pages, duplicates kept, with the typed keywords."""
    return R.union_searches(T.search_responses(spark, data_dir), T.search_requests(spark, data_dir))


def batch_request_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged search request replayed against the corpus: (request, article) matches."""
    return S.batch_request_search(T.search_requests(spark, data_dir), T.news_articles(spark, data_dir),
                                  T.news_sources(spark, data_dir))


def request_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of corpus articles each logged search request matches (0 included)."""
    requests = T.search_requests(spark, data_dir)
    matches = S.batch_request_search(requests, T.news_articles(spark, data_dir),
                                     T.news_sources(spark, data_dir))
    return S.request_hit_counts(requests, matches)


def search_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page fetches and returned articles per day, status and error code."""
    return R.fetch_status(T.search_responses(spark, data_dir))


def article_catalogue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current entry per article that any search found, with when, how often and by which keywords.

    The catalogue in ``out_dir`` is updated with the pages fetched since the last run.
    """
    path = out_dir or new_work_dir(spark, "article_catalogue")
    catalogue.update(T.search_responses(spark, data_dir), path)
    return catalogue.entries(catalogue.read_sightings(spark, path), T.search_requests(spark, data_dir))


def search_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every logged search, how the service's articles and those of the own corpus search agree."""
    requests, articles = T.search_requests(spark, data_dir), T.news_articles(spark, data_dir)
    directory = T.news_sources(spark, data_dir)
    matches = S.batch_request_search(requests, articles, directory, by="url")
    return S.search_comparison(requests, T.search_responses(spark, data_dir), articles, directory, matches)


def ranked_search(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The best-matching articles of every logged search, quoted phrases honoured."""
    return ranking.ranked_search(T.search_requests(spark, data_dir), T.news_articles(spark, data_dir),
                                 T.news_sources(spark, data_dir), n)


def source_directory_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per source name and whether the source directory lists it."""
    return S.directory_coverage(T.news_articles(spark, data_dir), T.news_sources(spark, data_dir))


def daily_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus articles per UTC publication day and source name."""
    articles = T.news_articles(spark, data_dir)
    day = D.utc_day(D.parse_published_at("publishedAt")).alias("day")
    return (articles.groupBy(day, F.col("source.name").alias("source"))
            .agg(F.count(F.lit(1)).alias("articles")))


# --- the same results in DuckDB SQL over the news tables -------------------

_ATOK = (f"list_concat({Q.space_tokens(Q.clean('title'))}, {Q.space_tokens(Q.clean('description'))}, "
         f"{Q.space_tokens(Q.clean('content'))})")
_QTOK = Q.space_tokens(Q.clean(Q.clean("'halvern'")))

FILTER_KEYWORDS_SQL = f"SELECT article_id FROM news_articles WHERE len(list_filter({_QTOK}, lambda q: NOT list_contains({_ATOK}, q))) = 0"

FILTER_LANGUAGE_SQL = "SELECT article_id, language FROM news_articles WHERE language = 'en'"

FILTER_SOURCES_SQL = """SELECT article_id, source.name AS source_name FROM news_articles
WHERE source.id IN ('harbor-ledger', 'valley-courier')
   OR source.name IN (SELECT name FROM news_sources WHERE source_id IN ('harbor-ledger', 'valley-courier'))"""

FILTER_DATES_SQL = f"""WITH t AS (SELECT article_id, {Q.published_at('publishedAt')} AS published_at FROM news_articles)
SELECT * FROM t WHERE published_at >= TIMESTAMPTZ '2026-05-06 00:00:00+00'
  AND published_at < TIMESTAMPTZ '2026-05-10 00:00:00+00'"""

_HITS = (f"SELECT article_id, {Q.published_at('publishedAt')} AS published_at FROM news_articles "
         f"WHERE language = 'en' AND len(list_filter({_QTOK}, lambda q: NOT list_contains({_ATOK}, q))) = 0")

ARTICLE_SEARCH_SQL = f"SELECT article_id FROM ({_HITS})"

SEARCH_PAGE_SQL = f"""WITH r AS (SELECT article_id, CAST(row_number() OVER (ORDER BY published_at DESC NULLS LAST,
  article_id) AS INTEGER) AS rank FROM ({_HITS})) SELECT * FROM r WHERE rank BETWEEN 101 AND 200"""

SEARCH_HIT_COUNT_SQL = """SELECT request_id, CAST(sum(coalesce(len(articles), 0)) AS BIGINT) AS hits
FROM search_responses GROUP BY request_id"""

RAW_ARTICLE_SCAN_SQL = """WITH e AS (SELECT response_id, unnest(articles) AS a,
  unnest(range(1, len(articles) + 1)) AS position FROM search_responses)
SELECT response_id, CAST(position AS INTEGER) AS position, a.source.id AS source_id, a.source.name AS source_name,
  a.author, a.title, a.description, a.url, a.urlToImage, a.publishedAt, a.content FROM e"""

UNION_SEARCHES_SQL = """WITH e AS (SELECT request_id, response_id, page, unnest(articles) AS a,
  unnest(range(1, len(articles) + 1)) AS position FROM search_responses)
SELECT e.request_id, e.response_id, e.page, CAST(e.position AS INTEGER) AS position, q.keywords,
  e.a.url AS url, e.a.title AS title FROM e LEFT JOIN search_requests q USING (request_id)"""

DAILY_SOURCE_COUNTS_SQL = f"""SELECT {Q.utc_day(Q.published_at('publishedAt'))} AS day, source.name AS source,
  count(*) AS articles FROM news_articles GROUP BY ALL"""

# Every request against every article, checked rule by rule (brute force).
BATCH_REQUEST_SEARCH_SQL = f"""WITH req AS (
  SELECT request_id, {Q.space_tokens(Q.clean(Q.clean('keywords')))} AS qtok, coalesce(language, 'en') AS lang,
    CASE WHEN sources IS NULL THEN NULL ELSE
      list_filter(list_transform(string_split(sources, ','), lambda s: lower(trim(s))), lambda s: s <> '') END AS items,
    {Q.day_of('date_from')} AS dfrom, {Q.day_of('date_to')} AS dto, date_from, date_to FROM search_requests),
valid AS (SELECT *, CASE WHEN items IS NOT NULL AND len(items) = 0 THEN NULL ELSE items END AS its FROM req
  WHERE NOT ((date_from IS NOT NULL AND dfrom IS NULL) OR (date_to IS NOT NULL AND dto IS NULL)
             OR coalesce(dfrom > dto, false))),
art AS (SELECT article_id, language, source.id AS sid, source.name AS sname,
  {Q.published_at('publishedAt')} AS ts, {_ATOK} AS atok FROM news_articles)
SELECT v.request_id, a.article_id FROM valid v, art a
WHERE a.language = v.lang
  AND len(list_filter(v.qtok, lambda q: NOT list_contains(a.atok, q))) = 0
  AND (v.its IS NULL OR list_contains(v.its, a.sid)
       OR a.sname IN (SELECT name FROM news_sources s WHERE list_contains(v.its, s.source_id)))
  AND (v.dfrom IS NULL OR a.ts >= {Q.day_start('v.dfrom')})
  AND (v.dto IS NULL OR a.ts < {Q.day_start('v.dto + 1')})"""

SEARCH_FETCH_STATUS_SQL = f"""SELECT {Q.utc_day('fetched_at')} AS day, status, error_code, count(*) AS pages,
  CAST(sum(coalesce(len(articles), 0)) AS BIGINT) AS articles FROM search_responses GROUP BY ALL"""

SOURCE_DIRECTORY_COVERAGE_SQL = """SELECT source.name AS source,
  coalesce(source.name IN (SELECT name FROM news_sources WHERE name IS NOT NULL), false) AS listed,
  count(*) AS articles, count(source.id) AS with_slug FROM news_articles GROUP BY source.name"""

REQUEST_HIT_COUNTS_SQL = f"""WITH m AS ({BATCH_REQUEST_SEARCH_SQL})
SELECT r.request_id, CAST(count(m.article_id) AS BIGINT) AS hits
FROM search_requests r LEFT JOIN m USING (request_id) GROUP BY r.request_id"""

SEARCH_COMPARISON_SQL = f"""WITH m AS ({BATCH_REQUEST_SEARCH_SQL}),
e AS (SELECT request_id, unnest(articles) AS a FROM search_responses),
r AS (SELECT DISTINCT request_id, a.url AS url FROM e WHERE a.url IS NOT NULL),
f AS (SELECT DISTINCT request_id, url FROM m JOIN news_articles USING (article_id))
SELECT q.request_id, (SELECT count(*) FROM r WHERE r.request_id = q.request_id) AS returned,
  (SELECT count(*) FROM f WHERE f.request_id = q.request_id) AS found,
  (SELECT count(*) FROM r JOIN f USING (request_id, url) WHERE r.request_id = q.request_id) AS agreed,
  (SELECT count(*) FROM r ANTI JOIN f USING (request_id, url) WHERE r.request_id = q.request_id
     AND r.url IN (SELECT url FROM news_articles)) AS missed,
  (SELECT count(*) FROM r WHERE r.request_id = q.request_id AND r.url NOT IN (SELECT url FROM news_articles)) AS absent
FROM search_requests q"""

ARTICLE_CATALOGUE_SQL = f"""WITH e AS (SELECT response_id, request_id, fetched_at, unnest(articles) AS a,
  unnest(range(1, len(articles) + 1)) AS position FROM search_responses),
s AS (SELECT a.url AS url, row_number() OVER (PARTITION BY a.url ORDER BY fetched_at DESC, response_id DESC, position DESC) AS place,
  * EXCLUDE (position) FROM e WHERE a.url IS NOT NULL),
k AS (SELECT DISTINCT s.url, {Q.clean(Q.clean('q.keywords'))} AS keyword FROM s JOIN search_requests q USING (request_id)),
w AS (SELECT url, list(keyword ORDER BY keyword) AS keywords FROM k WHERE keyword <> '' GROUP BY url),
c AS (SELECT url, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS sightings,
  count(DISTINCT request_id) AS searches FROM s GROUP BY url)
SELECT url, s.a.title AS title, s.a.source.name AS source, s.a.author AS author, s.a.description AS description,
  s.a.publishedAt AS publishedAt, s.a.content AS content, c.first_seen, c.last_seen, c.sightings, c.searches,
  coalesce(w.keywords, []) AS keywords
FROM s JOIN c USING (url) LEFT JOIN w USING (url) WHERE s.place = 1"""
