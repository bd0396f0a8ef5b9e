"""Corpus search: the keyword, language, source and date filters, search
pages, and the replay of every logged search request in one job.

The rules:

* keywords: every token of the twice-cleaned keywords must be among the
  space-split tokens of the cleaned title, description and content; no
  query tokens matches every article;
* language: exact, case-sensitive code; a null language never matches;
* sources: a comma-separated list of slugs, trimmed and lower-cased; an
  article matches on ``source.id`` or on the display name that the source
  directory lists for one of the slugs;
* dates: inclusive UTC days on the parsed ``publishedAt`` instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions import dates as D
from newsflow.functions import text as X

DEFAULT_SOURCES = "harbor-ledger, valley-courier"
DEFAULT_LANGUAGE = "en"


def query_tokens(keywords) -> Column:
    """Distinct tokens of the twice-cleaned keywords."""
    return F.array_distinct(X.space_tokens(X.clean_twice(keywords)))


def article_tokens() -> Column:
    """Tokens of the cleaned title, description and content together."""
    return F.concat(X.space_tokens(X.clean_text("title")),
                    X.space_tokens(X.clean_text("description")),
                    X.space_tokens(X.clean_text("content")))


def contains_all(query_tok, article_tok) -> Column:
    """True when every query token is among the article tokens.

    A set difference (hash based, linear), so the article tokens are built
    once per row rather than once per query token.
    """
    return F.size(F.array_except(query_tok, article_tok)) == 0


def source_items(sources: str | None) -> list[str]:
    """The slugs of a comma-separated source list: trimmed, lower-cased, non-empty."""
    if sources is None:
        return []
    return [s.strip().lower() for s in sources.split(",") if s.strip()]


def filter_keywords(articles: DataFrame, keywords: str | None) -> DataFrame:
    """Articles whose tokens include every query token (all, for no tokens)."""
    q = query_tokens(F.lit(keywords))
    return articles.where(contains_all(q, article_tokens()))


def filter_language(articles: DataFrame, language: str | None = DEFAULT_LANGUAGE) -> DataFrame:
    """Articles in ``language`` (exact match); a null parameter keeps all rows.

    A plain equality, so it is pushed into the parquet scan.
    """
    if language is None:
        return articles
    return articles.where(F.col("language") == F.lit(language))


def filter_sources(articles: DataFrame, directory: DataFrame,
                   sources: str | None = DEFAULT_SOURCES) -> DataFrame:
    """Articles from the listed slugs, matched on ``source.id`` or listed name.

    The names come from the source directory rows whose slug is listed: at
    most one per listed slug (slugs are unique), so the lookup is bounded by
    the parameter, not by the data.
    """
    items = source_items(sources)
    if not items:
        return articles
    names = [r["name"] for r in directory.where(F.col("source_id").isin(items))
             .select("name").distinct().collect() if r["name"] is not None]
    cond = F.col("source.id").isin(items)
    if names:
        cond = cond | F.col("source.name").isin(names)
    return articles.where(F.coalesce(cond, F.lit(False)))


def directory_coverage(articles: DataFrame, directory: DataFrame) -> DataFrame:
    """Articles per source name, and whether the source directory lists it.

    Sources missing from the directory (blogs, aggregators) cannot be chosen
    by slug in a search except through ``source.id``; this report shows how
    many articles that concerns. ``with_slug`` counts articles that carry a
    ``source.id``. The directory's names are reduced to distinct values before
    the join, so a name listed twice cannot double an article.
    """
    names = directory.where(F.col("name").isNotNull()).select("name").distinct() \
        .withColumn("listed", F.lit(True))
    counts = (articles.groupBy(F.col("source.name").alias("source"))
              .agg(F.count(F.lit(1)).alias("articles"),
                   F.count(F.col("source.id")).alias("with_slug")))
    return (counts.join(names, counts["source"] == names["name"], "left")
            .select("source", F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
                    "articles", "with_slug"))


def with_published_at(articles: DataFrame, name: str = "published_at") -> DataFrame:
    """Articles plus their parsed publish instant (null when unparsed)."""
    return articles.withColumn(name, D.parse_published_at("publishedAt"))


def date_condition(ts, date_from, date_to) -> Column:
    """``ts`` on or after ``date_from`` 00:00 UTC and before the day after ``date_to``.

    Bounds are DATE columns; a null bound is unset. An unparsed ``ts`` fails
    any set bound.
    """
    lo = F.when(date_from.isNull(), F.lit(True)).otherwise(ts >= D.day_start(date_from))
    hi = F.when(date_to.isNull(), F.lit(True)).otherwise(ts < D.day_start(F.date_add(date_to, 1)))
    return F.coalesce(lo & hi, F.lit(False))


def filter_dates(articles: DataFrame, date_from: str | None, date_to: str | None) -> DataFrame:
    """Articles published within the inclusive UTC day range; unset bounds skipped."""
    parsed = with_published_at(articles)
    if date_from is None and date_to is None:
        return parsed
    lo = F.to_date(F.lit(date_from)) if date_from is not None else F.lit(None).cast("date")
    hi = F.to_date(F.lit(date_to)) if date_to is not None else F.lit(None).cast("date")
    return parsed.where(date_condition(F.col("published_at"), lo, hi))


def article_search(articles: DataFrame, directory: DataFrame, keywords: str | None = "halvern",
                   language: str | None = DEFAULT_LANGUAGE, sources: str | None = None,
                   date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    """Articles passing every set filter; unset (None) filters are skipped.

    The language test goes first so it reaches the scan; text cleaning then
    runs only on the articles that remain. Adds ``published_at``.
    """
    hits = filter_language(articles, language)
    if sources is not None:
        hits = filter_sources(hits, directory, sources)
    if keywords is not None:
        hits = filter_keywords(hits, keywords)
    return filter_dates(hits, date_from, date_to)


def search_page(hits: DataFrame, page: int = 2, size: int = 100) -> DataFrame:
    """One numbered page of hits, newest first, with the 1-based ``rank``.

    Hits are ordered by ``published_at`` descending (unparsed last), then
    ``article_id``. Each task keeps only its first ``page * size`` rows before
    the final merge, so no task ever sees the whole hit list.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    order = [F.col("published_at").desc_nulls_last(), F.col("article_id").asc()]
    skip = (page - 1) * size
    top = hits.select("article_id", "published_at").orderBy(*order).limit(page * size)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") > skip).select("article_id", "rank")


# --- replay of logged search requests -------------------------------------

def normalize_requests(requests: DataFrame) -> DataFrame:
    """Logged requests with their settings parsed for replay.

    Adds ``qtok`` (query tokens), ``lang`` (null means 'en'), ``items``
    (listed slugs, null when unrestricted), ``dfrom``/``dto`` (DATE bounds)
    and ``valid`` (false when a bound is not a real ``yyyy-MM-dd`` day or
    ``dfrom`` is after ``dto``).
    """
    items = F.filter(F.transform(F.split(F.col("sources"), ","), lambda s: F.lower(F.trim(s))),
                     lambda s: s != "")
    reqs = requests.select(
        "request_id",
        query_tokens(F.col("keywords")).alias("qtok"),
        F.coalesce(F.col("language"), F.lit(DEFAULT_LANGUAGE)).alias("lang"),
        F.when(F.size(items) > 0, F.array_distinct(items)).alias("items"),
        D.parse_day("date_from").alias("dfrom"),
        D.parse_day("date_to").alias("dto"),
        (F.col("date_from").isNotNull() & D.parse_day("date_from").isNull()).alias("bad_from"),
        (F.col("date_to").isNotNull() & D.parse_day("date_to").isNull()).alias("bad_to"),
    )
    valid = ~(F.col("bad_from") | F.col("bad_to") |
              F.coalesce(F.col("dfrom") > F.col("dto"), F.lit(False)))
    return reqs.withColumn("valid", valid).drop("bad_from", "bad_to")


def _searchable(articles: DataFrame, directory: DataFrame, by: str = "article_id") -> DataFrame:
    """What the search rules need of each article: ``lang``, ``skeys``, ``ts`` and the distinct tokens ``atok``.

    ``skeys`` are the source id and the slugs that the directory lists for the source name.
    """
    slugs = (directory.where(F.col("name").isNotNull())
             .groupBy("name").agg(F.collect_set("source_id").alias("name_slugs")))
    source_slugs = F.array_distinct(F.filter(
        F.concat(F.array(F.col("sid")), F.coalesce(F.col("name_slugs"), F.array().cast("array<string>"))),
        lambda s: s.isNotNull()))
    return (articles.where(F.col("language").isNotNull())
            .select(by, F.col("language").alias("lang"),
                    F.col("source.id").alias("sid"), F.col("source.name").alias("sname"),
                    D.parse_published_at("publishedAt").alias("ts"),
                    F.array_distinct(article_tokens()).alias("atok"))
            .join(slugs, F.col("sname") == F.col("name"), "left")
            .select(by, "lang", source_slugs.alias("skeys"), "ts", "atok"))


def article_index(articles: DataFrame, directory: DataFrame) -> DataFrame:
    """Index rows of each article: one per (language, key), carrying the
    small attributes needed to check the remaining filters.

    Keys: ``t:<token>`` for each distinct cleaned token, ``s:<slug>`` for the
    source id and the slugs the directory lists for the source name (also
    kept as ``skeys`` for the source check),
    ``d:<day>`` for the UTC publish day, and ``a:`` for every article.
    """
    day = D.utc_day(F.col("ts"))
    keys = F.concat(
        F.transform("atok", lambda t: F.concat(F.lit("t:"), t)),
        F.transform("skeys", lambda s: F.concat(F.lit("s:"), s)),
        F.when(day.isNotNull(), F.array(F.concat(F.lit("d:"), day.cast("string"))))
        .otherwise(F.array().cast("array<string>")),
        F.array(F.lit("a:")),
    )
    return _searchable(articles, directory).select("article_id", "lang", "skeys", "ts", F.explode(keys).alias("key"))


def _request_probes(reqs: DataFrame, span: Column) -> DataFrame:
    """Probe keys of each valid request: its most selective available filter.

    Requests with query tokens probe every token (all must match); else the
    listed slugs (any may match); else each day of the date range, clipped to
    the corpus's day span; else every article of the language.
    """
    # greatest/least skip nulls, so an unset bound takes the corpus bound.
    staged = (reqs.where("valid")
              .withColumn("span", span)
              .withColumn("plo", F.greatest(F.col("dfrom"), F.col("span.lo")))
              .withColumn("phi", F.least(F.col("dto"), F.col("span.hi")))
              .withColumn("days", F.when(F.col("plo") <= F.col("phi"), F.sequence("plo", "phi"))
                          .otherwise(F.array().cast("array<date>"))))
    has_tok = F.size("qtok") > 0
    keys = (F.when(has_tok, F.transform("qtok", lambda t: F.concat(F.lit("t:"), t)))
            .when(F.col("items").isNotNull(), F.transform("items", lambda s: F.concat(F.lit("s:"), s)))
            .when(F.col("dfrom").isNotNull() | F.col("dto").isNotNull(),
                  F.transform("days", lambda d: F.concat(F.lit("d:"), d.cast("string"))))
            .otherwise(F.array(F.lit("a:"))))
    need = F.when(has_tok, F.size("qtok")).otherwise(F.lit(1))
    return staged.select("request_id", "lang", "items", "dfrom", "dto",
                         need.alias("need"), F.explode(keys).alias("key"))


def save_article_index(index: DataFrame, table: str, buckets: int = 64, mode: str = "create") -> None:
    """Store an ``article_index`` as a table bucketed and sorted by (lang, key).

    Replays then read the stored index instead of re-tokenising the corpus,
    and a sort-merge join against it shuffles only the request side.
    ``mode`` is create (fail if the table exists), append or overwrite.
    """
    save = {"create": "errorifexists", "append": "append", "overwrite": "overwrite"}[mode]
    (index.write.mode(save).bucketBy(buckets, "lang", "key").sortBy("lang", "key")
     .saveAsTable(table))


def _passes(items, dfrom, dto, skeys, ts) -> Column:
    """Whether an article passes a request's source and date rules.

    A listed slug matches the article's source id or a slug the directory gives
    its source name: both are in ``skeys``.
    """
    source_ok = items.isNull() | F.arrays_overlap(items, skeys)
    return source_ok & F.when(dfrom.isNull() & dto.isNull(), F.lit(True)).otherwise(date_condition(ts, dfrom, dto))


def _rarest_words(probes: DataFrame, needed: DataFrame) -> DataFrame:
    """Requests for several words, with all of them as ``words`` and the one that fewest articles have as ``key``."""
    held = needed.groupBy("lang", "key").agg(F.count(F.lit(1)).alias("articles"))
    return (probes.join(held, ["lang", "key"], "left").groupBy("request_id", "lang", "items", "dfrom", "dto")
            .agg(F.collect_set("key").alias("words"),
                 F.min_by("key", F.struct(F.coalesce("articles", F.lit(0)), "key")).alias("key")))


def _hits(requests: DataFrame, entries: DataFrame, by: str) -> DataFrame:
    """(request_id, ``by``) where an index entry has the request's key and all its ``words``, and passes its rules.

    Articles that share a url are first gathered in one entry for each key, so a
    request meets the url once and its hits need no grouping.
    """
    def fits(of) -> Column:
        return ((F.size(F.array_except("words", of("held"))) == 0)
                & _passes(F.col("items"), F.col("dfrom"), F.col("dto"), of("skeys"), of("ts")))

    if by == "article_id":
        # With several listed slugs, the first that the article has stands for it.
        slug = F.concat(F.lit("s:"), F.get(F.array_intersect("items", "skeys"), F.lit(0)))
        return (requests.join(entries, ["lang", "key"]).where(fits(F.col))
                .where(~F.col("key").startswith("s:") | (F.col("key") == slug)).select("request_id", by))
    versions = entries.groupBy("lang", "key", by).agg(F.collect_set(F.struct("held", "skeys", "ts")).alias("versions"))
    return (requests.join(versions, ["lang", "key"])
            .where(F.exists("versions", lambda v: fits(v.getField))).select("request_id", by))


def batch_request_search(requests: DataFrame, articles: DataFrame, directory: DataFrame,
                         index: DataFrame | None = None, by: str = "article_id") -> DataFrame:
    """Every logged request replayed against the corpus: (request_id, article_id).

    An equi-join of request probe keys with an article key index, on
    (language, key), so only candidate pairs that share a token, slug, day or
    language are formed, never all request-article pairs. Candidates are
    checked against every remaining filter of the request. A request for
    several words meets only the articles with its rarest one, which bring
    the other words they have. Each pair comes out once as it is, so none
    takes memory or is shuffled. ``index`` is
    a stored ``article_index`` of the same articles; without it the index is
    built from ``articles`` on the fly. With ``by`` "url" the rows are
    (request_id, url), one for each distinct url among a request's articles.
    """
    reqs = normalize_requests(requests)
    index = article_index(articles, directory) if index is None else index
    day = D.utc_day(D.parse_published_at("publishedAt"))
    # First and last publish day of the corpus: one scalar subquery.
    span = (articles.select(day.alias("d"))
            .agg(F.struct(F.min("d").alias("lo"), F.max("d").alias("hi"))).scalar())
    probes = _request_probes(reqs, span)
    if by != "article_id":
        # Articles of one url may differ in source and day: only the key of all articles meets the url once.
        wordless = reqs.where(F.col("valid") & (F.size("qtok") == 0))
        probes = probes.where("key like 't:%'").union(wordless.select(
            "request_id", "lang", "items", "dfrom", "dto", F.lit(1).alias("need"), F.lit("a:").alias("key")))
    # Keep only index rows some request probes. The distinct probe keys are
    # far fewer than the probes; under Spark's broadcast limit this drops
    # unneeded index rows before any shuffle of the index.
    wanted = probes.select("lang", "key").distinct()
    needed = index.join(wanted, ["lang", "key"], "left_semi")
    if by != "article_id":
        needed = needed.join(articles.select("article_id", by), "article_id")
    needed = needed.checkpoint()

    no_words = F.array().cast("array<string>")
    one = _hits(probes.where("need = 1").withColumn("words", no_words), needed.withColumn("held", no_words), by)

    several = probes.where("need > 1")
    rarest = _rarest_words(several, needed)
    texts = (needed.join(several.select("lang", "key").distinct(), ["lang", "key"], "left_semi")
             .groupBy("article_id", *{by} - {"article_id"}, "lang", "skeys", "ts")
             .agg(F.collect_set("key").alias("held")).where(F.size("held") > 1)
             .withColumn("key", F.explode("held"))
             .join(rarest.select("lang", "key").distinct(), ["lang", "key"], "left_semi"))
    return one.union(_hits(rarest, texts, by))


def request_hit_counts(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches per logged request, 0 for requests matching nothing."""
    counts = matches.groupBy("request_id").agg(F.count(F.lit(1)).alias("hits"))
    return (requests.select("request_id").join(counts, "request_id", "left")
            .select("request_id", F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits")))


def search_comparison(requests: DataFrame, responses: DataFrame, articles: DataFrame, directory: DataFrame,
                      matches: DataFrame) -> DataFrame:
    """What the search service returned for each request beside what the own search found.

    Articles are told apart by url and count once per request; ``matches`` holds
    each (request_id, url) that the own search found once. ``missed`` are in
    the corpus but were not found, ``absent`` are not in the corpus. Each row says
    how much of ``returned`` is ``agreed``, ``missed`` and ``absent``.

    The matches grow with requests times articles, so they are only counted
    where they arise. Whether a returned article is among them is told by the
    search rules on that article.
    """
    returned = (responses.select("request_id", F.explode("articles.url").alias("url"))
                .where("url is not null").distinct().checkpoint())
    rules = normalize_requests(requests).where("valid")
    texts = _searchable(articles.join(returned.select("url").distinct(), "url", "left_semi"), directory, "url")
    passes = _passes(*[F.col(c) for c in ("items", "dfrom", "dto", "skeys", "ts")])
    agreed = (returned.join(rules, "request_id").join(texts, ["url", "lang"])
              .where(contains_all("qtok", "atok") & passes)
              .select("request_id", "url").distinct().withColumn("agreed", F.lit(True)))
    corpus = articles.select("url").distinct().withColumn("held", F.lit(True))
    agrees, held = F.col("agreed").isNotNull(), F.col("held").isNotNull()
    counts = (returned.join(corpus, "url", "left").join(agreed, ["request_id", "url"], "left").groupBy("request_id")
              .agg(F.count(F.lit(1)).alias("returned"), F.count_if(agrees).alias("agreed"),
                   F.count_if(held & ~agrees).alias("missed"), F.count_if(~held).alias("absent")))
    found = matches.groupBy("request_id").agg(F.count(F.lit(1)).alias("found"))
    return (requests.select("request_id").join(counts, "request_id", "left").join(found, "request_id", "left").na.fill(0)
            .select("request_id", "returned", "found", "agreed", "missed", "absent"))
