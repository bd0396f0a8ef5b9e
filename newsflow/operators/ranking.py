"""Ranked search: the best-matching corpus articles of every logged search.

Searches with the same settings are answered once. Each finds its candidates by
its rarest word alone; its other words are then looked up for those articles
only, so a common word beside a rare one costs no more than the rare one. Words
come with their places in the article, which quoted phrases are checked on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsflow.functions import dates as D
from newsflow.functions import text as X
from newsflow.operators import search as S

QUOTED = '["“”]([^"“”]*)["“”]'


def phrases(keywords: str) -> Column:
    """The words of each text between double quotes, straight or curly; phrases without words are left out."""
    quoted = F.regexp_extract_all(F.coalesce(F.col(keywords), F.lit("")), F.lit(QUOTED), F.lit(1))
    return F.array_distinct(F.filter(F.transform(quoted, lambda q: X.space_tokens(X.clean_twice(q))), lambda p: F.size(p) > 0))


def article_words(articles: DataFrame, directory: DataFrame) -> DataFrame:
    """One row per article and distinct word, with the word's places and what the search filters need.

    A gap between title, description and content keeps phrases from running across them.
    """
    slugs = (directory.where("name is not null").groupBy("name").agg(F.collect_set("source_id").alias("listed")))
    gap = F.array(F.lit(""))
    words = F.concat(X.space_tokens(X.clean_text("title")), gap, X.space_tokens(X.clean_text("description")), gap,
                     X.space_tokens(X.clean_text("content")))
    listed = F.coalesce("listed", F.array().cast("array<string>"))
    staged = (articles.select("article_id", F.col("language").alias("lang"), F.col("source.id").alias("slug"),
                              F.col("source.name").alias("name"), D.parse_published_at("publishedAt").alias("ts"),
                              X.sorted_positions(words).alias("places"))
              .join(slugs, "name", "left")
              .withColumn("starts", X.run_starts("places")))
    run = F.transform("starts", lambda start, k: F.struct(
        F.get("places", start)["w"].alias("word"),
        F.slice("places", start + 1, F.coalesce(F.get("starts", k + 1), F.size("places")) - start)["p"].alias("at")))
    return (staged.select("article_id", "lang", "ts", F.array_append(listed, F.col("slug")).alias("slugs"),
                          (F.size("places") - 2).alias("length"), F.explode(run).alias("run"))
            .select("article_id", "lang", "ts", "slugs", "length", "run.*").where("word != ''"))


def _settings(requests: DataFrame) -> DataFrame:
    """Valid requests with their phrases and ``setting``, which is equal for searches that must get the same answer."""
    reqs = (S.normalize_requests(requests).where("valid").drop("valid")
            .join(requests.select("request_id", phrases("keywords").alias("phrases")), "request_id"))
    sets = [F.array_sort(c).alias(c) for c in ("qtok", "items", "phrases")]
    return reqs.withColumn("setting", F.sha2(F.to_json(F.struct(*sets, "lang", "dfrom", "dto")), 256))


def _stands(phrase: Column, places: Column) -> Column:
    """Whether the words of a phrase stand side by side, given the places of each word."""
    starts = F.transform(phrase, lambda word, k: F.transform(places[word], lambda at: at - k))
    return F.size(F.aggregate(starts, F.get(starts, F.lit(0)), F.array_intersect)) > 0


def ranked_search(requests: DataFrame, articles: DataFrame, directory: DataFrame, n: int = 100) -> DataFrame:
    """(request_id, article_id, rank, score): the ``n`` best hits of each request by BM25 (k1 = 1.2, b = 0.75).

    Hits pass all filters of the request and hold its quoted phrases. Equal
    scores are ordered newest first, then by ``article_id``. Without words every
    score is 0. Word statistics cover the whole corpus, whatever the language.
    """
    reqs = _settings(requests).checkpoint()
    searches = reqs.groupBy("setting").agg(F.min_by(F.struct(
        "request_id", "qtok", "phrases", "lang", "items", "dfrom", "dto"), "request_id").alias("s")).select(
        F.col("s.request_id").alias("search"), "setting", "s.*").drop("request_id")
    terms = searches.select("search", "qtok", F.explode(F.array_union("qtok", F.flatten("phrases"))).alias("word"))
    words = (article_words(articles, directory)
             .join(terms.select("word").distinct(), "word", "left_semi").checkpoint())
    tokens = F.size(S.article_tokens())
    corpus = articles.agg(F.count(F.lit(1)).alias("rows"), F.avg(tokens).alias("mean")).first()

    # A word that no article holds leaves its search without hits: such searches drop out below.
    held = words.groupBy("word").agg(F.count(F.lit(1)).alias("articles"))
    idf = F.log(1 + (corpus.rows - F.col("articles") + 0.5) / (F.col("articles") + 0.5))
    terms = terms.join(held, "word", "left").select(
        "search", "word", F.coalesce("articles", F.lit(0)).alias("articles"),
        F.when(F.array_contains("qtok", F.col("word")), idf).otherwise(0.0).alias("idf"))
    rarest = terms.groupBy("search").agg(F.min_by(F.struct("word", "idf"), F.struct("articles", "word")).alias("first"),
                                         F.count(F.lit(1)).alias("need")).select("search", "first.*", "need")

    count = F.size("at")
    mean = F.lit(corpus.mean or 1.0)
    weight = F.col("idf") * 2.2 * count / (count + 0.3 + 0.9 * F.col("length") / mean)
    from_source = F.col("items").isNull() | F.coalesce(F.arrays_overlap("items", "slugs"), F.lit(False))
    undated = F.col("dfrom").isNull() & F.col("dto").isNull()
    in_time = undated | S.date_condition(F.col("ts"), F.col("dfrom"), F.col("dto"))
    found = (searches.join(rarest, "search").join(words, ["word", "lang"]).where(from_source & in_time)
             .select("search", "article_id", "ts", "need", "phrases", "word", "at", weight.alias("weight")))
    others = terms.join(rarest.select("search", "word"), ["search", "word"], "left_anti").select("search", "word", "idf")
    more = (found.where("need > 1").select("search", "article_id", "ts", "need", "phrases").join(others, "search")
            .join(words.select("article_id", "word", "at", "length"), ["article_id", "word"])
            .select("search", "article_id", "ts", "need", "phrases", "word", "at", weight.alias("weight")))
    # A search's words alone are gathered, and only where phrases need their places.
    place = F.when(F.size("phrases") > 0, F.struct("word", "at"))
    hits = (found.union(more).groupBy("search", "article_id", "ts", "need", "phrases")
            .agg(F.count(F.lit(1)).alias("matched"), F.round(F.sum("weight"), 6).alias("score"),
                 F.map_from_entries(F.collect_list(place)).alias("places"))
            .where("matched = need").where(F.forall("phrases", lambda p: _stands(p, F.col("places"))))
            .select("search", "article_id", "ts", "score"))

    wordless = searches.where("size(qtok) = 0").select(F.col("search").alias("request_id"))
    others = S.batch_request_search(requests.join(wordless, "request_id", "left_semi"), articles, directory)
    dated = articles.select("article_id", D.parse_published_at("publishedAt").alias("ts"))
    hits = hits.union(others.join(dated, "article_id").select("request_id", "article_id", "ts", F.lit(0.0)))

    order = Window.partitionBy("search").orderBy(F.desc("score"), F.desc_nulls_last("ts"), "article_id")
    best = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return (reqs.select("request_id", "setting").join(searches.select("setting", "search"), "setting")
            .join(best, "search").select("request_id", "article_id", "rank", "score"))
