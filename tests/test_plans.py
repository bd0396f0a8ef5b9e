"""Physical plans: pushdown, pruning, no shuffle where none is needed,
partial aggregation and bounded top-k."""

from newsflow.operators import reports as RP
from newsflow.operators import search as S
from newsflow.plans import articles, search
from newsflow.sources import tables
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_language_filter_and_pruning_reach_the_scan(spark):
    p = plan(search.filter_language(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(language), EqualTo(language,en)]" in p
    assert "ReadSchema: struct<article_id:bigint,language:string>" in p


def test_enrichment_is_row_local(spark):
    p = plan(articles.enrich_articles(spark, data_dir("sf0.01")))
    assert "Exchange" not in p and "Python" not in p


def test_reports_aggregate_partially_and_keep_k_rows(spark):
    news = tables.news_articles(spark, data_dir("sf0.01")).selectExpr(
        "source.name AS source", "title AS most_common_word", "1 AS most_common_count")
    p = plan(RP.top_words(news, 5))
    assert "partial_sum" in p and "TakeOrderedAndProject" in p
    p = plan(RP.top_words_per_source(news, 15))
    assert "WindowGroupLimit" in p


def test_search_page_keeps_bounded_rows(spark):
    hits = S.article_search(tables.news_articles(spark, data_dir("sf0.01")),
                            tables.news_sources(spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan(S.search_page(hits, 2, 100))


def test_replay_with_stored_bucketed_index(spark):
    folder = data_dir("sf0.01")
    articles, directory = tables.news_articles(spark, folder), tables.news_sources(spark, folder)
    requests = tables.search_requests(spark, folder)
    S.save_article_index(S.article_index(articles, directory), "default.article_index_test", buckets=8)
    stored = spark.table("default.article_index_test")
    with_index = S.batch_request_search(requests, articles, directory, index=stored)
    on_the_fly = S.batch_request_search(requests, articles, directory)
    assert sorted(with_index.collect()) == sorted(on_the_fly.collect())
    spark.sql("DROP TABLE default.article_index_test")


def test_strict_decode_filters_after_parsing_once(spark):
    from newsflow.plans import messages
    p = plan(messages.decode_strict(spark, data_dir("sf0.01")))
    filters = [line for line in p.splitlines() if "Filter" in line and "FileScan" not in line]
    assert any("reason" in f and "accepted" in f for f in filters)
    assert not any("parse" in f.lower() or "variant" in f.lower() for f in filters)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,world-news)]" in p


def test_replay_groups_pairs_only_for_several_words(spark):
    # Made-up articles and requests. Article 1 has both listed slugs: its own and that of its name.
    articles = spark.createDataFrame(
        [(1, "en", ("a", "Bee"), "2026-05-06T10:00:00Z", "red fox", None, None), (2, "en", ("c", None), None, "red", None, None)],
        "article_id long, language string, source struct<id: string, name: string>, publishedAt string, "
        "title string, description string, content string")
    directory = spark.createDataFrame([("b", "Bee")], "source_id string, name string")
    requests = spark.createDataFrame(
        [(1, None, "a,b"), (2, "red", None), (3, "red fox", None), (4, "red", "b, A"), (5, None, None)],
        "request_id long, keywords string, sources string").selectExpr(
        "*", "'en' AS language", "CAST(null AS string) AS date_from", "CAST(null AS string) AS date_to")
    found = S.batch_request_search(requests, articles, directory)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1), (2, 1), (2, 2), (3, 1), (4, 1), (5, 1), (5, 2)]
    logical = found._jdf.queryExecution().optimizedPlan()
    assert "Aggregate [request_id" in logical.toString()
    assert "Aggregate [request_id" not in logical.children().head().toString()


def test_hits_of_one_word_are_counted_without_grouping_pairs(spark):
    counts = search.request_hit_counts(spark, data_dir("sf0.001"))
    lines = counts._jdf.queryExecution().optimizedPlan().toString().splitlines()
    union = next(k for k, line in enumerate(lines) if line.strip(" :+-").startswith("Union"))
    assert all(k > union for k, line in enumerate(lines) if "Aggregate [request_id" in line and "article_id" in line)


def made_up_search(spark):
    """Made-up articles, of which 2 to 5 are versions of one url, and requests for them."""
    articles = spark.createDataFrame(
        [(1, "en", ("a", "Bee"), "2026-05-06T10:00:00Z", "red fox", "u1"), (2, "en", ("a", None), "2026-05-06T10:00:00Z", "red", "u2"),
         (3, "en", ("c", None), "2026-05-07T10:00:00Z", "red fox", "u2"), (4, "en", ("c", None), None, "fox", "u2"),
         (5, "de", ("a", None), None, "red fox den", "u2"), (6, "en", (None, None), None, None, "u3")],
        "article_id long, language string, source struct<id: string, name: string>, publishedAt string, title string, url string"
    ).selectExpr("*", "CAST(null AS string) AS description", "CAST(null AS string) AS content")
    directory = spark.createDataFrame([("b", "Bee")], "source_id string, name string")
    requests = spark.createDataFrame(
        [(1, "red", None, None), (2, "red fox", "a", None), (3, "fox red", None, "2026-05-07"), (4, "red fox den", None, None),
         (5, None, "a,b,c", None), (6, None, None, "2026-05-06"), (7, "", None, None), (8, "red", None, "no day")],
        "request_id long, keywords string, sources string, date_from string"
    ).selectExpr("*", "CAST(null AS string) AS language", "CAST(null AS string) AS date_to")
    return requests, articles, directory


def test_replay_of_several_words_groups_no_pairs(spark):
    requests, articles, directory = made_up_search(spark)
    found = S.batch_request_search(requests, articles, directory)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 1), (1, 2), (1, 3), (2, 1), (3, 3), (5, 1), (5, 2), (5, 3), (5, 4), (6, 1), (6, 2), (6, 3),
        (7, 1), (7, 2), (7, 3), (7, 4), (7, 6)]
    lines = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in lines if "Aggregate [request_id" in line and "article_id" in line]


def test_comparison_counts_matches_where_they_arise(spark):
    requests, articles, directory = made_up_search(spark)
    matches = S.batch_request_search(requests, articles, directory, by="url")
    assert sorted(tuple(r) for r in matches.collect()) == [
        (1, "u1"), (1, "u2"), (2, "u1"), (3, "u2"), (5, "u1"), (5, "u2"), (6, "u1"), (6, "u2"), (7, "u1"), (7, "u2"), (7, "u3")]
    responses = spark.createDataFrame(
        [(1, [("u1",), ("u2",), ("gone",), (None,)]), (1, [("u2",), ("u3",)]), (2, [("u2",)]), (4, None), (8, [("u1",)]), (9, [("u1",)])],
        "request_id long, articles array<struct<url: string>>")
    compared = S.search_comparison(requests, responses, articles, directory, matches)
    assert sorted(tuple(r) for r in compared.collect()) == [
        (1, 4, 2, 2, 1, 1), (2, 1, 1, 0, 1, 0), (3, 0, 1, 0, 0, 0), (4, 0, 0, 0, 0, 0),
        (5, 0, 2, 0, 0, 0), (6, 0, 2, 0, 0, 0), (7, 0, 3, 0, 0, 0), (8, 1, 0, 0, 1, 0)]
    # The matches are joined with nothing and grouped by request alone.
    lines = matches.groupBy("request_id").count()._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in lines if "Aggregate [request_id" in line and "url" in line]
