"""Leading stories of each day, with hand-worked answers and the stored tables."""

import datetime as dt

from newsflow.operators.frontpage import carried_articles, front_page
from newsflow.plans import analytics
from tests.conftest import data_dir

COLUMNS = "long, title string, description string, content string, url string, source struct<name:string>, publishedAt string"


def test_stories_by_sources_then_articles(spark):
    # Made-up articles.
    articles = spark.createDataFrame([
        (1, "  ", None, None, "u1", ("A",), "2026-05-04T08:00:00Z"), (2, "Storm", None, None, "u2", ("A",), "2026-05-04T09:00:00Z"),
        (3, "Storm", None, None, "u2", ("A",), "2026-05-04T09:00:00Z"), (4, "Sea", None, None, "u4", None, "2026-05-04T09:00:00Z"),
        (5, None, None, None, "u5", ("B",), "2026-05-05T09:00:00Z"), (6, "Lost", None, None, "u6", ("C",), "yesterday")],
        f"article_id {COLUMNS}")
    reprints = spark.createDataFrame([(1, "Storm hits", None, None, "u0", ("B",), "2026-05-04T11:00:00+02:00")], f"reprint_id {COLUMNS}")
    stories = [("article-1", "x"), ("article-2", "x"), ("article-3", "x"), ("reprint-1", "x"), ("article-4", "y"),
               ("article-5", "x"), ("article-6", "x")]
    clusters = spark.createDataFrame(stories, "article_id string, cluster_id string")
    carried = carried_articles(articles, reprints)
    got = sorted(tuple(r) for r in front_page(carried, clusters).collect())
    first, second = dt.date(2026, 5, 4), dt.date(2026, 5, 5)
    # The reprint is as early as article 2 and has the smaller url.
    assert got == [(first, "x", 1, "Storm hits", "u0", "B", 2, 3), (first, "y", 2, "Sea", "u4", None, 0, 1),
                   (second, "x", 1, None, None, None, 1, 1)]
    assert front_page(carried, clusters, 1).count() == 2


def test_stored_tables(spark):
    rows = analytics.front_page(spark, data_dir("sf0.01")).collect()
    assert len({(r.day, r.story) for r in rows}) == len(rows)
    for day in {r.day for r in rows}:
        page = sorted((r for r in rows if r.day == day), key=lambda r: r["rank"])
        assert [r["rank"] for r in page] == list(range(1, len(page) + 1)) and len(page) <= 10
        assert page == sorted(page, key=lambda r: (-r.sources, -r.articles, r.story))
    assert max(r.sources for r in rows) > 2
