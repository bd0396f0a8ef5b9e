"""The article catalogue on made-up pages."""

import datetime as dt

from newsflow.operators import catalogue
from newsflow.schemas import SEARCH_RESPONSES
from newsflow.session import new_work_dir


def page(response, request, day, *found):
    articles = [{"source": {"id": None, "name": "Post"}, "title": title, "url": url} for url, title in found]
    return {"response_id": response, "request_id": request, "page": 1, "status": "ok",
            "fetched_at": dt.datetime(2026, 5, day), "articles": articles}


def test_entries_don_t_depend_on_the_updates(spark):
    pages = [page(1, 10, 4, ("a", "old"), ("b", "only"), (None, "no link")),
             page(2, 11, 5, ("a", "first"), ("a", "last")),
             page(3, 10, 5, ("b", None)),
             page(4, 99, 3, ("a", "older"))]
    requests = spark.createDataFrame([(10, "Sea, Wind"), (11, " harbor "), (12, "unused")], "request_id long, keywords string")
    at_once, stepwise = new_work_dir(spark, "test"), new_work_dir(spark, "test")
    catalogue.update(spark.createDataFrame(pages, SEARCH_RESPONSES), at_once)
    for step in (pages[:1], pages[1:3], pages[1:3], pages):
        catalogue.update(spark.createDataFrame(step, SEARCH_RESPONSES), stepwise)
    for path in (at_once, stepwise):
        got = {r.url: r for r in catalogue.entries(catalogue.read_sightings(spark, path), requests).collect()}
        assert set(got) == {"a", "b"}
        a, b = got["a"], got["b"]
        assert (a.title, a.source, a.sightings, a.searches, a.keywords) == ("last", "Post", 4, 3, ["harbor", "sea wind"])
        assert (a.first_seen.day, a.last_seen.day) == (3, 5)
        assert (b.title, b.sightings, b.searches, b.keywords) == (None, 2, 1, ["sea wind"])


def test_empty_catalogue(spark):
    none = catalogue.read_sightings(spark, new_work_dir(spark, "test"))
    assert catalogue.entries(none, spark.createDataFrame([], "request_id long, keywords string")).count() == 0
