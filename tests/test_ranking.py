"""Ranked search against a plain ranking of all articles, on small made-up rows and the stored searches."""

import math
import re

import pytest

from newsflow.functions import dates as D
from newsflow.functions import text as X
from newsflow.operators import search as S
from newsflow.operators.ranking import ranked_search
from newsflow.schemas import TABLE_SCHEMAS
from newsflow.sources import tables
from tests.conftest import data_dir

FIELDS = ("title", "description", "content")


def plain_ranking(requests, articles, directory, n):
    """Score every hit of the plain replay in Python."""
    cleaned = articles.select("article_id", D.parse_published_at("publishedAt").alias("ts"),
                              *[X.clean_text(c).alias(c) for c in FIELDS]).collect()
    fields = {r.article_id: [r[c].split() for c in FIELDS] for r in cleaned}
    words = {a: sum(f, []) for a, f in fields.items()}
    time = {r.article_id: r.ts.timestamp() if r.ts else -math.inf for r in cleaned}
    mean = sum(map(len, words.values())) / max(1, len(words))
    typed = {r.request_id: r.keywords or "" for r in requests.collect()}
    clean = lambda text: re.sub("[^a-z0-9 ]", "", re.sub(r"\s+", " ", text.lower()).strip()).split()
    held = lambda token: sum(token in w for w in words.values())
    found = {}
    for r in S.batch_request_search(requests, articles, directory).collect():
        keywords, held_words = typed[r.request_id], words[r.article_id]
        quoted = [clean(p) for p in re.findall('["“”]([^"“”]*)["“”]', keywords)]
        if not all(any(f[k : k + len(p)] == p for f in fields[r.article_id] for k in range(len(f) + 1)) for p in quoted):
            continue
        score = 0.0
        for token in set(clean(keywords)):
            d, f = held(token), held_words.count(token)
            score += math.log(1 + (len(words) - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(held_words) / mean)
        found.setdefault(r.request_id, []).append((-round(score, 6), -time[r.article_id], r.article_id))
    return {(q, a): (k, -s) for q, hits in found.items() for k, (s, _, a) in enumerate(sorted(hits)[:n], 1)}


def check(spark, requests, articles, directory, n):
    got = {(r.request_id, r.article_id): (r["rank"], r.score)
           for r in ranked_search(requests, articles, directory, n).collect()}
    want = plain_ranking(requests, articles, directory, n)
    assert got.keys() == want.keys()
    for key, (rank, score) in want.items():
        assert got[key][0] == rank and got[key][1] == pytest.approx(score, abs=2e-6)
    return got


def made_up(spark, searches):
    texts = [("Harbor council meets", "The harbor", "storm storm over the harbor"), ("Storm", None, "council of the harbor"),
             ("Council harbor", "harbor", "Harbor"), (None, None, None), ("harbor", "council", "harbor -  council, again"),
             ("storm harbor", "", "storm harbor"), ("storm harbor", "", "storm harbor")]
    rows = [(k, None if k == 3 else "en", {"id": "bay" if k % 2 else None, "name": "Bay News"}, *t, f"2026-05-0{1 + k % 3}T10:00:00Z")
            for k, t in enumerate(texts)]
    named = spark.createDataFrame(rows, "article_id long, language string, source struct<id:string,name:string>, title string, "
                                        "description string, content string, publishedAt string")
    columns = TABLE_SCHEMAS["search_requests"]
    settings = [{"request_id": k, **s} for k, s in enumerate(searches)]
    requests = spark.createDataFrame([tuple(s.get(f.name) for f in columns) for s in settings],
                                     ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns))
    directory = spark.createDataFrame([("bay", "Bay News"), ("hill", "Hill")], "source_id string, name string")
    return requests, named, directory


def test_phrases_ties_filters_and_searches_without_words(spark):
    # Made-up searches.
    searches = [{"keywords": k} for k in (
        "harbor", "storm harbor", '"harbor council"', "“Harbor, Council” storm", '"council harbor" "storm', "HARBOR", "nothing",
        'harbor "nothing here"', None, '""', 'x"harbor council"', '"harbor harbor"', '"storm storm over" "the harbor"')]
    searches += [{"keywords": "harbor", "sources": "hill"}, {"keywords": "harbor", "sources": " Bay,"},
                 {"keywords": "harbor", "date_from": "2026-05-02"}, {"keywords": "harbor", "date_from": "2026-13-02"},
                 {"keywords": "", "date_to": "2026-05-01"}, {"keywords": "harbor", "language": "de"}]
    got = check(spark, *made_up(spark, searches), n=3)
    assert {a for q, a in got if q == 2} == {4, 0}
    assert [a for q, a in got if q == 6 or q == 18] == []
    assert {a for q, a in got if q == 0} == {a for q, a in got if q == 5}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_as_plain_ranking_of_stored_searches(spark, folder):
    path = data_dir(folder)
    check(spark, tables.search_requests(spark, path), tables.news_articles(spark, path), tables.news_sources(spark, path), 100)


def test_empty_tables(spark):
    requests, articles, directory = made_up(spark, [{"keywords": "harbor"}, {"keywords": None}])
    assert ranked_search(requests, articles.limit(0), directory).count() == 0
    assert ranked_search(requests.limit(0), articles, directory).count() == 0
