"""Trending words against a plain count over all words and days."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from newsflow.functions import dates as D
from newsflow.functions import text as X
from newsflow.operators.trends import trending_words
from newsflow.sources import tables
from tests.conftest import data_dir


def test_marked_words_rise(spark):
    # Made-up articles: "storm" is new on the second day, "sea" is in every article.
    rows = [("2026-05-04T10:00:00Z", "sea calm [+12 chars]"), ("2026-05-04T11:00:00Z", "sea"), (None, "storm"),
            ("2026-05-05T01:00:00Z", "Storm, sea"), ("2026-05-05T02:00:00Z", "storm storm sea"), ("2026-05-05T03:00:00Z", None)]
    got = trending_words(spark.createDataFrame(rows, "publishedAt string, content string")).collect()
    assert [(r.day, r.word, r["rank"], r.articles, r.articles_before) for r in got] == [
        (dt.date(2026, 5, 5), "storm", 1, 2, 0)]


def test_same_as_plain_count(spark):
    articles = tables.news_articles(spark, data_dir("sf0.01"))
    held, totals = defaultdict(Counter), Counter()
    for r in articles.select(D.utc_day(D.parse_published_at("publishedAt")).alias("day"),
                             X.clean_text(F.regexp_replace("content", r"\[\+\d+ chars\]\s*$", "")).alias("c")).collect():
        if r.day:
            totals[r.day] += 1
            held[r.day].update(set(re.split(" +", r.c)) - {""})
    expected = {}
    for day, n in totals.items():
        week = [day - dt.timedelta(k) for k in range(1, 8)]
        before = sum(totals[d] for d in week)
        scores = []
        for word, a in held[day].items() if before else ():
            b = sum(held[d][word] for d in week if d in held)
            p = (a + b) / (n + before)
            score = (a / n - b / before) / math.sqrt(p * (1 - p) * (1 / n + 1 / before)) if p < 1 else 0
            if score > 0:
                scores.append((-round(score, 9), word, a, b))
        expected |= {(day, k): s for k, s in enumerate(sorted(scores)[:10], 1)}
    got = {(r.day, r["rank"]): (-round(r.score, 9), r.word, r.articles, r.articles_before)
           for r in trending_words(articles).collect()}
    assert got == expected
