"""Copied passages and source influence against plain versions."""

import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsflow.operators.passages import copied_passages, source_influence
from newsflow.plans import analytics
from newsflow.sources import tables
from tests.conftest import data_dir


def plain_passages(text, other, least):
    """Passages found by looking up every stretch of signs as a string."""
    def letters(t):
        t = re.sub(r"\[\+\d+ chars\]\s*\Z", "", t or "")
        at = [k for k, c in enumerate(t) if unicodedata.category(c)[0] in "LN"]
        return "".join(t[k].lower()[0] for k in at), at, t

    (mine, at, whole), (theirs, _, _) = letters(text), letters(other)
    held = [mine[k : k + least] in theirs for k in range(len(mine) - least + 1)] + [False]
    found, start = [], None
    for k, hit in enumerate(held):
        if hit and start is None:
            start = k
        elif not hit and start is not None:
            end = k + least - 2
            found.append((at[start] + 1, end - start + 1, whole[at[start] : at[end] + 1]))
            start = None
    return found


def check(spark, articles, reprints, least):
    a, r = ([(x[0], x.content) for x in t.select(t.columns[0], "content").collect()] for t in (articles, reprints))
    want = {(rid, aid, *p) for rid, text in r for aid, other in a for p in plain_passages(text, other, least)}
    got = [tuple(x) for x in copied_passages(articles, reprints, least).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    return want


def test_small_texts(spark):
    # Made-up texts.
    originals = ["The harbor, it is said, opens at noon. [+9 chars]", "THE HARBOR it is said opens at noon!", "x y z", None, "",
                 "Ölpreis: Größe 12, Ärger über Öl", "ab" * 30]
    copies = ["News! the harbor (it is said) OPENS late; the harbor it is said opens at noon", "ÖLPREIS größe 12 ärger",
              "ab" * 9 + "c" + "ba" * 9, "😀 the harbor it, is said [+12 chars]", None, "  ", "too short"]
    articles = spark.createDataFrame(list(enumerate(originals)), "article_id long, content string")
    reprints = spark.createDataFrame(list(enumerate(copies)), "reprint_id long, content string")
    for least in (1, 2, 10, 16):
        assert check(spark, articles, reprints, least)
    assert copied_passages(articles.limit(0), reprints).count() == copied_passages(articles, reprints.limit(0)).count() == 0


def test_stored_reprints(spark):
    path = data_dir("sf0.001")
    assert check(spark, tables.news_articles(spark, path), tables.news_reprints(spark, path), 50)


def test_influence_solves_its_equations(spark):
    path = data_dir("sf0.01")
    articles, reprints = tables.news_articles(spark, path), tables.news_reprints(spark, path)
    passages = copied_passages(articles, reprints).checkpoint()
    name = F.col("source.name").alias("name")
    of = {r.article_id: r.name for r in articles.select("article_id", name).collect()}
    by = {r.reprint_id: r.name for r in reprints.select("reprint_id", name).collect()}
    letters = defaultdict(Counter)
    for p in passages.collect():
        letters[p.reprint_id][p.article_id] += p.letters
    names = sorted({*of.values(), *by.values()} - {None})
    w = np.zeros((len(names), len(names)))
    for reprint, found in letters.items():
        a, b = by[reprint], of[min(found, key=lambda k: (-found[k], k))]
        if a and b and a != b:
            w[names.index(a), names.index(b)] += 1
    made = w.sum(axis=1)
    step = np.where(made[:, None] > 0, w / np.maximum(made, 1)[:, None], 1 / len(names))
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * step.T, np.full(len(names), 0.15 / len(names)))
    got = {r.source: r for r in analytics.source_influence(spark, path).collect()}
    assert sorted(got) == names and made.sum() > 0
    for k, source in enumerate(names):
        assert got[source].influence == pytest.approx(want[k], abs=1e-9)
        assert (got[source].reprints_made, got[source].reprinted) == (made[k], w[:, k].sum())


def test_influence_without_rows(spark):
    path = data_dir("sf0.001")
    articles, reprints = tables.news_articles(spark, path).limit(0), tables.news_reprints(spark, path).limit(0)
    assert source_influence(articles, reprints, copied_passages(articles, reprints)).count() == 0


def test_no_join_collects_texts_or_marks_in_the_driver(spark):
    # Made-up texts, so small that Spark would broadcast them if left to choose.
    articles = spark.createDataFrame([(1, "the harbor opens at noon")], "article_id long, content string")
    reprints = spark.createDataFrame([(2, "News: the harbor opens late")], "reprint_id long, content string")
    plan = copied_passages(articles, reprints, 10)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
