"""Estimates against exact answers, story clusters and language accuracy."""

from collections import Counter

from pyspark.sql import functions as F

from newsflow.operators import clusters as C
from newsflow.operators import language as L
from newsflow.operators import sketches as K
from newsflow.operators import windows as W
from newsflow.operators.messages import topic_records
from newsflow.sources import tables
from tests.conftest import data_dir


def test_frequent_words_error_bound(spark):
    # Skewed made-up word stream over many tasks; k is small so the summary
    # really prunes.
    words = [f"w{i % 50}" for i in range(20000)] + ["hot"] * 7000 + [f"rare{i}" for i in range(3000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(8)
    k = 40
    est = {r.word: r.count_estimate for r in K.frequent_words(df, k).collect()}
    true = Counter(words)
    n = len(words)
    for w, c in est.items():
        assert true[w] - n / (k + 1) <= c <= true[w]
    assert est["hot"] >= 7000 - n / (k + 1)


def test_approx_top_words_close_to_exact(spark):
    articles = tables.news_articles(spark, data_dir("sf0.01"))
    got = {r.word: r.count_estimate for r in K.approx_top_words(articles, 20).collect()}
    from newsflow.functions import text as X
    exact = (articles.select(F.explode(X.space_tokens(X.clean_text("content"))).alias("word"))
             .groupBy("word").count())
    n = exact.agg(F.sum("count")).first()[0]
    top = exact.orderBy(F.desc("count"), "word").collect()
    truth = {r.word: r["count"] for r in top}
    twentieth = top[19]["count"]
    assert len(got) <= 20
    for w, c in got.items():
        assert abs(truth[w] - c) <= 0.001 * n
    for r in top:
        if r["count"] > twentieth + 0.002 * n:
            assert r.word in got


def test_length_quantiles_are_observed_lengths(spark):
    articles = tables.news_articles(spark, data_dir("sf0.01"))
    q = {r.language: r for r in K.content_length_quantiles(articles).collect()}
    lengths = {}
    for r in articles.where("content is not null").select("language", F.length("content").alias("n")).collect():
        lengths.setdefault(r.language, []).append(r.n)
    for lang, ns in lengths.items():
        ns.sort()
        size = len(ns)
        slack = max(1, int(0.01 * size))
        for p, v in ((0.5, q[lang].p50), (0.9, q[lang].p90), (0.99, q[lang].p99)):
            assert v in ns
            target = p * size
            first, last = ns.index(v), size - 1 - ns[::-1].index(v)
            assert first - slack <= target <= last + 1 + slack, (lang, p, v)


def test_distinct_sources_per_window_close_to_exact(spark):
    recs = topic_records(tables.news_messages(spark, data_dir("sf0.01")))
    est = {r.start: r.sources_estimate for r in W.approx_distinct_sources(recs).collect()}
    exact = (W.message_sources(recs).groupBy(F.window("timestamp", "25 seconds").start.alias("start"))
             .agg(F.countDistinct("source").alias("n")).collect())
    for r in exact:
        if r.n < 10:
            assert est[r.start] == r.n
        else:
            assert abs(est[r.start] - r.n) <= 0.05 * r.n


def test_story_clusters_group_copies_only(spark):
    # Made-up stories: two re-fetches of one story (different truncation
    # markers), one rewritten copy, two unrelated stories and an empty one.
    story = "the harbor council voted on tuesday to rebuild the old pier after the winter storms"
    rows = [
        (1, "Pier to be rebuilt", "", story + " … [+120 chars]"),
        (2, "Pier to be rebuilt", "", story + " … [+98 chars]"),
        (3, "Pier to be rebuilt", None, story),
        (4, "Market prices fall", "", "grain prices fell sharply across the region as harvest estimates rose again"),
        (5, "Local team wins", "", "the home side scored twice in the second half to win the regional final"),
        (6, None, None, None),
        (7, None, None, None),
    ]
    df = spark.createDataFrame(rows, "article_id long, title string, description string, content string")
    got = {r.article_id: r.cluster_id for r in C.story_clusters(df).collect()}
    assert got[1] == got[2] == got[3] == 1
    assert len({got[4], got[5], got[6], got[7], 1}) == 5


def test_short_and_differing_articles_in_one_bucket(spark):
    rows = [(1, "two words", None, None), (2, "Two words!", None, None), (3, None, None, None), (4, "", "", "")]
    df = spark.createDataFrame(rows, "article_id long, title string, description string, content string")
    assert {r.article_id: r.cluster_id for r in C.story_clusters(df).collect()} == {1: 1, 2: 1, 3: 3, 4: 4}
    # All share the first band; 11 and 12 agree on 78 % of positions, 10 on few.
    sigs = [(10, [0] * 4 + [1] * 28), (11, [0] * 4 + [2] * 28), (12, [0] * 4 + [2] * 21 + [3] * 7)]
    links = C.candidate_links(spark.createDataFrame(sigs, "article_id long, sig array<bigint>")).collect()
    assert {(r.article_id, r.rep) for r in links} == {(12, 11)}


def test_language_held_out_accuracy(spark):
    articles = tables.news_articles(spark, data_dir("sf0.01")).where(F.col("language").isNotNull())
    train, test = articles.randomSplit([0.7, 0.3], seed=7)
    model = L.fit(train)
    pred = L.predict(model, test).join(test.select("article_id", "language", "title", "description", "content"),
                                       "article_id")
    long_enough = pred.where(F.length(F.concat_ws("", "title", "description", "content")) >= 50)
    right = long_enough.where(F.lower("language") == F.col("predicted_language")).count()
    assert right / long_enough.count() >= 0.95
