"""Cleaning, tokens and word statistics on hand-derived cases."""

from pyspark.sql import functions as F

from newsflow.functions import text as X
from newsflow.operators import articles as A

# [input, cleaned once, cleaned twice]
CLEANING = [
    ["Hello,  World!", "hello world", "hello world"],
    ["a - b", "a  b", "a b"],
    ["- AI & ML -", " ai  ml ", "ai ml"],
    ["It's U.S.-made", "its usmade", "its usmade"],
    ["Caf\u00e9 \u00d1and\u00fa", "caf and", "caf and"],
    ["a\u00a0b\tc\nd\u001fe", "a b c d e", "a b c d e"],
    ["a\u200bb", "ab", "ab"],
    ["\u0130\u212a", "ik", "ik"],
    ["\u65b0\u95fb \u62a5\u9053", " ", ""],
    ["<li>Hi</li>\u2026 [+12 chars]", "lihili 12 chars", "lihili 12 chars"],
    ["!!!", "", ""],
    ["", "", ""],
    [None, "", ""],
]

# [content, keywords, most_common_word, most_common_count, keyword_count]
ENRICHMENT = [
    ["b a a b", "a", "b", 2, 2],
    ["m z a", "q", "m", 1, 0],
    ["said ai  air ai", "ai", "ai", 2, 2],
    ["new york new york", "new york", "new", 2, 0],
    ["2024 was 2024", "2024", "2024", 2, 2],
    ["AI\tAI\u00a0ai", "ai", "AI", 2, 1],
    ["a  b", "", "a", 1, 0],
    [" ", "ai", "", 0, 0],
    ["", "ai", "", 0, 0],
    [None, "ai", "", 0, 0],
]


def test_clean_once_and_twice(spark):
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(CLEANING)], "i int, x string")
    got = {r.i: (r.c1, r.c2) for r in df.select("i", X.clean_text("x").alias("c1"),
                                                  X.clean_twice("x").alias("c2")).collect()}
    for i, (_, once, twice) in enumerate(CLEANING):
        assert got[i] == (once, twice), CLEANING[i]


def test_word_stats(spark):
    df = spark.createDataFrame([(i, r[0], r[1]) for i, r in enumerate(ENRICHMENT)],
                               "i int, content string, keywords string")
    got = {r.i: (r.most_common_word, r.most_common_count, r.keyword_count)
           for r in A.add_word_stats(df).collect()}
    for i, row in enumerate(ENRICHMENT):
        assert got[i] == tuple(row[2:]), row


def test_tokens_keep_case_and_zero_width(spark):
    df = spark.createDataFrame([(1, "A\u200bb  C, d"), (2, None), (3, " \t ")], "article_id long, content string")
    rows = sorted(tuple(r) for r in A.tokenize_content(df).collect())
    assert rows == [(1, 1, "A\u200bb"), (1, 2, "C,"), (1, 3, "d")]


def test_term_frequencies_match_brute_force(spark):
    texts = ["b a a b c", "", None, "x", "Zz zz ZZ zz", "one two three two three three"]
    df = spark.createDataFrame(list(enumerate(texts)), "article_id long, content string")
    got = sorted(tuple(r) for r in A.term_frequencies(df).collect())
    want = []
    for i, t in enumerate(texts):
        words = [w for w in X_clean(t).split(" ") if w]
        want += [(i, w, words.count(w)) for w in sorted(set(words))]
    assert got == sorted(want)


def X_clean(t):
    import re
    s = " ".join((t or "").lower().split())
    return re.sub(r"[^a-z0-9 ]", "", s)


def test_most_common_tie_goes_to_first_occurrence(spark):
    df = spark.createDataFrame([(1, "z y x y z")], "article_id long, content string")
    r = A.most_common_words(df).first()
    assert (r.most_common_word, r.most_common_count) == ("z", 2)


def test_label(spark):
    df = spark.createDataFrame([(1, "Hi, There!", None, None)],
                               "article_id long, title string, publishedAt string, sname string")
    df = df.select("article_id", "title", "publishedAt", F.struct(F.col("sname").alias("name")).alias("source"))
    assert A.article_labels(df).first().label == "hi there - None - None"


def test_enrichment_plan_has_no_shuffle_or_python(spark):
    df = spark.createDataFrame([(1, "a b")], "article_id long, content string")
    plan = A.add_word_stats(df, "content", F.lit("a"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
