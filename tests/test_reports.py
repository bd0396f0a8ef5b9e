"""Report ordering, ties and null handling on hand-derived rows."""

from newsflow.operators import reports as RP

# [source, most_common_word, most_common_count]
INPUT = [["p", "the", 5], ["p", "the", 3], ["p", "ai", 4], ["q", "the", 2], ["q", "a", 6],
         ["r", "", 0], ["r", None, None], ["s", "x", None]]


def news(spark):
    return spark.createDataFrame(INPUT, "source string, most_common_word string, most_common_count int")


def rows(df):
    return [list(r) for r in df.collect()]


def test_top_sources(spark):
    assert rows(RP.top_sources(news(spark), 5)) == [["p", 3], ["q", 2], ["r", 2], ["s", 1]]


def test_top_words(spark):
    assert rows(RP.top_words(news(spark), 5)) == [["the", 10], ["a", 6], ["ai", 4], ["", 0], ["x", None]]


def test_first_n_is_global(spark):
    assert rows(RP.source_words_first_n(news(spark), 3)) == [["p", "the", 8], ["p", "ai", 4], ["q", "a", 6]]


def test_top_words_per_source(spark):
    got = rows(RP.top_words_per_source(news(spark), 1).orderBy("source"))
    assert got == [["p", "the", 8, 1], ["q", "a", 6, 1], ["r", "", 0, 1]]


def test_corpus_top_words_counts_every_token(spark):
    df = spark.createDataFrame([("b a b",), ("a a",), ("",), (None,)], "content string")
    assert rows(RP.corpus_top_words(df, 2)) == [["a", 3], ["b", 2]]
