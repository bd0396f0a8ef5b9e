"""Properties of cleaning and word statistics on generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from newsflow.functions import text as X
from newsflow.operators import articles as A

# Letters, digits, punctuation and many kinds of white space, including the
# separators and no-break spaces the cleaner must treat as space.
ALPHABET = st.sampled_from(list("aAbBzZ09 .,-'!") + [
    "\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x1f", "\x85", "\u00a0", "\u2028", "\u2003",
    "\u3000", "\u200b", "\u00e9", "\u0130", "\u212a", "\u65b0"])
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=40)), min_size=1, max_size=60)


def py_clean(text):
    # Python's str.split() splits on the same white-space set as the cleaner.
    return re.sub(r"[^a-z0-9 ]", "", " ".join((text or "").lower().split()))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_clean_matches_python_and_reaches_fixed_point(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, x string")
    rows = df.select("i", X.clean_text("x").alias("c1"), X.clean_twice("x").alias("c2"),
                     X.clean_text(X.clean_twice("x")).alias("c3")).collect()
    for r in rows:
        assert r.c1 == py_clean(texts[r.i])
        assert r.c3 == r.c2


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS, st.sampled_from(["a", "ab", "b a", "", "z"]))
def test_word_stat_bounds(spark, texts, keyword):
    df = spark.createDataFrame([(i, t, keyword) for i, t in enumerate(texts)],
                               "i int, content string, keywords string")
    for r in A.add_word_stats(df).collect():
        tokens = (r.content or "").split()
        assert r.keyword_count <= r.most_common_count <= len(tokens)
        if tokens:
            best = max(tokens.count(t) for t in tokens)
            first = next(t for t in tokens if tokens.count(t) == best)
            assert (r.most_common_word, r.most_common_count) == (first, best)
        else:
            assert (r.most_common_word, r.most_common_count) == ("", 0)
