"""Text column expressions: cleaning, tokens and per-article word statistics.

All functions return JVM-side Column expressions (regexes and higher-order
array functions), so they run inside Spark's generated code or interpreted
expression evaluation without a Python worker, in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for cleaning and tokenising: tab, LF, VT, FF, CR, the separators
# U+001C-U+001F, NEL U+0085, U+2028, U+2029 and every Unicode space separator
# (Zs, which includes the no-break space). The zero-width space U+200B is not
# white space. Java regex syntax.
WHITESPACE_RUN = r"[\t\n\x0B\f\r\x1C-\x1F\x85\u2028\u2029\p{Zs}]+"

# What survives cleaning: ASCII lower-case letters, digits and the space.
NOT_CLEAN_CHAR = r"[^a-z0-9 ]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Clean one text value.

    Lower-case (full Unicode rules), collapse each white-space run to one
    space and strip it from both ends, then delete every character other than
    a-z, 0-9 and space. Null gives ''. Deletion happens after the strip, so
    the result may keep doubled, leading or trailing spaces: cleaning twice
    reaches a fixed point.
    """
    lowered = F.lower(F.coalesce(_col(c), F.lit("")))
    collapsed = F.trim(F.regexp_replace(lowered, WHITESPACE_RUN, " "))
    return F.regexp_replace(collapsed, NOT_CLEAN_CHAR, "")


def clean_twice(c) -> Column:
    """Clean a value twice: the fixed point used for search keywords."""
    return clean_text(clean_text(c))


def tokens(c) -> Column:
    """Split text into its maximal runs of non-white-space characters.

    Case, punctuation and Unicode are kept; null or blank text gives [].
    """
    return F.array_remove(F.split(F.coalesce(_col(c), F.lit("")), WHITESPACE_RUN), "")


def space_tokens(c) -> Column:
    """Split already-cleaned text on spaces, dropping empty pieces."""
    return F.array_remove(F.split(F.coalesce(_col(c), F.lit("")), " "), "")


def sorted_positions(tok) -> Column:
    """Tokens paired with their 0-based position, sorted by (word, position).

    The sort puts equal words next to each other and each word's first
    occurrence at the head of its run; this is the basis of the word counts
    below, which need no shuffle and no row id.
    """
    return F.sort_array(F.transform(_col(tok), lambda w, i: F.struct(w.alias("w"), i.alias("p"))))


def run_starts(sorted_col) -> Column:
    """Indexes in a ``sorted_positions`` array where a new word begins."""
    s = _col(sorted_col)
    n = F.size(s)
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.filter(idx, lambda i: F.when(i == 0, F.lit(True))
                    .otherwise(F.get(s, i)["w"] != F.get(s, i - 1)["w"]))


def word_runs(sorted_col, starts_col) -> Column:
    """Runs of equal words in a ``sorted_positions`` array.

    Returns ``array<struct<w, n, p>>``: each distinct word, its number of
    occurrences and its first position, in word order. Linear in the array
    size given the ``run_starts`` of the same array. Both arguments must be
    column references, not expressions, so that neither the sort nor the
    starts are recomputed inside the lambda.
    """
    s = _col(sorted_col)
    starts = _col(starts_col)
    n = F.size(s)
    return F.transform(starts, lambda st, j: F.struct(
        F.get(s, st)["w"].alias("w"),
        (F.coalesce(F.get(starts, j + 1), n) - st).alias("n"),
        F.get(s, st)["p"].alias("p"),
    ))


def leading_word(sorted_col) -> Column:
    """The most frequent word of a ``sorted_positions`` array, ties to the earliest.

    One left fold over the sorted (word, position) pairs: it counts the
    current run and keeps the best run so far as ``struct<n, q, w>``, where
    ``q`` is the negated first position, so the struct maximum prefers the
    higher count, then the earlier word. No words gives (0, 0, '').
    """
    def best_of(a):
        return F.greatest(a["best"], F.struct(a["n"].alias("n"), a["q"].alias("q"), a["w"].alias("w")))

    def step(a, x):
        same = F.struct(a["w"].alias("w"), (a["n"] + 1).alias("n"), a["q"].alias("q"),
                        a["best"].alias("best"))
        new = F.struct(x["w"].alias("w"), F.lit(1).alias("n"), (-x["p"]).alias("q"),
                       best_of(a).alias("best"))
        return F.when(x["w"] == a["w"], same).otherwise(new)

    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("q"), F.lit("").alias("w"))
    init = F.struct(F.lit("").alias("w"), F.lit(0).alias("n"), F.lit(0).alias("q"), zero.alias("best"))
    return F.aggregate(_col(sorted_col), init, step, best_of)


def keyword_hits(tok, keyword) -> Column:
    """Number of tokens equal to the whole keyword string; 0 for ''.

    A keyword with a space never equals a token, so it always gives 0.
    """
    k = F.coalesce(_col(keyword), F.lit(""))
    hits = F.size(F.filter(_col(tok), lambda t: t == k))
    return F.when(k == "", F.lit(0)).otherwise(hits).cast("int")


def headline_label(title, source, date) -> Column:
    """``title - source - date``: the one-line headline of an article.

    The title is cleaned (null gives ''); a null source or date prints as
    ``None``.
    """
    return F.concat_ws(" - ", clean_text(title),
                       F.coalesce(_col(source), F.lit("None")),
                       F.coalesce(_col(date), F.lit("None")))
