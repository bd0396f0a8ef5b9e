"""One-pass estimates: frequent words and content-length quantiles.

Frequent words use a Misra-Gries summary: each task keeps at most ``k``
counters over the words it reads (decrementing all counters when it runs
out), so it emits at most ``k`` rows however large its input. Summaries of
all tasks are then summed with a two-phase aggregation. Every estimate is an
undercount by at most N / (k + 1), where N is the total number of words, and
every word more frequent than that is present.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions import text as X


def _misra_gries(k: int):
    """A ``mapInPandas`` function folding word batches into a k-counter summary."""
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            if batch.empty:
                continue
            counts = counts.add(batch["word"].value_counts(), fill_value=0).astype("int64")
            if len(counts) > k:
                # Subtract the (k+1)-th largest count from every counter: each
                # decrement removes k+1 occurrences at once, which bounds the
                # total undercount by N / (k + 1).
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({"word": counts.index.astype(str), "count": counts.values.astype("int64")})
    return fold


def frequent_words(words: DataFrame, k: int = 2000) -> DataFrame:
    """Estimated counts of the frequent values of the ``word`` column.

    Error bound per word: N / (k + 1). The per-task summaries are bounded by
    ``k`` rows, so only ``k`` rows per task are shuffled.
    """
    summaries = words.select("word").mapInPandas(_misra_gries(k), "word string, count long")
    return summaries.groupBy("word").agg(F.sum("count").alias("count_estimate"))


def approx_top_words(articles: DataFrame, n: int = 20, k: int = 2000) -> DataFrame:
    """The ``n`` most frequent words of the cleaned content, estimated in one pass."""
    words = articles.select(F.explode(X.space_tokens(X.clean_text("content"))).alias("word"))
    return (frequent_words(words, k)
            .orderBy(F.col("count_estimate").desc(), F.col("word").asc()).limit(n))


def content_length_quantiles(articles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of content length per language.

    Length counts Unicode code points. ``percentile_approx`` keeps a
    mergeable quantile summary per task and returns values that occur in the
    data; its rank error is at most 1 / ``accuracy`` of the group size.
    """
    q = F.percentile_approx(F.length("content"), [0.5, 0.9, 0.99], accuracy)
    return (articles.where(F.col("content").isNotNull())
            .groupBy("language").agg(q.alias("q"))
            .select("language", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99")))
