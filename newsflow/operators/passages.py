"""Passages that one text took over from another, and what they say about sources.

Texts are compared by their signs alone, the letters and digits, whatever their
case. Each text is marked by a few of its short stretches, chosen so that texts
with a common passage always share a mark. Only pairs that share one are then
compared sign by sign. Articles that read the same are compared once.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.operators.trends import CUT_MARK

_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def signs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The letters and digits of a text without their case, and the place of each in the text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds, which = np.unique(codes, return_inverse=True)
    plain = np.array([_plain(chr(c)) for c in kinds], np.uint64)
    found = plain[which] if len(codes) else plain
    at = np.flatnonzero(found)
    return found[at], at


def _plain(sign: str) -> int:
    """The code of a letter or digit in lower case; 0 for all other characters."""
    if unicodedata.category(sign)[0] not in "LN":
        return 0
    upper = sign.upper()
    return ord((upper if len(upper) == 1 else sign).lower()[0])


def stretches(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each stretch of ``length`` successive signs."""
    total, size, power, width = None, 0, codes, 1
    while len(codes) >= length:
        if length & width:
            total = power if total is None else _joined(total, power, size)
            size += width
        if size == length:
            return total[: len(codes) - length + 1]
        power, width = _joined(power, power, width), 2 * width
    return np.empty(0, np.uint64)


def _joined(left: np.ndarray, right: np.ndarray, gap: int) -> np.ndarray:
    """Hashes of stretches that go on with the one of ``right`` that starts ``gap`` signs later."""
    n = min(len(left), len(right) - gap)
    mixed = left[:n] * _ODD[0] + (right[gap : gap + n] ^ (right[gap : gap + n] >> np.uint64(29))) * _ODD[1]
    return mixed ^ (mixed >> np.uint64(32))


def marks(codes: np.ndarray, least: int) -> np.ndarray:
    """Hashes of short stretches, of which any ``least`` successive signs hold the one with the smallest hash."""
    short = max(1, least * 3 // 5)
    hashes, window = stretches(codes, short), least - short + 1
    if len(hashes) < window:
        return np.empty(0, np.int64)
    return np.unique(np.lib.stride_tricks.sliding_window_view(hashes, window).min(axis=1)).view(np.int64)


def common_passages(text: np.ndarray, other: np.ndarray, least: int) -> list[tuple[int, int]]:
    """First sign and number of signs of each longest part of ``text`` whose every ``least`` successive signs ``other`` has."""
    held = np.isin(stretches(text, least), stretches(other, least))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], held, [False]]).astype(np.int8)))
    return [(int(a), int(b - a) + least - 1) for a, b in zip(edges[::2], edges[1::2])]


def _marked(texts: DataFrame, least: int) -> DataFrame:
    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                codes, _ = signs(text)
                if len(codes) >= least:
                    rows.append((key, hashlib.blake2b(codes.tobytes(), digest_size=16).digest(), marks(codes, least)))
            yield pd.DataFrame(rows, columns=["id", "same", "marks"])

    return texts.mapInPandas(mark, "id long, same binary, marks array<long>").checkpoint()


def copied_passages(articles: DataFrame, reprints: DataFrame, least: int = 50) -> DataFrame:
    """(reprint_id, article_id, start, letters, passage): what each reprint's content has in common with each article's.

    A passage has at least ``least`` letters and digits and can't be extended.
    ``start`` counts the characters of the reprint's content from 1, ``letters``
    the letters and digits of the passage. The mark of a cut text is left out.
    All joins sort and merge: Spark would take marks and texts for small and
    collect them in the driver.
    """
    def texts(rows: DataFrame, key: str) -> DataFrame:
        return rows.select(F.col(key).alias("id"), F.regexp_replace("content", CUT_MARK, "").alias("text")).where("text is not null")

    originals, copies = texts(articles, "article_id"), texts(reprints, "reprint_id")
    marked = _marked(originals, least)
    heads = marked.groupBy("same").agg(F.min("id").alias("head"))
    members = marked.select("id", "same").join(heads.hint("merge"), "same").select(F.col("id").alias("article_id"), "head")
    listed = marked.join(heads.select(F.col("head").alias("id")).hint("merge"), "id", "left_semi").select(F.col("id").alias("head"), F.explode("marks").alias("mark"))
    pairs = (_marked(copies, least).select("id", F.explode("marks").alias("mark")).join(listed.hint("merge"), "mark")
             .select("id", "head").distinct())

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, head, text, other in zip(batch["id"], batch["head"], batch["text"], batch["other"]):
                codes, at = signs(text)
                for first, n in common_passages(codes, signs(other)[0], least):
                    start, end = int(at[first]), int(at[first + n - 1]) + 1
                    rows.append((key, head, start + 1, n, text[start:end]))
            yield pd.DataFrame(rows, columns=["reprint_id", "head", "start", "letters", "passage"])

    both = (pairs.join(copies.hint("merge"), "id")
            .join(originals.select(F.col("id").alias("head"), F.col("text").alias("other")).hint("merge"), "head"))
    found = both.select("id", "head", "text", "other").mapInPandas(
        compare, "reprint_id long, head long, start int, letters int, passage string")
    return found.join(members.hint("merge"), "head").select("reprint_id", "article_id", "start", "letters", "passage")


def source_influence(articles: DataFrame, reprints: DataFrame, passages: DataFrame, follow: float = 0.85,
                     exact_to: float = 1e-10, steps: int = 5) -> DataFrame:
    """(source, influence, reprinted, reprints_made) for every named source.

    A reprint's original is the article that it has most letters from. Influence
    passes from a source to those that it reprints, in proportion to how often;
    it sums to 1. Rounds go on until no source's value changes by ``exact_to``
    of the whole; ``steps`` of them make one Spark job.
    """
    name = F.col("source.name")
    taken = passages.groupBy("reprint_id", "article_id").agg(F.sum("letters").alias("letters"))
    originals = taken.groupBy("reprint_id").agg(F.min_by("article_id", F.struct(-F.col("letters"), "article_id")).alias("article_id"))
    made = (originals.join(reprints.select("reprint_id", name.alias("by")), "reprint_id")
            .join(articles.select("article_id", name.alias("of")), "article_id").where("by != of")
            .groupBy("by", "of").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    by = made.groupBy(F.col("by").alias("source")).agg(F.sum("n").alias("reprints_made"))
    of = made.groupBy(F.col("of").alias("source")).agg(F.sum("n").alias("reprinted"))
    sources = (articles.select(name.alias("source")).union(reprints.select(name)).where("source is not null").distinct()
               .join(of, "source", "left").join(by, "source", "left").na.fill(0).checkpoint())
    shares = made.join(by, F.col("by") == F.col("source")).select("by", "of", (F.col("n") / F.col("reprints_made")).alias("share")).checkpoint()

    # Sources that reprint nobody give their value to all alike. That only scales
    # all values, so it is left out here and made up for by the sum at the end.
    now = start = sources.select("source", F.lit(1.0).alias("value"))
    while True:
        before = now
        for _ in range(steps):
            passed_on = shares.join(now, F.col("by") == F.col("source")).select("of", follow * F.col("share") * F.col("value"))
            now = start.union(passed_on).groupBy("source").agg(F.sum("value").alias("value"))
        now = now.checkpoint()
        change, total = (now.join(before.withColumnRenamed("value", "old"), "source")
                         .agg(F.max(F.abs(F.col("value") - F.col("old"))), F.sum("value")).first())
        if total is None or change <= exact_to * total:
            break
    return sources.join(now, "source").select("source", (F.col("value") / F.lit(total)).alias("influence"), "reprinted", "reprints_made")
