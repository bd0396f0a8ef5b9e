"""Grouping of spelling variants: rare words that are one edit away from a common one.

The words form a trie that is held as a table of edges, level by level. All words
walk down together: a state is a word, a position in it, a node and whether a
letter was dropped or replaced yet. Each level joins the states with that level's
edges, and a state that reaches the end of another word has found a neighbour.

An edit lies in a word's first or in its second half, so one half is unchanged.
Words therefore walk down two tries, from the front and from the back, and
start below their unchanged half, where few words share a node. Adding a letter
is dropping one seen from the other word. An edge carries a small filter of the
endings below it, which stops most states that lead nowhere. Nodes go by the hash
of their letters; a last comparison of the words themselves rules out chance matches.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.llm.shingles import mix
from newsflow.llm.tables import written

#: Letters of the words that are grouped, once A to Z are lower-cased.
LETTERS = "a-zÀ-ÿ"
#: Each letter is a level of the trie; longer words are compared by the hashes of their shortened forms.
LONGEST = 32

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BASE = 0x9E3779B97F4A7C15


def word_counts(docs: DataFrame, shortest: int = 7, least: int = 2, held: int = 100_000) -> DataFrame:
    """(word, n) of the words of all texts with at least ``shortest`` letters and ``least`` occurrences.

    Tasks add up their counts and pass them on whenever they hold ``held`` words."""
    find = re.compile(f"[{LETTERS}]{{{shortest},}}").findall

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Counter()
        for batch in batches:
            for text in batch["text"]:
                words.update(find((text or "").encode("utf-8", "replace").translate(_LOWER).decode()))
                if len(words) >= held:
                    yield pd.DataFrame({"word": words.keys(), "n": words.values()})
                    words.clear()
        if words:
            yield pd.DataFrame({"word": words.keys(), "n": words.values()})

    return (docs.select("text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for all distinct words that differ by one letter dropped, added or replaced."""
    words = words.select("word")
    found = _walk(words.where(F.length("word") <= LONGEST)).union(_near_long(words.where(F.length("word") >= LONGEST)))
    both = F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"))))
    return found.where(F.levenshtein("word", "near") == 1).select(both.alias("pair")).select("pair.*").distinct()


def _walk(words: DataFrame) -> DataFrame:
    """Pairs that the two tries give, level by level."""
    size = F.length("word")
    half = F.floor(size / 2).cast("int")
    # ``kept`` letters at the start of ``path`` are the unchanged half.
    sides = written(words.select(F.lit(0).alias("side"), F.col("word").alias("path"), half.alias("kept")).union(
        words.select(F.lit(1), F.reverse("word"), size - half)), "spelling_sides")
    first, last = sides.agg(F.min("kept"), F.max(F.length("path"))).first()
    states, ends = None, []
    for depth in range(first or 0, (last or -1) + 1):
        here = sides.where(F.lit(depth).between(F.col("kept"), F.length("path"))).select(
            "side", "path", F.xxhash64("side", F.left("path", F.lit(depth))).alias("node"))
        # The end of a word is an edge without a letter, whose code is 0.
        edges = (here.select("node", _letter(depth + 1).alias("letter"),
                             F.xxhash64("side", F.left("path", F.lit(depth + 1))).alias("child"),
                             F.expr(f"shiftleft(1L, {_ending(depth + 2)})").alias("ending"))
                 .repartition("node").groupBy("node", "letter", "child").agg(F.bit_or("ending").alias("endings")))
        now = here.where(F.length("path") > depth).select("*", F.lit(depth + 1).alias("at"), F.lit(False).alias("edited"))
        if states is not None:
            now = now.union(states)
        now = now.select("*", _letter("at").alias("own"), _letter("at + 1").alias("next"),
                         F.expr(_ending("at + 1")).alias("rest"), F.expr(_ending("at + 2")).alias("later"))
        # Where the state goes on in its own path: after a letter that agrees, that was replaced, or one behind a
        # dropped letter. Of two words with one letter replaced, that with the lower letter finds the other.
        step = now.join(edges, "node").where(
            "if(edited, letter = own, letter > own) and getbit(endings, rest) = 1 "
            "or not edited and letter = next and letter != own and getbit(endings, later) = 1")
        steps = F.expr("array_compact(array("
                       "if(if(edited, letter = own, letter > own) and getbit(endings, rest) = 1, at + 1, null), "
                       "if(not edited and letter = next and letter != own and getbit(endings, later) = 1, at + 2, null)))")
        step = step.select("side", "path", F.col("child").alias("node"), "letter", F.explode(steps).alias("at"))
        step = written(step, "spelling_states")
        ends.append(step.where("letter = 0").select("side", "path", "node"))
        states = step.where("letter > 0").select("side", "path", "node", "at", F.lit(True).alias("edited"))
    if not ends:
        return words.select("word", F.col("word").alias("near"))
    whole = sides.select(F.xxhash64("side", "path").alias("node"), F.col("path").alias("other"))
    turned = [F.when(F.col("side") == 1, F.reverse(c)).otherwise(F.col(c)) for c in ("path", "other")]
    return reduce(DataFrame.union, ends).join(whole, "node").select(turned[0].alias("word"), turned[1].alias("near"))


def _letter(at: str | int) -> Column:
    return F.expr(f"ascii(substring(path, {at}, 1))")


def _ending(start: str | int) -> str:
    """Bit of the filter for what stands in a path from a position on."""
    return f"int(pmod(xxhash64(substring(path, {start})), 64))"


def _near_long(words: DataFrame) -> DataFrame:
    """Neighbours by the hashes of each word without one of its letters, two rows a letter."""

    def shortened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, word in zip(batch["id"], batch["word"]):
                letters = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64)
                powers = np.cumprod(np.r_[np.uint64(1), np.full(len(letters) - 1, _BASE, np.uint64)], dtype=np.uint64)
                sums = np.r_[np.uint64(0), np.cumsum(letters * powers, dtype=np.uint64)]
                without = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(pow(_BASE, -1, 1 << 64))
                place = np.arange(len(letters), dtype=np.uint64)
                once = np.r_[letters[1:] != letters[:-1], True]
                keys = [mix(without + mix(place + np.uint64(1))), mix(without[once]), mix(sums[-1:])]
                yield pd.DataFrame({"id": number, "kind": np.repeat(["replaced", "dropped", "whole"], list(map(len, keys))),
                                    "key": np.concatenate(keys).view(np.int64)})

    named = words.select("word", F.xxhash64("word").alias("id"))
    keys = written(named.mapInPandas(shortened, "id long, kind string, key long"), "spelling_keys")
    pairs = keys.alias("a").join(keys.alias("b"), "key").where(
        "(a.kind = 'replaced' and b.kind = 'replaced' and a.id < b.id) or (a.kind = 'dropped' and b.kind = 'whole')")
    return (pairs.select(F.col("a.id").alias("id"), F.col("b.id").alias("other")).distinct().join(named, "id")
            .join(named.select(F.col("id").alias("other"), F.col("word").alias("near")), "other").select("word", "near"))


def variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word of ``word`` and ``n``.

    ``form`` is the commonest neighbour (of equal ones the first by code points)
    if it occurs at least ``ratio`` times as often, else null; ``root`` is where
    following forms ends."""
    words = written(words, "spelling_words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), "n"), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min_by(F.struct("near", "n"), F.struct(-F.col("n"), "near")).alias("best"))
    rows = words.join(best, "word", "left").select("*", (F.col("best.n") >= ratio * F.col("n")).alias("is_form"))
    rows = written(rows.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                               F.when(F.col("is_form"), F.col("best.near")).alias("form"),
                               F.when(F.col("is_form"), F.col("best.n")).alias("form_n")), "spelling_forms")
    # Each round doubles the number of forms followed; every form is far commoner than the word before.
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = written(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling_roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return rows.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
