"""Alignment of the tokens that two tokenizers make of the same text.

Where tokens of both end at the same byte, the text can be cut. Such cuts are
found by divide and conquer: a shared end near the middle splits an interval in
two, and an interval without one is a group of tokens that belong together. Two
tokens are linked if their bytes overlap. How often two ids are linked in the
whole corpus tells which token of one vocabulary stands for one of the other.

A space between two visible characters is always a shared cut. So each word is
aligned on its own, and repeated words once.
"""

from __future__ import annotations

import re
import struct
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.llm.byte_bpe import PATTERN, read_ranks
from newsflow.llm.tables import written

_SIZES = struct.Struct("<3q")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

#: Distinct linked id pairs up to which their counts go to every task, 17 bytes each.
SENT_PAIRS = 4_000_000


class Side(NamedTuple):
    """One tokenizer: ids of texts with a space put before each, and the bytes of every id."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: Sequence[bytes]


def byte_level(ranks: bytes) -> Side:
    """A byte-level vocabulary, from the content of a .tiktoken file."""
    tokens = read_ranks(ranks)
    encoding = tiktoken.Encoding("byte_level", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})
    return Side(lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], sorted(tokens, key=tokens.get))


def pieces(model: bytes) -> Side:
    """A vocabulary of pieces that itself puts a space before a text, from the content of a .model file."""
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = [bytes([int(own.id_to_piece(i)[3:-1], 16)]) if own.is_byte(i)
              else own.id_to_piece(i).replace("▁", " ").encode() for i in range(own.get_piece_size())]
    return Side(lambda texts: own.encode(texts, num_threads=1), tokens)


def groups(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int, int, int]]:
    """Smallest groups (i, k, j, m): tokens i to k of one side cover the same bytes as j to m of the other.

    ``a`` and ``b`` are the rising byte offsets at which each side's tokens end; the last are equal."""
    found, open_ = [], [(0, len(a), 0, len(b))] if a else []
    while open_:
        i, k, j, m = part = open_.pop()
        if k - i == 1 or m - j == 1:
            found.append(part)
            continue
        at = middle = (i + k - 2) // 2
        # The inner ends of a, those nearest to the middle first.
        while True:
            to = bisect_left(b, a[at], j, m - 1)
            if b[to] == a[at]:
                open_ += ((at + 1, k, to + 1, m), (i, at + 1, j, to + 1))
                break
            at = 2 * middle - at + (at <= middle)
            if not i <= at < k - 1:
                found.append(part)
                break
    return found


def links(a: Sequence[int], b: Sequence[int], group: tuple[int, int, int, int]) -> Iterator[tuple[int, int]]:
    """Positions of every two tokens of a group whose bytes overlap."""
    i, k, j, m = group
    while i < k and j < m:
        yield i, j
        i, j = i + (a[i] <= b[j]), j + (b[j] <= a[i])


class Words(dict):
    """Alignments of up to ``most`` words with a space before each; once full, it starts afresh.

    A word's value holds its groups as text, the linked id pairs as 64-bit
    numbers, and its numbers of tokens and groups; it is None if a side's tokens
    don't spell the word."""

    def __init__(self, a: Side, b: Side, most: int = 300_000):
        super().__init__()
        self.a, self.b, self.most = a, b, most

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self]
        if len(self) + len(new) > self.most:
            self.clear()
            new = list(words)
        for word, a, b in zip(new, self.a.encode(new), self.b.encode(new)):
            self[word] = self._aligned((" " + word).encode(), a, b)

    def _aligned(self, text: bytes, a: list[int], b: list[int]) -> tuple[bytes, bytes, bytes] | None:
        of_a, of_b = list(map(self.a.tokens.__getitem__, a)), list(map(self.b.tokens.__getitem__, b))
        if b"".join(of_a) != text or b"".join(of_b) != text:
            return None
        if len(a) == 1 or len(b) == 1:
            # One token covers the whole word and so overlaps all of the other side.
            names, n_groups = f"{','.join(map(str, a))}|{','.join(map(str, b))}", 1
            pairs = [x << 32 | y for x in a for y in b]
        else:
            ends_a, ends_b = list(accumulate(map(len, of_a))), list(accumulate(map(len, of_b)))
            parts, pairs = groups(ends_a, ends_b), []
            names, n_groups = [], len(parts)
            for part in parts:
                i, k, j, m = part
                if k - i == m - j == 1:
                    names.append(f"{a[i]}|{b[j]}")
                    pairs.append(a[i] << 32 | b[j])
                else:
                    names.append(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
                    pairs += [a[x] << 32 | b[y] for x, y in links(ends_a, ends_b, part)]
            names = ";".join(names)
        return names.encode(), array("q", pairs).tobytes(), _SIZES.pack(len(a), len(b), n_groups)


@lru_cache(maxsize=1)
def _words(ranks: bytes, model: bytes) -> Words:
    """A worker process keeps the alignments from task to task."""
    return Words(byte_level(ranks), pieces(model))


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"


def align(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Align the tokens of every text of doc_id and text.

    ``groups`` lists the ids of each group, as in ``1,2|7;3|8,9``. ``pairs`` holds
    the distinct linked ids (first one << 32 | second one, 64 bits each, rising)
    and ``times`` how often each is linked (32 bits). Null and empty texts, and
    those that one side's tokens don't spell, have no tokens."""

    @F.pandas_udf(ALIGNED)
    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words = _words(ranks, model)
        # The groups take several times a text's room, so few texts go out at once.
        for batch in (b[at : at + 500] for b in batches for at in range(0, max(1, len(b)), 500)):
            rows = []
            for text in batch:
                split = _BETWEEN_WORDS.split(text) if text else []
                if not all(map(words.__contains__, split)):
                    words.learn(set(split))
                parts = list(map(words.__getitem__, split))
                if not parts or None in parts:
                    rows.append((0, 0, 0, 0, "", b"", b""))
                    continue
                names, linked, sizes = zip(*parts)
                linked = np.frombuffer(b"".join(linked), "<i8")
                pairs, times = np.unique(linked, return_counts=True)
                rows.append((*np.frombuffer(b"".join(sizes), "<i8").reshape(-1, 3).sum(0).tolist(), len(linked),
                             b";".join(names).decode(), pairs.tobytes(), times.astype("<i4").tobytes()))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in ALIGNED.split(", ")])

    return docs.select("doc_id", aligned("text").alias("found")).select("doc_id", "found.*")


def pair_counts(aligned: DataFrame, at_once: int = 1 << 22) -> DataFrame:
    """(pair, n, best): how often each pair of ids is linked in the corpus, and
    whether no other pair with the same second id is linked more often."""

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def total() -> pd.DataFrame:
            pairs, times = (np.frombuffer(b"".join(part), kind) for part, kind in zip(zip(*held), ("<i8", "<i4")))
            different, place = np.unique(pairs, return_inverse=True)
            return pd.DataFrame({"pair": different, "n": np.bincount(place, times, len(different)).astype(np.int64)})

        for batch in batches:
            for row in zip(batch["pairs"], batch["times"]):
                held.append(row)
                size += len(row[1]) // 4
                if size >= at_once:
                    yield total()
                    held, size = [], 0
        if held:
            yield total()

    counts = aligned.select("pairs", "times").mapInPandas(added, "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n"))
    counts = written(counts, "alignment_pairs")
    second = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    most = counts.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    return counts.join(most, second == F.col("second")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def add_scores(aligned: DataFrame, counts: DataFrame, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """Add n_best, the links whose pair is the best for its second id, and count_sum, the sum of their pairs' counts.

    The columns pairs and times go. Up to ``sent_pairs`` counts are sent to the
    tasks; beyond, the pairs of each different text are joined with them."""
    kept = [F.col(c) for c in aligned.columns if c not in ("pairs", "times")]
    counts = written(counts, "alignment_counts")
    if counts.count() > sent_pairs:
        return _joined_scores(aligned, counts, kept)
    table = counts.toPandas().sort_values("pair")
    sent = aligned.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n", "best")])

    @F.pandas_udf("n_best long, count_sum long")
    def score(pairs: pd.Series, times: pd.Series) -> pd.DataFrame:
        known, n, best = sent.value
        rows = []
        for linked, often in zip(pairs, times):
            at, often = np.searchsorted(known, np.frombuffer(linked, "<i8")), np.frombuffer(often, "<i4")
            rows.append((int(often[best[at]].sum()), int((n[at] * often).sum())))
        return pd.DataFrame(rows, columns=["n_best", "count_sum"])

    return aligned.select(*kept, score("pairs", "times").alias("score")).select(*kept, "score.*")


def _joined_scores(aligned: DataFrame, counts: DataFrame, kept: list[Column]) -> DataFrame:
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for links_of, pairs, times in zip(batch["links_of"], batch["pairs"], batch["times"]):
                yield pd.DataFrame({"pair": np.frombuffer(pairs, "<i8"), "times": np.frombuffer(times, "<i4")}
                                   ).assign(links_of=links_of)

    # The scores depend on the links alone, so texts with the same links share them.
    aligned = aligned.withColumn("links_of", F.sha2(F.concat("pairs", "times"), 256))
    sums = (aligned.select("links_of", "pairs", "times").dropDuplicates(["links_of"])
            .mapInPandas(listed, "pair long, times long, links_of string").join(counts, "pair").groupBy("links_of").agg(
                F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    return aligned.join(sums, "links_of", "left").select(
        *kept, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")))
