"""Packing documents into sequences of a fixed window with little padding.

Documents are cut into full windows and a rest. How the rests share windows is
decided on the histogram of their lengths alone: shallow combinations of two or
three lengths that fill a window exactly are listed, non-negative least squares
finds how often to use each so that the histogram comes out, the counts are
rounded down, and what is left is packed greedily, cutting the last piece where
it helps. The plan names ranges of ranks within each length, so every piece
finds its place by its length and rank, without gathering pieces anywhere.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow.llm.tables import written


def combinations(lengths: np.ndarray, window: int) -> list[tuple[int, ...]]:
    """Pairs, and triples with one part among the commonest, of existing lengths that fill the window."""
    there = {int(x) for x in lengths}
    found = {tuple(sorted((a, window - a))) for a in there if window - a in there}
    for a in lengths[:48].tolist():
        found |= {tuple(sorted((a, b, window - a - b))) for b in there if window - a - b in there}
    return sorted(found)


def repeat_counts(combos: list[tuple[int, ...]], histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to use each combination.

    Multiplicative updates keep the counts positive; each step multiplies a
    count by the ratio of wanted to used lengths over its parts."""
    parts = np.array([c + (0,) * (3 - len(c)) for c in combos])
    weights = (parts > 0).astype(float)
    counts = np.full(len(combos), histogram.sum() / max(1, 2 * len(combos)))
    wanted = (histogram[parts] * weights).sum(1)
    for _ in range(steps):
        used = np.bincount(parts.ravel(), (counts[:, None] * weights).ravel(), len(histogram))
        counts *= wanted / np.maximum((used[parts] * weights).sum(1), 1e-12)
    return counts


def plan(histogram: dict[int, int], window: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all rests: (length, first rank, count, first sequence, offset).

    The ``count`` rests of that length from that rank on lie at ``offset`` of
    successive sequences. Every rest gets a place."""
    left = np.zeros(window + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    total, rank, places, sequence = left.copy(), np.zeros(window + 1, np.int64), [], 0

    def use(combo: tuple[int, ...], times: int) -> None:
        nonlocal sequence
        offset = 0
        for k, length in enumerate(combo):
            # A length that stands twice in a combination takes successive ranges.
            places.append((length, int(rank[length]), times, sequence, offset))
            rank[length] += times
            left[length] -= times
            offset += length
        sequence += times

    lengths = np.argsort(-left[1:], kind="stable") + 1
    lengths = lengths[left[lengths] > 0]
    combos = combinations(lengths, window)
    if combos:
        counts = np.floor(repeat_counts(combos, left.astype(float))).astype(np.int64)
        for k in np.argsort(-counts, kind="stable"):
            need = Counter(combos[k])
            times = min(int(counts[k]), *(int(left[length]) // n for length, n in need.items()))
            if times > 0:
                use(combos[k], times)
    while left.any():
        combo, room, free = [], window, left.copy()
        while room and free[: room + 1].any():
            length = int(np.flatnonzero(free[: room + 1])[-1])
            combo.append(length)
            free[length] -= 1
            room -= length
        need = Counter(combo)
        use(tuple(combo), min(int(left[length]) // n for length, n in need.items()))
    assert (rank == total).all()
    return places


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, token_ids: Callable[[str], bytes], window: int, end: int = 0) -> DataFrame:
    """Cut each text's ids, with ``end`` after them, into full windows and a rest.

    ``token_ids`` gives ids as 32-bit little-endian bytes. Null texts hold ``end`` alone."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = np.array([end], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = token_ids(text or "") + last
                for at in range(0, len(ids), 4 * window):
                    part = ids[at : at + 4 * window]
                    rows.append((doc, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def pack(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """Add sequence_id and offset to pieces of at most ``window`` tokens.

    Rests are ranked within their length in slices that grow in number with the
    table, so a common length is no single task's work. An empty table stays empty."""
    spark = pieces.sparkSession
    pieces = written(pieces, "packing_pieces")
    slices = max(1, pieces.count() // 20_000)
    cut = pieces.select("*", F.pmod(F.xxhash64("doc_id", "start"), F.lit(slices)).alias("slice"))
    counts = cut.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = written(counts.select("*", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before")), "packing_counts")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    whole = histogram.pop(window, 0)
    places = plan(histogram, window) if histogram else []
    places = [(length, rank, n, whole + first, offset) for length, rank, n, first, offset in places]
    places.append((window, 0, whole, 0, 0))
    layout = spark.createDataFrame(places, "length long, from long, n long, first long, offset long")
    within = Window.partitionBy("length", "slice").orderBy("doc_id", "start")
    ranked = (cut.select("*", (F.row_number().over(within) - 1).alias("k"))
              .join(counts.select("length", "slice", "before"), ["length", "slice"])
              .select("*", (F.col("before") + F.col("k")).alias("rank")).drop("slice", "before", "k"))
    # The layout's size depends on the window alone.
    return (ranked.join(F.broadcast(layout), (ranked.length == layout.length)
                        & (F.col("rank") >= F.col("from")) & (F.col("rank") < F.col("from") + F.col("n")))
            .select(ranked["*"], (F.col("first") + F.col("rank") - F.col("from")).alias("sequence_id"), "offset")
            .drop("rank"))
