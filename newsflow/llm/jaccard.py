"""Groups of texts whose word shingle sets have a high Jaccard similarity.

A size-aware join. Small sets are matched by their subsets: two small sets can
be similar only if both hold one same subset with very few elements left out, so
every set lists those. Large sets are matched by inverted lists of their rarest
shingles: similar sets share one. Where enumerating becomes dearer than scanning
lists is worked out from the set sizes and the expected length of the lists.

Both give rows of one form, (key, text, size, rest): sets with the same key have
at most the smaller ``rest`` in common. That bound and the sizes, then for each
pair left a parity sketch of the sets, which bounds their difference, rule pairs
out without losing any.
Lists are joined to one central text each first; only texts that this leaves in
different groups are then compared with each other, so a large group of copies
costs a row per copy and not one per pair. Equal sets count as one throughout.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.llm.shingles import mix, shingle_set
from newsflow.llm.tables import written
from newsflow.operators.components import connected_components

#: Counters of shingles: some for each text, within these bounds.
CELLS_PER_TEXT = 32
LEAST_CELLS, MOST_CELLS = 1 << 20, 1 << 23
_BLOCK = 1 << 14
_SKETCH = 4
BROADCAST_IDS = 500_000


def least_shared(a: int, b: int, percent: int) -> int:
    """Elements that sets of sizes a and b must share for a similarity of ``percent`` / 100."""
    return -(-percent * (a + b) // (100 + percent))


def left_out(size: int, percent: int) -> int:
    """Elements of a set of this size that a similar set may lack."""
    return size - -(-percent * size // 100)


def shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How often shingles occur in the corpus, added up by hash in a power of two of cells.

    Any order of shingles gives right results; this one puts common ones last.
    The driver gets the cells alone, at most MOST_CELLS."""
    size_wanted = min(MOST_CELLS, max(LEAST_CELLS, docs.count() * CELLS_PER_TEXT))
    n_cells = 1 << (size_wanted - 1).bit_length()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros(n_cells, np.int32)
        for batch in batches:
            held, size = [], 0
            for text in batch["text"]:
                held.append(_cells(shingle_set(text, words), n_cells))
                size += len(held[-1])
                if size > LEAST_CELLS:
                    add_up(cells, held)
                    held, size = [], 0
            add_up(cells, held)
        blocks = [(k, zlib.compress(cells[k * _BLOCK : (k + 1) * _BLOCK].tobytes(), 1)) for k in range(n_cells // _BLOCK)]
        yield pd.DataFrame(blocks, columns=["block", "cells"])

    def add_up(cells: np.ndarray, held: list[np.ndarray]) -> None:
        places, times = np.unique(np.concatenate([np.empty(0, np.int64), *held]), return_counts=True)
        cells[places] += times.astype(np.int32)

    def add(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(zlib.decompress(c), np.int32).astype(np.int64) for c in frame["cells"])
        return pd.DataFrame({"block": [key[0]], "cells": [np.minimum(total, 2**31 - 1).astype(np.int32).tobytes()]})

    schema = "block int, cells binary"
    rows = docs.select("text").mapInPandas(count, schema).groupBy("block").applyInPandas(add, schema).collect()
    counts = np.zeros(n_cells, np.int32)
    for r in rows:
        counts[r.block * _BLOCK : (r.block + 1) * _BLOCK] = np.frombuffer(r.cells, np.int32)
    return counts


def _cells(shingles: np.ndarray, n_cells: int) -> np.ndarray:
    return (shingles & np.uint64(n_cells - 1)).astype(np.int64)


def small_limit(counts: np.ndarray, percent: int, largest: int = 64) -> int:
    """The largest size up to which listing subsets costs no more rows than lists are expected to have."""
    total = max(1, int(counts.sum()))
    expected = float((counts.astype(float) ** 2).sum()) / total
    size = 0
    while size < largest:
        subsets = sum(comb(size + 1, k) for k in range(left_out(size + 1, percent) + 1))
        if subsets > (left_out(size + 1, percent) + 1) * max(1.0, expected):
            break
        size += 1
    return size


def _keys(shingles: np.ndarray, counts: np.ndarray, percent: int, small: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set, and for each how many elements a set with the same key can share at most."""
    size, keys, rests = len(shingles), [], []
    spare = left_out(size, percent)
    if size <= small:
        for k in range(spare + 1):
            out = np.array(list(combinations(shingles, k)), np.uint64).reshape(comb(size, k), k)
            keys += list(mix((shingles.sum(dtype=np.uint64) - out.sum(axis=1, dtype=np.uint64)) ^ np.uint64(0x5EED)))
            rests += [size - k] * len(out)
    if size * 100 > small * percent:
        common = counts[_cells(shingles, len(counts))]
        if spare + 1 < size:
            border = np.partition(common, spare)[spare]
            near = np.flatnonzero(common <= border)
        else:
            near = np.arange(size)
        rare = near[np.lexsort((shingles[near], common[near]))][: spare + 1]
        keys += list(shingles[rare])
        rests += list(range(size, size - len(rare), -1))
    return np.array(keys, np.uint64).view(np.int64), np.array(rests, np.int32)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity of the elements in each of 256 classes: an element in one of two sets alone flips one bit."""
    parity = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % (64 * _SKETCH), minlength=64 * _SKETCH) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64)


def _may_share(percent: int) -> Column:
    """Whether the texts of two rows a and b with the same key may have enough in common."""
    need = F.ceil(F.lit(percent) * (F.col("a.size") + F.col("b.size")) / F.lit(100 + percent))
    return F.least("a.rest", "b.rest") >= need


def _shared_lists(keyed: DataFrame, percent: int) -> DataFrame:
    """The rows whose key another text has too, one that may have enough in common by its size and ``rest``.

    Spark moves the rows once for both sides of the join: both take all their columns, and none of them is null."""
    keyed = keyed.where("key is not null and rest is not null and size is not null and doc_id is not null").repartition("key")
    known = keyed.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                     F.min("size").alias("least"), F.max("rest").alias("most")).where("low < high")
    need = F.ceil(F.lit(percent) * (F.col("size") + F.col("least")) / F.lit(100 + percent))
    return keyed.join(known, "key").where(F.least("rest", "most") >= need).select(*keyed.columns)


def _sketched(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs that the sizes and sketches of both texts allow."""
    both = (pairs.distinct().join(sketches.select(F.col("doc_id").alias("src"), F.struct("*").alias("a")), "src")
            .join(sketches.select(F.col("doc_id").alias("dst"), F.struct("*").alias("b")), "dst"))
    sizes = F.col("a.size") + F.col("b.size")
    need = F.ceil(F.lit(percent) * sizes / F.lit(100 + percent))
    differ = sum((F.bit_count(F.col(f"a.s{k}").bitwiseXOR(F.col(f"b.s{k}"))) for k in range(_SKETCH)), F.lit(0))
    return both.where(differ <= sizes - 2 * need).select("src", "dst")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row with a doc_id.

    Texts link if ``percent`` / 100 or more of their distinct shingles together
    are common to both; ``component_id`` is the smallest doc_id that links reach.
    Texts without words link with nothing. Ids are taken
    to be unique; of rows that share one, any one's text may be compared.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    counts = shingle_counts(docs, words)
    small = small_limit(counts, percent)
    cells = docs.sparkSession.sparkContext.broadcast(counts)

    def list_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text, words)
                name = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                keys, rests = _keys(shingles, cells.value, percent, small) if len(shingles) else ((), ())
                rows.append((doc, len(shingles), name, keys, rests, *_sketch(shingles)))
            yield pd.DataFrame(rows, columns=["doc_id", "size", "name", "keys", "rests", *sketch])

    sketch = [f"s{k}" for k in range(_SKETCH)]
    sets = written(docs.mapInPandas(list_keys, "doc_id long, size long, name binary, keys array<long>, rests array<int>, "
                                    + ", ".join(f"{s} long" for s in sketch)), "jaccard_sets")
    # One text stands for all with the same set.
    same = sets.where("size > 0").groupBy("name").agg(F.min("doc_id").alias("first"))
    members = written(sets.select("doc_id", "size", "name").join(same, "name", "left")
                      .select("doc_id", "size", "first"), "jaccard_members")
    firsts = sets.join(members.where("doc_id = first").select("doc_id").distinct(), "doc_id", "left_semi")
    keyed = firsts.select("doc_id", "size", F.explode(F.arrays_zip("keys", "rests")).alias("e")).select(
        F.col("e.keys").alias("key"), F.col("e.rests").alias("rest"), "doc_id", "size")
    lists = written(_shared_lists(keyed, percent), "jaccard_lists")
    sketches = sets.select("doc_id", "size", *sketch).dropDuplicates(["doc_id"])

    # A list's centre is the text of which most can be shared.
    centres = lists.groupBy("key").agg(F.min_by(F.struct("doc_id", "rest", "size"), F.struct(
        F.col("size") - F.col("rest"), "doc_id")).alias("c")).select("key", "c.*")
    near = (lists.alias("a").join(centres.alias("b"), "key")
            .where((F.col("a.doc_id") != F.col("b.doc_id")) & _may_share(percent))
            .select(F.col("a.doc_id").alias("src"), F.col("b.doc_id").alias("dst")))
    near = written(_sketched(near, sketches, percent), "jaccard_near")
    links = written(_checked(docs, near, words, percent), "jaccard_links")
    groups = written(connected_components(links).withColumnRenamed("id", "doc_id"), "jaccard_groups")
    # Only lists whose texts are still in different groups are compared further.
    label = F.coalesce("label", "doc_id")
    mixed = (lists.select("key", "doc_id").join(groups, "doc_id", "left").groupBy("key")
             .agg(F.min(label).alias("low"), F.max(label).alias("high")).where("low < high").select("key"))
    grouped = written(lists.join(mixed, "key", "left_semi").join(groups, "doc_id", "left")
                      .withColumn("label", label), "jaccard_grouped")
    apart = (grouped.alias("a").join(grouped.alias("b"), "key")
             .where((F.col("a.label") < F.col("b.label")) & _may_share(percent))
             .select(F.col("a.doc_id").alias("src"), F.col("b.doc_id").alias("dst")))
    more = _checked(docs, written(_sketched(apart, sketches, percent), "jaccard_apart"), words, percent)
    copies = members.where("first < doc_id").select(F.col("doc_id").alias("src"), F.col("first").alias("dst"))
    # Copies hang on their first text, which alone takes part in the links.
    final = connected_components(links.union(more))
    labels = final.union(copies.join(final.withColumnRenamed("id", "dst"), "dst", "left")
                         .select("src", F.coalesce("label", "dst").alias("label")))
    labels = labels.groupBy("id").agg(F.min("label").alias("label"))
    return (members.groupBy("doc_id").agg(F.max("size").alias("n_shingles"))
            .join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id")))


def _checked(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["doc_id"], "shingles": [
                shingle_set(text, words).view(np.int64) for text in batch["text"]]})

    wanted = written(pairs.select(F.col("src").alias("doc_id")).union(pairs.select("dst")).distinct(), "jaccard_wanted")
    # Up to a checked number of ids go to the texts; beyond it Spark chooses the join.
    ids = F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted
    # Not written: both joins below take the sets as they were dealt by id to drop repeated ones.
    sets = (docs.join(ids, "doc_id", "left_semi").mapInPandas(whole, "id long, shingles array<long>")
            .dropDuplicates(["id"]))
    both = (pairs.join(sets.select(F.col("id").alias("src"), F.col("shingles").alias("a")), "src")
            .join(sets.select(F.col("id").alias("dst"), F.col("shingles").alias("b")), "dst")
            .select("src", "dst", "a", "b", F.size(F.array_intersect("a", "b")).alias("shared")))
    union = F.size("a") + F.size("b") - F.col("shared")
    return both.where(100 * F.col("shared") >= percent * union).select("src", "dst")
