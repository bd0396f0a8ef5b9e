"""Near-duplicate vectors by random trees.

Each pass deals the vectors into leaves: random directions halve them at the
median, again and again, so that leaves are equally full however densely the
vectors lie. All vectors of a leaf are compared. Similar vectors mostly fall on
the same side, so in some pass they share a leaf. Passes go on until a round of
them joins no further groups. Links are then counted inside each group, block
against block, so that counts are exact.

Equal vectors are searched and compared once. Vectors of different lengths never
share a leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.tables import written
from newsflow.operators.components import connected_components

#: Vectors of a group in one block when links are counted.
BLOCK = 1024
#: Vectors that a task divides into leaves, about; more if the sample is too small to cut the table that finely.
PART = 2048
#: Vectors from which the first cuts are learned, and the fewest of them in a part.
SAMPLE, FEWEST = 16_384, 32


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _smallest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n rows the first row that links between rows a and b reach."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label, new)
        new = new[new]
        if (new == label).all():
            return label
        label = new


class _Cuts:
    """The first cuts of one pass: for each direction the medians at which it halves the parts made before."""

    def __init__(self, sample: np.ndarray, share: float, seed: list[int]):
        halvings = 0
        while len(sample) / share > PART << halvings and len(sample) >= 2 * FEWEST << halvings:
            halvings += 1
        self.planes = np.random.default_rng(seed).standard_normal((halvings, sample.shape[1]))
        self.medians: list[np.ndarray] = []
        for k in range(halvings):
            middle = pd.Series(sample @ self.planes[k]).groupby(self.parts(sample)).median()
            self.medians.append(middle.reindex(range(1 << k), fill_value=0.0).to_numpy())

    def parts(self, unit: np.ndarray) -> np.ndarray:
        part = np.zeros(len(unit), np.int64)
        for plane, medians in zip(self.planes, self.medians):
            part = 2 * part + (unit @ plane > medians[part])
        return part


def _leaves(unit: np.ndarray, window: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Row numbers, halved at the median of random directions until a window holds them."""
    waiting = [np.arange(len(unit))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= window:
            yield rows
            continue
        order = rows[np.argsort(unit[rows] @ rng.standard_normal(unit.shape[1]))]
        waiting += [order[: len(rows) // 2], order[len(rows) // 2 :]]


def _links(vectors: DataFrame, sample: dict[int, np.ndarray], share: float, cosine: float,
           window: int, turns: range, seed: int) -> DataFrame:
    """(src, dst) of linked vectors that share a leaf in one of the passes ``turns``."""
    cuts = {(d, turn): _Cuts(unit, share, [seed, turn, d]) for d, unit in sample.items() for turn in turns}

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for d, rows in batch.groupby(batch["v"].map(len)):
                unit = _unit(rows["v"])
                for turn in turns:
                    # A length that the sample missed is rare enough to stay in one part.
                    part = cuts[d, turn].parts(unit) if (d, turn) in cuts else 0
                    yield rows.assign(d=d, turn=turn, part=part)

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        unit, ids = _unit(frame["v"]), frame["vec_id"].to_numpy()
        src, dst = [ids[:0]], [ids[:0]]
        for rows in _leaves(unit, window, np.random.default_rng([seed, *map(int, key)])):
            near = np.nonzero(np.triu(unit[rows] @ unit[rows].T >= cosine, 1))
            label = _smallest_linked(*near, len(rows))
            moved = np.flatnonzero(label != np.arange(len(rows)))
            src.append(ids[rows[moved]])
            dst.append(ids[rows[label[moved]]])
        return pd.DataFrame({"src": np.concatenate(src), "dst": np.concatenate(dst)})

    return (vectors.select("vec_id", "v").mapInPandas(dealt, "vec_id long, v array<float>, d int, turn int, part long")
            .groupBy("d", "turn", "part").applyInPandas(compare, "src long, dst long").distinct())


def _groups(vectors: DataFrame, cosine: float, window: int, passes: int, seed: int) -> DataFrame:
    """(vec_id, label): rounds of passes join groups until a round finds nothing left to join."""
    share = min(1.0, SAMPLE / max(1, vectors.count()))
    drawn = vectors.select("v").sample(share, seed).toPandas() if share < 1 else vectors.select("v").toPandas()
    sample = {int(d): _unit(rows) for d, rows in drawn["v"].groupby(drawn["v"].map(len))}
    groups = vectors.select("vec_id", F.col("vec_id").alias("label")).distinct()
    for first in count(0, passes):
        found = _links(vectors, sample, share, cosine, window, range(first, first + passes), seed)
        ends = [groups.select(F.col("vec_id").alias(end), F.col("label").alias(f"{end}_label")) for end in ("src", "dst")]
        joins = written(found.join(ends[0], "src").join(ends[1], "dst").where("src_label != dst_label")
                        .select(F.col("src_label").alias("src"), F.col("dst_label").alias("dst")).distinct(), "vector_links")
        if joins.isEmpty():
            return groups
        merged = connected_components(joins).select(F.col("id").alias("label"), F.col("label").alias("merged"))
        groups = written(groups.join(merged, "label", "left")
                         .select("vec_id", F.coalesce("merged", "label").alias("label")), "vector_groups")


def similar_vectors(rows: DataFrame, cosine: float = 0.9, window: int = 1024, passes: int = 12,
                    seed: int = 17) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of vec_id and embedding.

    Vectors link if they have the same length and their cosine, in double
    precision, is at least ``cosine``. Vectors that are null or zero, or that hold
    null or non-finite components, link with nothing. ``component_id`` is the
    smallest vec_id that links reach; a null vec_id has none. Each of the
    ``passes`` of a round compares up to ``window`` vectors with each other.
    """
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = rows.where(F.col("vec_id").isNotNull() & sound).select("vec_id", F.col("v").cast("array<float>").alias("v"))
    # Equal vectors are represented by the smallest id among them.
    vectors = written(usable.groupBy("v").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "vectors")
    groups = _groups(vectors, cosine, window, passes, seed)
    counts = _count_links(vectors, groups, cosine)
    held = (usable.join(vectors.withColumnRenamed("vec_id", "first"), "v").select("vec_id", "first", "copies")
            .join(groups.withColumnRenamed("vec_id", "first"), "first").join(counts.withColumnRenamed("vec_id", "first"), "first", "left")
            .select("vec_id", "label", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (rows.select("vec_id").join(held, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("label", "vec_id").alias("component_id")))


def _count_links(vectors: DataFrame, groups: DataFrame, cosine: float) -> DataFrame:
    """(vec_id, n_links) to other vectors, copies included: a group's blocks meet pairwise, in a task of their own each."""
    sizes = (groups.groupBy("label").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select("label", F.ceil(F.col("n") / F.lit(BLOCK)).cast("int").alias("blocks")))
    placed = (vectors.join(groups, "vec_id").join(sizes, "label")
              .withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("label", "vec_id", "v", "copies", "own", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")))

    def count_pairs(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        unit, own = _unit(frame["v"]), frame["own"].to_numpy()
        links = unit @ unit.T >= cosine
        np.fill_diagonal(links, False)
        # Within a pair of blocks only links across count; a block's own links count where it meets itself.
        if key[1] != key[2]:
            links &= own[:, None] != own[None, :]
        return pd.DataFrame({"vec_id": frame["vec_id"], "n": links @ frame["copies"].to_numpy()})

    return (placed.groupBy("label", "a", "b").applyInPandas(count_pairs, "vec_id long, n long")
            .groupBy("vec_id").agg(F.sum("n").alias("n_links")))
