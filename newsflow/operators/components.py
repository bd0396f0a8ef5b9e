"""Connected components of a graph held as an edge table.

Alternating star operations: every vertex's larger neighbours are linked to its
smallest neighbour (large star), then every vertex's smaller neighbours are
(small star). Edges turn into one star per component, centred on its smallest
vertex, after a number of rounds that grows with the logarithm of the longest
chain. No vertex's neighbours are gathered in one place: each step is a minimum
per vertex, combined before the shuffle, and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.min("dst").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    linked = both.join(_smallest(both), "src").where(F.col("dst") > F.col("src"))
    return linked.select(F.col("dst").alias("src"), F.least("src", "least").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = _smallest(edges)
    moved = edges.join(least, "src").where(F.col("dst") != F.col("least"))
    return moved.select(F.col("dst").alias("src"), F.col("least").alias("dst")).union(least).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, label) for every vertex that an edge joins to another one.

    ``edges`` holds ``src`` and ``dst`` of one orderable type, in either
    direction and with repeats; edges with a null end and loops join nothing.
    ``label`` is the smallest vertex of the component. Rounds go on until no
    edge changes and are written to the session's checkpoint folder.
    """
    edges = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().checkpoint())
    before = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        edges = _small_star(_large_star(edges)).checkpoint()
    return (edges.select(F.col("src").alias("id"), F.col("dst").alias("label"))
            .union(edges.select("dst", "dst")).distinct())
