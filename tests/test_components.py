import random

import pytest

from newsflow.operators.components import connected_components


def expected(edges):
    label = {}

    def root(x):
        while label.setdefault(x, x) != x:
            x = label[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            label[high] = low
    return {x: root(x) for x in label}


def labels(spark, edges):
    rows = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(rows) == len({r.id for r in rows})
    return {r.id: r.label for r in rows}


@pytest.mark.parametrize("edges", [
    [],
    [(1, 1), (2, None), (None, None)],
    [(i + 1, i) for i in range(60)],
    [(i, i + 1) if i % 3 else (i + 1, i) for i in range(0, 200)],
    [(7, i) for i in range(40)] * 2,
])
def test_known_graphs(spark, edges):
    assert labels(spark, edges) == expected(edges)


def test_random_graph(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    assert labels(spark, edges) == expected(edges)
