"""Order-dependent operators against brute-force versions on small rows, hot keys and block borders included."""

from __future__ import annotations

import random

import pytest


def _rows(seed=7, n=400):
    rng = random.Random(seed)
    keys = ["hot"] * (n // 3) + [f"k{rng.randint(0, 20)}" for _ in range(n - n // 3)] + [None] * 5
    return [(k, i, rng.randint(0, 60)) for i, k in enumerate(keys)]


def test_connected_components_matches_union_find(spark):
    from changeflow.operators.graph import connected_components

    rng = random.Random(3)
    edges = [(f"v{rng.randint(0, 60)}", f"v{rng.randint(0, 60)}") for _ in range(70)] + [("hub", f"v{i}") for i in range(5)]
    vertices = sorted({v for e in edges for v in e})
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    want = {v: min(g) for g in groups.values() for v in g}
    e = spark.createDataFrame(edges, "a string, b string")
    got = {r["vertex"]: r["component"] for r in connected_components(e).collect()}
    assert got == want


def test_a_long_chain_is_one_component(spark):
    from changeflow.operators.graph import connected_components

    numbers = list(range(5000))
    random.Random(5).shuffle(numbers)
    chain = spark.createDataFrame(list(zip(numbers, numbers[1:])), "a int, b int")
    got = connected_components(chain)
    assert got.count() == 5000
    assert [r["component"] for r in got.select("component").distinct().collect()] == [0]
