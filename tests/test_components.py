"""Connected components against a plain union-find."""

from __future__ import annotations

import random

import pytest

from formtally.operators.components import component_labels, connected_components


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    nodes = list(range(1, 400))
    edges = [(n, f"k{rng.randrange(300)}") for n in nodes for _ in range(rng.randrange(3))]
    # A long chain, so labels must travel far.
    edges += [(n, f"chain{n}") for n in range(500, 560)] + [(n + 1, f"chain{n}") for n in range(500, 560)]
    nodes += list(range(500, 561))
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node bigint"),
                               spark.createDataFrame(edges, "node bigint, key string"))
    want = union_find(nodes, edges)
    assert {r["node"]: r["component"] for r in got.collect()} == want


@pytest.mark.parametrize("chain", [
    [(i, i + 1) for i in range(1, 1000)],
    [(i, i + 1) for i in range(2, 1000)] + [(1000, 1)],
], ids=["ascending", "smallest at the far end"])
def test_long_chains_settle(spark, chain):
    got = component_labels(spark.createDataFrame(chain, "a bigint, b bigint")).collect()
    assert len(got) == 1000 and {r["component"] for r in got} == {1}


def test_no_links(spark):
    assert component_labels(spark.createDataFrame([(3, 3)], "a bigint, b bigint")).collect() == []
