"""Connected components on chains, hubs, self edges and random graphs."""

from __future__ import annotations

import random

from cardlake.operators.components import connected_components


def expected(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def components(spark, edges):
    found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(found) == len({r.node for r in found})
    return {r.node: r.component for r in found}


def test_long_shuffled_chain_is_one_component(spark):
    ids = list(range(1000))
    random.Random(1).shuffle(ids)
    assert set(components(spark, list(zip(ids, ids[1:]))).values()) == {0}


def test_random_graph_with_hub_and_single_nodes(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)] + [(500, i) for i in range(501, 560)] + [(900, 900)]
    assert components(spark, edges) == expected(edges)


def test_no_edges(spark):
    assert components(spark, []) == {}
