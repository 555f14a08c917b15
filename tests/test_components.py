"""Connected components of long chains, stars and random graphs."""

import random

from skytrace.operators.components import component_roots


def roots(spark, edges):
    return {r.id: r.root for r in component_roots(spark.createDataFrame(edges, "a long, b long")).collect()}


def test_long_chain_is_one_component(spark):
    assert roots(spark, [(i, i + 1) for i in range(200)]) == {i: 0 for i in range(1, 201)}


def test_random_graph_equals_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(5, 5), (None, 3)]
    parent = list(range(300))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in edges[:-1]:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    assert roots(spark, edges) == {i: find(i) for i in range(300) if find(i) != i}
    assert roots(spark, [(1, 1)]) == {}
