"""Components of long chains and very common values, checked against union-find."""

import random

from snapflow.operators.components import connected_components, star_links


def union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in parent}


def labels(spark, edges):
    df = spark.createDataFrame(edges, "u long, v long")
    return {r.node: r.label for r in connected_components(df).collect()}


def test_long_chain_with_its_least_id_at_the_far_end(spark):
    chain = [*range(2, 1001), 1]
    assert set(labels(spark, list(zip(chain, chain[1:]))).values()) == {1}


def test_random_graph_loops_nulls_and_repeats(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)]
    expected = union_find([(a, b) for a, b in edges if a != b])
    assert labels(spark, [*edges, *edges[:20], (900, 900), (None, 3), (4, None)]) == expected


def test_no_edges(spark):
    assert labels(spark, []) == {}


def test_value_shared_by_a_third_of_all_entities(spark):
    rows = [(i, "shared" if i % 3 == 0 else f"own{i}") for i in range(3000)] + [(7, None), (None, "shared")]
    edges = star_links(spark.createDataFrame(rows, "entity long, value string"), "entity", "value")
    assert edges.count() == 3000
    found = {r.node: r.label for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(0, 3000, 3)}
