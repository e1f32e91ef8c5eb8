from itertools import pairwise
from random import Random

import pytest

from landfall.operators.graph import find_roots, connected_components
from tests.support.rows import assert_rows


@pytest.mark.parametrize("seed", [1, 2])
def test_find_roots_matches_naive_traversal(spark, seed):
    rng = Random(seed)
    parents = {
        node: rng.choice([None, -1, *rng.sample(range(200), 30)]) for node in range(200)
    }
    parents |= {node: node - 1 for node in range(200, 500)}

    def traverse_to_root(start):
        node, depth = start, 0
        while parents[node] in parents:
            node, depth = parents[node], depth + 1
            if depth > len(parents):
                return start, None, None
        return start, depth, (node, parents[node])

    nodes_df = spark.createDataFrame(list(parents.items()), "id long, parent long")
    assert_rows(find_roots(nodes_df, "id", "parent"), map(traverse_to_root, parents))


@pytest.mark.parametrize(
    "shape", ["sparse", "ordered chain", "shuffled chain", "hub with the highest label"]
)
def test_connected_components_match_naive_set_union(spark, shape):
    rng = Random(3)
    edges = {
        "sparse": [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
        + [(7, 7)],
        "ordered chain": list(pairwise(range(200))),
        "shuffled chain": list(pairwise(rng.sample(range(200), 200))),
        "hub with the highest label": [(999, node) for node in range(200)] * 2,
    }[shape]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "one long, other long")),
        expected,
    )
