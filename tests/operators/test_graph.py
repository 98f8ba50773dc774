from random import Random

import pytest

from marketmile.operators.graph import connected_components, describe_components
from tests.support import assert_rows_equal

_random = Random(5)
GRAPHS = {
    "empty": [],
    "rising chain": [(node, node + 1) for node in range(600)],
    "hub and loop": [(1000, node) for node in range(300)] + [(-1, -1), (5, 1000)],
    "sparse": [(_random.randrange(500), _random.randrange(500)) for _ in range(330)],
    "beyond double precision": [(2**62, 2**62 + 1), (2**62 + 2, 2**62 + 3)],
}


def flood_fill(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def find_components(spark, edges, node_type):
    components = connected_components(
        spark.createDataFrame(edges, f"x {node_type}, y {node_type}")
    )
    return describe_components(components, "node", "smallest", "size")


@pytest.mark.parametrize("name", GRAPHS)
def test_components_match_flood_fill(spark, many_tasks, name):
    assert_rows_equal(
        find_components(spark, GRAPHS[name], "long"), flood_fill(GRAPHS[name])
    )


def test_supports_string_node_ids(spark, many_tasks):
    edges = [(f"n{a}", f"n{b}") for a, b in GRAPHS["sparse"][:150]] + [("", "NaN")]
    assert_rows_equal(find_components(spark, edges, "string"), flood_fill(edges))
