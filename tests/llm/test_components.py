import random
from itertools import pairwise

from tapwatch.llm.components import connected_components
from tapwatch.operators.relational import create_local_df
from tests.compare import values
from tests.llm import brute_force


def test_handles_long_chain_hub_self_loops_and_duplicate_edges(spark):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    edges = [
        *pairwise(nodes[:100]),
        *((nodes[100], spoke) for spoke in nodes[100:399]),
        (nodes[399], nodes[399]),
    ]
    edges_df = create_local_df(
        spark,
        [*edges, *(edge[::-1] for edge in edges[::7])],
        {"id": "long", "peer": "long"},
    )
    expected = [
        (node, root)
        for node, root in brute_force.components(nodes, edges).items()
        if node != root
    ]
    assert sorted(values(connected_components(edges_df), "id", "component")) == sorted(
        expected
    )
