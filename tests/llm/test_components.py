import random
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df
from tests.llm.texts import collect_by_id, reference_components
from tidemark.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_star_edges,
)
from tidemark.llm.staging import Staging


def expected_roots(edges: list[tuple[int, int]]) -> dict[int, int]:
    roots = reference_components({node for edge in edges for node in edge}, edges)
    return {node: root for node, root in roots.items() if node != root}


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-15, 15), st.integers(-15, 15)), max_size=40))
def test_star_edges_preserve_connectivity(edges):
    nodes, roots = compute_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes.tolist(), roots.tolist())) == expected_roots(edges)


def test_finds_components_spanning_multiple_partitions():
    chain = random.Random(4).sample(range(-100, 100), 60)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(950, 1050)),
        (5000, 5000),
        (6001, 6000),
        (6000, 6001),
    ]
    with Staging("test") as staging:
        roots_df = connected_components(
            create_df(EDGE_SCHEMA, *edges).repartition(8), staging, links_per_task=10
        )
        assert collect_by_id(roots_df, "root", "node") == expected_roots(edges)
