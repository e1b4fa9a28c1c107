import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from statharbor.llm.components import connected_components, build_star_edges
from tests.llm.brute_force import find_connected_components
from tests.support import assert_rows


def expected_non_root_nodes(edges):
    return [
        (node, root)
        for node, root in find_connected_components([], edges).items()
        if node != root
    ]


@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30))))
def test_star_edges_preserve_connectivity(edges):
    nodes, roots = build_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert sorted(zip(nodes, roots)) == sorted(expected_non_root_nodes(edges))


def test_finds_long_path_and_hub_components_split_across_tasks(spark):
    rng = random.Random(1)
    path = rng.sample(range(-40, 40), 80)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (500, 500),
        (600, 601),
        (601, 600),
    ]
    df = spark.createDataFrame(
        [*rng.sample(edges, len(edges)), (None, 5)], "a bigint, b bigint"
    )
    assert_rows(
        connected_components(df, links_at_once=1), expected_non_root_nodes(edges)
    )
