"""Test graph traversals at depths that cross Spark job boundaries and on edge-case topologies."""

import random

import pytest

from tests.support import graph_model
from tests.support.builders import create_df
from tests.support.merge_model import group_rows
from tests.support.results import collect_dicts, collect_sorted_tuples
from tiffin.operators import graph

EDGES_SCHEMA = "source INT, target INT"


def make_chain_edges(first_node: int, last_node: int) -> list[tuple]:
    return [(node, node + 1) for node in range(first_node, last_node)]


GRAPH_CASES = {
    "chain": make_chain_edges(0, 4),
    "shortcut": [*make_chain_edges(0, 3), (0, 3), (3, 3), (7, 7)],
    "ring with a tail": [*make_chain_edges(0, 5), (3, 1), (8, 9)],
    "nothing": [],
}


@pytest.fixture(autouse=True)
def short_jobs(monkeypatch):
    monkeypatch.setattr(graph, "HOPS_PER_JOB", 2)


@pytest.mark.parametrize("shape", GRAPH_CASES)
def test_shortest_distances(spark, shape):
    distances_df = graph.shortest_distances(
        create_df(spark, EDGES_SCHEMA, GRAPH_CASES[shape]),
        create_df(spark, "node INT", [(0,), (0,)]),
    )
    expected = graph_model.shortest_distances(
        graph_model.build_adjacency_list(GRAPH_CASES[shape]), [0]
    )
    assert collect_sorted_tuples(distances_df, "node", "distance") == sorted(
        expected.items()
    )


@pytest.mark.parametrize("shape", GRAPH_CASES)
def test_longest_distances(spark, shape):
    distances_df = graph.longest_distances(
        create_df(spark, EDGES_SCHEMA, GRAPH_CASES[shape])
    )
    assert collect_sorted_tuples(distances_df, "node", "distance") == sorted(
        graph_model.topological_levels(GRAPH_CASES[shape]).items()
    )


def test_connected_components_of_long_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    edges = [*make_chain_edges(0, 500), *((1000, leaf) for leaf in range(1001, 1300))]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2200, 2400)) for _ in range(200)
    ]
    rows_by_component = group_rows(
        collect_dicts(
            graph.connected_components(create_df(spark, EDGES_SCHEMA, edges))
        ),
        "component",
    )
    components = [
        sorted(row["node"] for row in rows) for rows in rows_by_component.values()
    ]
    assert sorted(components) == sorted(map(sorted, graph_model.find_components(edges)))
