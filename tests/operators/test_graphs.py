"""Compare graph operators with breadth-first search, using blocks larger and smaller than the graph."""

import random
from collections import defaultdict
from itertools import pairwise
from unittest.mock import Mock

import pytest

from clearwell.operators import graphs
from clearwell.operators.graphs import (
    BLOCK_EDGES,
    connected_components,
    find_nearest_sources,
)
from tests.compare import collect_sorted_rows


def random_edges(path_length):
    """Generate a path with shuffled node IDs, a hub, a self-loop and small random components."""
    rng = random.Random(6)
    path = [f"p{i}" for i in rng.sample(range(path_length), path_length)]
    hub_edges = [("hub", f"h{i}") for i in range(150)]
    sparse_edges = [
        (f"s{rng.randrange(200)}", f"s{rng.randrange(200)}") for _ in range(90)
    ]
    return [
        *pairwise(path),
        *hub_edges,
        ("h1", "tail"),
        ("alone", "alone"),
        *sparse_edges,
    ]


def distances_from(source, edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


@pytest.mark.parametrize("block_edges", [BLOCK_EDGES, 150])
def test_connected_components_match_bfs_regardless_of_block_size(spark, block_edges):
    edges = random_edges(400)
    nodes_by_component = defaultdict(list)
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string"), block_edges
    )
    for node, component in collect_sorted_rows(components_df):
        nodes_by_component[component].append(node)
    assert sum(map(len, nodes_by_component.values())) == len(
        {node for edge in edges for node in edge}
    )
    for component, nodes in nodes_by_component.items():
        assert nodes == sorted(distances_from(component, edges))


@pytest.mark.parametrize("block_edges", [BLOCK_EDGES, 100])
def test_finds_nearest_source_and_breaks_ties_by_smallest_id(spark, block_edges):
    edges = random_edges(90)
    sources = ["h7", "h140", "p3", "p60", "s5", "unlisted"]
    nearest_by_node = {}
    for source in sources:
        for node, distance in distances_from(source, edges).items():
            nearest_by_node[node] = min(
                nearest_by_node.get(node, (distance, source)), (distance, source)
            )
    result_df = find_nearest_sources(
        spark.createDataFrame(
            [(1, *edge) for edge in edges], "graph int, a string, b string"
        ),
        spark.createDataFrame(
            [(1, node) for node in sources], "graph int, node string"
        ),
        block_edges,
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, *nearest) for node, nearest in nearest_by_node.items()
    )


def test_long_path_with_shuffled_ids_converges_in_few_iterations(spark, monkeypatch):
    spread_spy = Mock(wraps=graphs._spread)
    monkeypatch.setattr(graphs, "_spread", spread_spy)
    path = [f"p{i}" for i in random.Random(7).sample(range(3000), 3000)]
    edges_df = spark.createDataFrame(
        [(1, *edge) for edge in pairwise(path)], ["graph", "a", "b"]
    )
    sources_df = spark.createDataFrame([(1, path[0])], ["graph", "node"])
    result_df = find_nearest_sources(edges_df, sources_df, block_edges=1500)
    assert collect_sorted_rows(result_df, "distance", "node") == list(enumerate(path))
    assert spread_spy.call_count <= 20
