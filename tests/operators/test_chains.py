import random

import pytest

from clearwell.operators.chains import follow_links
from tests.compare import collect_sorted_rows


def random_chains():
    """Generate chains with normal ends, dangling links, cycles or no start node, plus unreachable inbound links."""
    rng = random.Random(3)
    chains = {0: {"elsewhere": "0"}}
    for chain_id, length in enumerate([1, 1, 2, 3, 4, 4, 7, 8, 9, 16, 37], start=1):
        targets = {str(node): str(node + 1) for node in range(length)}
        targets[str(length - 1)] = [None, "lost", str(rng.randrange(length))][
            chain_id % 3
        ]
        chains[chain_id] = targets | {"stray": str(rng.randrange(length))}
    return chains


def reference_traversal(chain_id, targets):
    node, visited = "0", []
    while node in targets and node not in visited:
        visited.append(node)
        yield chain_id, len(visited), node, targets[node] in targets, f"note {node}"
        node = targets[node]


@pytest.mark.parametrize("short_chain", [512, 5])
def test_in_row_traversal_and_pointer_doubling_match_reference(spark, short_chain):
    chains = random_chains()
    links_df = spark.createDataFrame(
        [
            (chain_id, *link, f"note {link[0]}")
            for chain_id in chains
            for link in chains[chain_id].items()
        ],
        "chain long, node string, target string, note string",
    )
    start_nodes = [(chain_id, "0") for chain_id in [*chains, 99]]
    starts_df = spark.createDataFrame(start_nodes, "chain long, start string")
    result_df = follow_links(links_df, starts_df, short_chain)
    expected = [
        step
        for chain_id, targets in chains.items()
        for step in reference_traversal(chain_id, targets)
    ]
    assert (
        collect_sorted_rows(result_df, "chain", "step", "node", "target_exists", "note")
        == expected
    )
