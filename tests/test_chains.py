from __future__ import annotations

import random

import pytest

from stationflow.operators.chains import find_reachable_nodes, walk_chains
from tests.comparing import collect_sorted_rows
from tests.feeds import make_df


def random_links(seed):
    rng = random.Random(seed)
    return [rng.choice([None, *range(150)]) for _ in range(150)]


CHAIN_CASES = {
    "single nodes": [None, None],
    "a node that names itself": [0, 0],
    "a long chain": [*range(1, 700), None],
    "a long way into a short loop": [*range(1, 70), 67],
    "a short way into a long loop beside a chain": [*range(1, 70), 2, 71, None],
    "a loop whose length is a power of two": [*range(1, 9), 1],
    "many chains that merge": [*[50] * 50, 51, None],
    **{f"random {seed}": random_links(seed) for seed in range(2)},
}


@pytest.mark.parametrize("shape", CHAIN_CASES)
def test_pointer_jumping_matches_sequential_traversal(spark, shape):
    successors = CHAIN_CASES[shape]
    expected = []
    for head in range(len(successors)):
        visited, node = {}, head
        while node is not None and node not in visited:
            visited[node] = node % 7
            last_node, node = node, successors[node]
        expected.append(
            (head, last_node, len(visited), sum(visited.values()), node is not None)
        )

    rows = [(node, next_node, node % 7) for node, next_node in enumerate(successors)]
    nodes_df = make_df(spark, rows, "node bigint, next bigint, weight bigint")
    assert (
        collect_sorted_rows(walk_chains(nodes_df, nodes_df.select("node"))) == expected
    )


def test_reachability_terminates_on_cycles_and_uses_shortest_path(spark):
    edges = [*((node, node + 1) for node in range(40)), (40, 30), (50, 20), (60, 61)]
    heads_df = make_df(spark, [(0, "long"), (50, "short")], "node int, name string")
    reachable_df = find_reachable_nodes(
        heads_df,
        make_df(
            spark, [(*edge, 2) for edge in edges], "node int, next int, weight bigint"
        ),
    )
    expected = [(node, node, "long") for node in range(20)] + [
        (node, node - 19, "short") for node in range(20, 41)
    ]
    assert collect_sorted_rows(reachable_df) == [
        (node, hops, 2 * hops, name)
        for node, hops, name in [*expected, (50, 0, "short")]
    ]
