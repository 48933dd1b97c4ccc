import random
from collections import defaultdict

from crewledger.operators import components
from crewledger.operators.hierarchy import measure_subtrees, find_roots
from tests.support.results import as_multiset


def make_cyclic_org_graph():
    """Build a node-to-parent mapping with randomised node ids.

    Includes random trees and cycles, a long chain, a long cycle with a long tail, a self-loop and an isolated node.
    """
    rng = random.Random(6)
    parents = {
        node: rng.choice([None, *range(node // 15 * 15, node // 15 * 15 + 15)])
        for node in range(300)
    }
    parents |= {node: node + 1 for node in range(1000, 1070)} | {1070: None}
    parents |= {node: node + 1 for node in range(2000, 2080)} | {2080: 2043}
    parents |= {3000: 3000, 3001: None}
    random_ids = dict(zip(parents, rng.sample(range(10_000), len(parents)))) | {
        None: None
    }
    return {random_ids[node]: random_ids[parent] for node, parent in parents.items()}


def get_ancestors(parents, node):
    """Return the node's ancestors, nearest first."""
    ancestors = []
    while (node := parents[node]) is not None and node not in ancestors:
        ancestors.append(node)
    return ancestors


def test_find_roots_matches_brute_force_traversal(spark):
    parents = make_cyclic_org_graph()

    def trace_to_root(node):
        path = [node, *get_ancestors(parents, node)]
        if parents[path[-1]] is None:
            return "rooted", path[-1], len(path) - 1
        return "in_loop" if node in path[1:] else "below_loop", None, None

    actual_df = find_roots(
        spark.createDataFrame(parents.items(), "node int, parent int")
    )
    assert as_multiset(actual_df) == as_multiset(
        (node, parent, *trace_to_root(node)) for node, parent in parents.items()
    )


def test_measure_subtrees_matches_brute_force_traversal(splitting_spark):
    parents = make_cyclic_org_graph()
    descendant_depths = defaultdict(list)
    for node in parents:
        for depth, ancestor in enumerate(get_ancestors(parents, node), 1):
            if ancestor != node:
                descendant_depths[ancestor].append(depth)

    actual_df = measure_subtrees(
        splitting_spark.createDataFrame(parents.items(), "node int, parent int")
    )
    assert as_multiset(actual_df) == as_multiset(
        (node, depths.count(1), len(depths), max(depths))
        for node, depths in descendant_depths.items()
    )


def test_connected_components_converges_quickly_on_chain_star_and_small_graphs(
    spark, monkeypatch
):
    expected_components = [
        range(400),
        range(1000, 1300),
        range(2000, 2002),
        range(3000, 3003),
    ]
    edges = [(node, node + 1) for node in expected_components[0][:-1]] + [
        (node, 1000) for node in expected_components[1]
    ]
    edges += [
        (2000, 2001),
        (2001, 2000),
        (3000, 3001),
        (3001, 3002),
        (3002, 3000),
        (4000, 4000),
        (None, 1),
    ]
    iterations = []
    original_new_names = components._new_names
    monkeypatch.setattr(
        components,
        "_new_names",
        lambda remaining_edges, seed: iterations.append(seed)
        or original_new_names(remaining_edges, seed),
    )

    nodes_by_component = defaultdict(set)
    for node, component in components.connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == list(
        map(set, expected_components)
    )
    assert len(iterations) <= 11
