"""Test the graph algorithms against a reference breadth-first search."""

import random
from collections import defaultdict
from functools import cache

import pytest

from tests.comparison import rows
from tripmart.operators import graphs, lineage
from tripmart.operators.joins import BROADCAST_LIMIT_SETTING, HOT_KEY_SETTING
from tripmart.sources.inputs import create_dataframe
from tripmart.sources.scratch import materialize

EDGE_SCHEMA = {"src": "string", "dst": "string"}


def generate_edges():
    """Generate a chain with a shortcut, two cycles joined by a path, a hub, and a random subgraph."""
    rng = random.Random(3)
    chain = [(f"chain{index}", f"chain{index + 1}") for index in range(11)] + [
        ("chain2", "chain5")
    ]
    cycles = [
        (f"{prefix}{index}", f"{prefix}{(index + 1) % 5}")
        for prefix in ("ring", "loop")
        for index in range(5)
    ]
    bridge = [("ring2", "bridge"), ("bridge", "loop4")]
    hub = [("source", "hub"), *(("hub", f"spoke{index}") for index in range(40))]
    random_edges = [
        (f"knot{rng.randrange(14)}", f"knot{rng.randrange(14)}") for _ in range(22)
    ]
    return sorted(
        {
            (src, dst)
            for src, dst in chain + cycles + bridge + hub + random_edges
            if src != dst
        }
    )


EDGES = generate_edges()
NODES = sorted({node for edge in EDGES for node in edge})
ROOTS = set(NODES) - {dst for _, dst in EDGES}


def search(start, edges=EDGES):
    """Return the BFS hop count to each node reachable from `start`, including `start` itself."""
    hops, queue = {start: 0}, [start]
    for node in queue:
        for src, dst in edges:
            if src == node and dst not in hops:
                hops[dst] = hops[node] + 1
                queue.append(dst)
    return hops


REACHABLE_BY_NODE = {node: search(node) for node in NODES}


@pytest.fixture(scope="module")
def edges(spark):
    return materialize(create_dataframe(spark, EDGES, EDGE_SCHEMA))


@pytest.fixture(params=["plain", "salted"])
def either_join(request, setting):
    """Run a test with both plain and salted joins; the latter simulates a large graph whose hub is a hot key."""
    if request.param == "salted":
        setting(BROADCAST_LIMIT_SETTING, "0")
        setting(HOT_KEY_SETTING, "10")


def test_upstream_lineage(edges, either_join):
    expected = [
        (dst, src, hops, src in ROOTS)
        for src in NODES
        for dst, hops in REACHABLE_BY_NODE[src].items()
        if hops
    ]
    assert rows(lineage.get_upstream_lineage(edges)) == rows(expected)


def test_shortest_path_lengths_from_roots(edges, either_join):
    expected = [
        (node, root, hops)
        for root in ROOTS
        for node, hops in REACHABLE_BY_NODE[root].items()
        if hops
    ]
    assert rows(
        graphs.shortest_path_lengths(graphs.find_root_nodes(edges), edges)
    ) == rows(expected)


def test_traversal_materializes_each_chain_node_once(spark):
    chain_df = materialize(
        create_dataframe(
            spark, [(str(index), str(index + 1)) for index in range(14)], EDGE_SCHEMA
        )
    )
    reachable_df = graphs.shortest_path_lengths(
        graphs.find_root_nodes(chain_df), chain_df
    )
    assert (
        reachable_df.count() == 14
        and spark.read.parquet(*reachable_df.inputFiles()).count() == 15
    )


def test_connected_components(edges, either_join):
    undirected_edges = EDGES + [(dst, src) for src, dst in EDGES]
    components = {node: search(node, undirected_edges) for node in NODES}
    expected = [
        (node, min(component), len(component), "hub" in component)
        for node, component in components.items()
    ]
    assert rows(lineage.find_lineage_components(edges, "hub")) == rows(expected)


def test_rebuild_order(edges):
    scc_by_node = {
        node: [
            other
            for other in REACHABLE_BY_NODE[node]
            if node in REACHABLE_BY_NODE[other]
        ]
        for node in NODES
    }
    predecessors = defaultdict(set)
    for src, dst in EDGES:
        if src not in scc_by_node[dst]:
            predecessors[min(scc_by_node[dst])].add(min(scc_by_node[src]))

    @cache
    def topological_level(scc_id):
        return max(
            (
                topological_level(predecessor) + 1
                for predecessor in predecessors[scc_id]
            ),
            default=0,
        )

    expected = [
        (node, min(scc), len(scc), topological_level(min(scc)))
        for node, scc in scc_by_node.items()
    ]
    assert rows(lineage.compute_rebuild_order(edges)) == rows(expected)


def test_trace_to_sources_follows_shortest_path(spark, edges):
    models_df = create_dataframe(
        spark,
        [("chain6",), ("loop1",), ("source",), ("absent",)],
        {"model_name": "string"},
    )
    assert rows(lineage.trace_to_sources(models_df, edges)) == [
        ("absent", None, None, None),
        ("chain6", "chain0", 4, "chain0 > chain1 > chain2 > chain5 > chain6"),
        ("loop1", None, None, None),
        ("source", None, None, None),
    ]


def test_dataset_is_blocked_by_nearest_failing_model(spark, edges):
    failing_models = ["chain3", "chain7", "ring0", "absent"]
    expected = []
    for node in [*NODES, "absent"]:
        if causes := [
            (search(model)[node], model)
            for model in failing_models
            if node in search(model)
        ]:
            hops, cause = min(causes)
            expected.append((node, "blocked" if hops else "failed", cause, hops))
    models_df = create_dataframe(
        spark, [(model,) for model in failing_models], {"model_name": "string"}
    )
    assert rows(lineage.find_blocked_datasets(models_df, edges)) == rows(expected)


def test_empty_graph_returns_empty_results(spark):
    empty_df = materialize(create_dataframe(spark, [], EDGE_SCHEMA))
    assert lineage.get_upstream_lineage(empty_df).isEmpty()
    assert lineage.find_lineage_components(empty_df, "hub").isEmpty()
    assert lineage.compute_rebuild_order(empty_df).isEmpty()
