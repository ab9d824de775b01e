"""Tests for chain and graph traversal, compared with sequential reference implementations."""

import random

import pytest

from rollbook.operators.chains import find_cycles, follow_links, walk_until
from rollbook.operators.graphs import shortest_paths
from rollbook.sources.inputs import create_dataframe
from tests.support.sessions import get_max_task_shuffle_rows
from tests.support.tables import to_multiset, values

EDGES_SCHEMA = "g string, source int, target int"


@pytest.fixture(scope="module")
def successors():
    """Build a long chain, a long cycle, a self-loop, and random branches leading into them."""
    rng = random.Random(5)
    chain = {0: None} | {node: node - 1 for node in range(1, 257)}
    cycle = {node: 300 + (node - 299) % 70 for node in range(300, 370)}
    graph = chain | cycle | {400: 400, 401: None}
    for node in range(500, 800):
        graph[node] = rng.choice(
            list(graph)[-3:] if rng.random() < 0.8 else list(graph)
        )
    return graph


@pytest.fixture
def links(spark, successors):
    rows = [
        (node, successor, node % 5 or None) for node, successor in successors.items()
    ]
    return create_dataframe(spark, rows, "node bigint, next bigint, weight int")


def reference_walk(successors, node, stop_nodes=()):
    """Return a walk's last node, depth, total weight, and whether it loops forever."""
    total_weight = 0
    for depth in range(len(successors) + 1):
        if successors[node] is None or successors[node] in stop_nodes:
            return node, depth, total_weight, False
        node = successors[node]
        total_weight += node % 5
    return None, None, None, True


def test_follow_links(links, successors):
    assert to_multiset(follow_links(links).collect()) == to_multiset(
        (n, *reference_walk(successors, n)) for n in successors
    )


def test_find_cycles(links, successors):
    expected = [
        (node, successors[reference_walk(successors, node, {300, 400})[0]], node < 500)
        for node in successors
        if reference_walk(successors, node)[3]
    ]
    assert values(find_cycles(links), "node", "ring", "on_ring") == sorted(expected)


def test_walk_until(spark, links, successors):
    rng = random.Random(6)
    stop_nodes = {
        walker: set(rng.sample(list(successors), 6 * walker)) for walker in range(6)
    }
    stop_nodes |= {6: {300}, 7: {301, 400, 0}}
    schema = "walker int, node bigint"
    start_rows = [(walker, node) for walker in stop_nodes for node in successors]
    stop_rows = [
        (walker, node) for walker, nodes in stop_nodes.items() for node in nodes
    ]

    walks_df = walk_until(
        links,
        *(create_dataframe(spark, rows, schema) for rows in (start_rows, stop_rows)),
    )

    assert to_multiset(walks_df.collect()) == to_multiset(
        (w, n, *reference_walk(successors, n, stop_nodes[w])) for w, n in start_rows
    )


def reference_distances(edges, source):
    distances, frontier = {source: 0}, {source}
    while frontier:
        depth = max(distances.values()) + 1
        frontier = {dst for src, dst in edges if src in frontier} - distances.keys()
        distances |= dict.fromkeys(frontier, depth)
    return [
        (source, target, distance) for target, distance in distances.items() if distance
    ]


def test_shortest_paths_in_deep_graph_with_cycles_and_shortcuts(spark):
    deep_edges = [(n, n + 1) for n in range(150)] + [
        (150, 40),
        (10, 25),
        (60, 62),
        (7, 7),
        (1, 2),
    ]
    graphs = {"deep": deep_edges, "other": [(0, 9), (9, 0)]}
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]

    paths_df = shortest_paths(
        create_dataframe(spark, rows, "g string, source int, target int"), ["g"]
    )

    expected = [
        (g, *path)
        for g in graphs
        for n in range(151)
        for path in reference_distances(graphs[g], n)
    ]
    assert values(paths_df) == sorted(expected)


def test_single_source_shortest_paths_through_hub(spark):
    edges = [(n, n + 1) for n in range(20)]
    for n in range(100, 140):
        edges += [(20, n), (n, 99), (99, n + 100)]
    origins_df = create_dataframe(spark, [(0,)], "source int")

    paths_df = shortest_paths(
        create_dataframe(spark, edges, "source int, target int"), origins=origins_df
    )

    assert values(paths_df) == sorted(reference_distances(edges, 0))


def hub(graph_name, size):
    return [
        (graph_name, *edge) for n in range(1, size + 1) for edge in ((-n, 0), (0, n))
    ]


def test_hub_pairs_are_distributed_across_tasks(spark, spread_out, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    sc = spark.sparkContext
    sc.setJobGroup("hub", "the pairs of one hub")
    try:
        paths_df = shortest_paths(
            create_dataframe(spark, hub("g", 1_500), EDGES_SCHEMA), ["g"]
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert paths_df.count() == 1_500 * 1_502
    assert 0 < get_max_task_shuffle_rows(spark, "hub") <= paths_df.count() / 2


def test_unrelated_hub_adds_no_iterations_and_pairs_are_not_rewritten(spark, writes):
    def count_table_writes(rows):
        writes.clear()
        pair_count = shortest_paths(
            create_dataframe(spark, rows, EDGES_SCHEMA), ["g"]
        ).count()
        assert sum(sum(write.sizes) for write in writes) < 2.2 * pair_count
        return len(writes)

    chain = [("chain", n, n + 1) for n in range(100)]
    assert (
        count_table_writes(chain + hub("other", 40)) == count_table_writes(chain) < 20
    )


def test_shallow_graph_writes_no_extra_intermediate_rows(spark, writes):
    chain = [("chain", n, n + 1) for n in range(8)]

    assert (
        shortest_paths(create_dataframe(spark, chain, EDGES_SCHEMA), ["g"]).count()
        == 36
    )

    edge_count, *iteration_row_counts, result_count = (
        sum(write.sizes) for write in writes
    )
    assert edge_count + sum(iteration_row_counts) == result_count
