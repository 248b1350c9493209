"""Tests that compare the graph operators with brute-force results on pathological graphs."""

import random
from unittest.mock import patch

import numpy as np
import pytest

from tests.support import assert_rows_equal, page, run_sql, table
from wikisift.analytics import links
from wikisift.operators.chains import resolve_chains
from wikisift.operators.components import connected_components
from wikisift.operators.hierarchy import (
    ancestor_bitmaps,
    ancestors,
    depths_from_root,
    explode_bitmap,
)
from wikisift.operators.pagerank import pagerank
from wikisift.operators.rollup import rollup_totals
from wikisift.plans import dump
from wikisift.plans.sql import load_equivalent_sql
from wikisift.sources import scratch
from wikisift.sources.scratch import materialize


def random_edges(nodes, count):
    rng = random.Random(1)
    return {(rng.choice(nodes), rng.choice(nodes)) for _ in range(count)}


def path_edges(nodes):
    return set(zip(nodes, nodes[1:]))


def reference_distances(edges, start):
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        depth += 1
        frontier = {b for a, b in edges if a in frontier} - distances.keys()
        distances |= dict.fromkeys(frontier, depth)
    return distances


def exact_pagerank(num_nodes, edges):
    transitions = np.zeros((num_nodes, num_nodes))
    transitions[tuple(zip(*edges))] = 1
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transitions.T, np.full(num_nodes, 0.15 / num_nodes)
    )


def create_materialized_df(spark, rows, schema):
    return materialize(spark.createDataFrame(sorted(rows), schema))


def test_resolve_chains_finds_terminal_nodes_and_excludes_cycles(spark, any_size):
    pointers = dict(
        path_edges(range(700))
        | path_edges([*range(1000, 1016), 1000])
        | {(2000, 2000), (2001, 1003)}
    )
    pointers |= dict(random_edges(range(3000, 3200), 400)) | dict.fromkeys(
        range(4000, 4300), 650
    )
    expected = []
    for node in pointers:
        end, hops = node, 0
        while end in pointers and hops <= len(pointers):
            end, hops = pointers[end], hops + 1
        if end not in pointers:
            expected.append((node, end, hops))
    assert_rows_equal(
        resolve_chains(
            create_materialized_df(spark, pointers.items(), "node int, target int")
        ),
        expected,
    )


def test_depths_use_shortest_path_at_any_depth(spark, any_size):
    edges = path_edges(range(600, -1, -1)) | {
        (400, 100),
        (0, 7),
        (5, 5),
        (1000, 590),
        (2000, 2001),
        (2001, 2000),
    }
    edges |= random_edges(range(1000, 1060), 110)
    expected = reference_distances({(parent, child) for child, parent in edges}, 0) | {
        0: 0
    }
    edges_df = create_materialized_df(
        spark, [(str(a), str(b)) for a, b in edges], "child string, parent string"
    )
    assert_rows_equal(
        depths_from_root(edges_df, "0"),
        [(str(node), depth) for node, depth in expected.items()],
    )


def test_depths_in_deep_dag_with_two_parents_per_node(spark):
    edges = [(str(n), str(n - step)) for n in range(1, 1500) for step in (1, 2)]
    depths_df = depths_from_root(
        create_materialized_df(spark, edges, "child string, parent string"), "0"
    )
    assert_rows_equal(depths_df, [(str(n), (n + 1) // 2) for n in range(1500)])


def test_ancestors_computes_transitive_closure_with_cycles(spark, any_size):
    edges = path_edges(range(17)) | random_edges(range(20, 60), 55) | {(70, 70)}
    expected = [
        (node, *entry)
        for node in range(71)
        for entry in reference_distances(edges, node).items()
    ]
    pairs_df, is_complete = ancestors(
        create_materialized_df(spark, edges, "child int, parent int")
    )
    assert is_complete
    assert_rows_equal(pairs_df, expected)


def test_ancestor_bitmaps_match_transitive_closure(spark):
    edges = (
        path_edges(range(55, 72)) | random_edges(range(100, 200), 130) | {(300, 300)}
    )
    bitmaps_df = ancestor_bitmaps(
        create_materialized_df(spark, edges, "child bigint, parent bigint")
    )
    expected = [
        (node, ancestor)
        for node in range(301)
        for ancestor in reference_distances(edges, node)
    ]
    assert_rows_equal(bitmaps_df.select("node", explode_bitmap("bits")), expected)


def create_named_edges_df(spark, edges):
    roots = {parent for _, parent in edges} - {child for child, _ in edges}
    rows = [(str(child), str(parent)) for child, parent in edges] + [
        (str(root), None) for root in roots
    ]
    return create_materialized_df(spark, rows, "child string, parent string")


@pytest.mark.parametrize("pairs_per_edge", [0, 1000], ids=["folded", "plain"])
def test_rollup_counts_each_item_once_per_node(spark, any_size, pairs_per_edge):
    random_graph = random_edges(range(30), 70)
    cycle = path_edges([*range(50, 58), 50])
    edges = (
        random_graph
        | cycle
        | path_edges([*range(30, 40), 3])
        | path_edges([5, *range(40, 50)])
        | {(35, 44), (70, 70)}
    )
    edges |= path_edges([*range(60, 66), 60]) | {(62, 47)}
    rng = random.Random(1)
    nodes = sorted({node for edge in edges for node in edge})
    items = [
        ({node, *rng.sample(nodes, rng.randint(0, 2))}, rng.randint(0, 9))
        for node in nodes * 3
    ]
    reachable = {node: reference_distances(edges, node).keys() for node in nodes}
    expected = [
        (
            str(node),
            sum(
                n
                for parents, n in items
                if node in parents.union(*map(reachable.get, parents))
            ),
            node in reachable[node],
        )
        for node in nodes
    ]
    items_df = spark.createDataFrame(
        [(list(map(str, parents)), n) for parents, n in items],
        "parents array<string>, n int",
    )
    assert_rows_equal(
        rollup_totals(
            create_named_edges_df(spark, edges), items_df, ["n"], pairs_per_edge
        ),
        expected,
    )


@pytest.mark.parametrize("shape", ["chain", "tangle"])
def test_rollup_avoids_all_pairs_expansion_on_large_graphs(spark, shape):
    num_nodes = 30_000
    edges = path_edges(range(num_nodes))
    if shape == "tangle":
        edges |= {(num_nodes - 1, 0)} | random_edges(range(num_nodes), num_nodes)
    items_df = spark.range(num_nodes).selectExpr(
        "array(string(id)) AS parents", "1 AS n"
    )
    expected = [
        (str(n), num_nodes, True) if shape == "tangle" else (str(n), n + 1, False)
        for n in range(num_nodes)
    ]
    assert_rows_equal(
        rollup_totals(create_named_edges_df(spark, edges), items_df, ["n"]), expected
    )


def test_rollup_does_not_materialize_all_pairs_in_two_parent_dag(spark):
    num_nodes = 1500
    original_store = scratch.store
    row_counts = []

    def store_and_count(df, folder):
        row_counts.append((stored_df := original_store(df, folder)).count())
        return stored_df

    edges_df = create_named_edges_df(
        spark, {(n - step, n) for step in (1, 2) for n in range(step, num_nodes)}
    )
    items_df = spark.range(num_nodes).selectExpr(
        "array(string(id)) AS parents", "1 AS n"
    )
    with patch.object(scratch, "store", store_and_count):
        assert_rows_equal(
            rollup_totals(edges_df, items_df, ["n"]),
            [(str(n), n + 1, False) for n in range(num_nodes)],
        )
    assert max(row_counts) <= 64 * num_nodes


def test_connected_components_on_path_star_and_random_graphs(spark, any_size):
    edges = (
        path_edges(range(200))
        | {(n, 300) for n in range(301, 500)}
        | random_edges(range(600, 900), 140)
    )
    actual = connected_components(
        create_materialized_df(spark, edges, "source bigint, target bigint")
    ).collect()
    undirected_edges = edges | {(b, a) for a, b in edges}
    assert sorted(node for node, _ in actual) == sorted(
        {a for a, _ in undirected_edges}
    )
    for component_id in {component for _, component in actual}:
        assert {node for node, component in actual if component == component_id} == set(
            reference_distances(undirected_edges, component_id)
        )


def test_pagerank_is_within_tolerance_at_every_node(spark, any_size):
    num_nodes = 120
    edges = (
        random_edges(range(60), 150)
        | {(n, 0) for n in range(40)}
        | {(0, n) for n in range(60, 90)}
    )
    edges |= (
        path_edges([60, 61, 60])
        | path_edges([62, 90, 91, 92, 93, 94, 90])
        | path_edges([1, *range(95, 115)])
    )
    edges = {(a, b) for a, b in edges if a != b}
    edges_df = create_materialized_df(spark, edges, "source bigint, target bigint")
    scores = [
        score
        for _, score in sorted(
            pagerank(spark.range(num_nodes).toDF("node"), edges_df).collect()
        )
    ]
    assert scores == pytest.approx(exact_pagerank(num_nodes, edges), rel=0.001)
    assert sum(scores) == pytest.approx(1)


def test_pagerank_and_connected_components_on_dirty_dump(spark, odd_wiki):
    sql = load_equivalent_sql()
    titles = sorted(
        {title for (title,) in run_sql(odd_wiki, sql["page_titles"])[1] if title}
    )
    edges = {
        (a, b)
        for a, b, _, exists in run_sql(odd_wiki, sql["page_links"])[1]
        if exists and a != b
    }

    expected_scores = exact_pagerank(
        len(titles), [tuple(map(titles.index, edge)) for edge in edges]
    )
    assert sorted(dump.link_pagerank(spark, odd_wiki).collect()) == [
        (title, pytest.approx(score, rel=0.001), sum(b == title for _, b in edges))
        for title, score in zip(titles, expected_scores)
    ]
    components = {
        title: {title, *reference_distances(edges | {(b, a) for a, b in edges}, title)}
        for title in titles
    }
    assert_rows_equal(
        dump.link_components(spark, odd_wiki),
        [(t, min(c), len(c)) for t, c in components.items()],
    )


def test_link_graph_uses_last_record_per_title(spark):
    records = [
        page("B", text="[[Alone]]"),
        page("B", text="[[C d]] [[ C_d #part|shown]] [[B]] [[c d]] [[Nowhere]]"),
        page("C d", text="[[File:x|[[A]]]]"),
        page("A"),
        page("Alone", text="[[Alone]]"),
    ]
    rows = [
        {"record_id": record_id, "xml": xml} for record_id, xml in enumerate(records)
    ]
    graph = links.build_link_graph(table(spark, "dump_records", rows))
    assert_rows_equal(
        links.find_connected_components(graph),
        [("A", "A", 3), ("B", "A", 3), ("C d", "A", 3), ("Alone", "Alone", 1)],
    )
    weights = {
        "A": (1 + 0.85 * 1.85, 1),
        "Alone": (1, 0),
        "B": (1, 0),
        "C d": (1.85, 1),
    }
    total = sum(weight for weight, _ in weights.values())
    assert_rows_equal(
        links.compute_page_ranks(graph),
        [(title, w / total, n) for title, (w, n) in weights.items()],
    )
