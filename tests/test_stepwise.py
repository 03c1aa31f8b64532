"""Tests for operators on plain edge tables and for hop-by-hop breadth-first search."""

from __future__ import annotations

import pytest

from hopspan import (
    Graph,
    collect_neighbor_values,
    expand_hop,
    graph_vertices,
    merge_distances,
    seed_distances,
    undirected_edges,
)
from hopspan.operators.stepwise import STATE_SCHEMA, merge_into_table
from hopspan.sources.stored import KeyedTable
from tests.support import (
    expected_distance_rows,
    make_edge_df,
    frame,
    random_edges,
    collect_rows,
)


def make_distance_df(spark, distances):
    rows = [("v", neighbor, distance) for neighbor, distance in distances.items()]
    return frame(spark, rows, "id string, neighbor string, distance int")


@pytest.mark.parametrize("edges", ["a-b b-c", "b-a c-b"])
def test_graph_vertices_returns_distinct_endpoints(spark, edges):
    assert sorted(collect_rows(graph_vertices(make_edge_df(spark, edges)))) == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_undirected_edges_keeps_self_loops_and_nulls(spark):
    rows = collect_rows(
        undirected_edges(make_edge_df(spark, [("a", "a"), ("b", None)]))
    )
    assert rows == [("a", "a"), ("a", "a"), ("b", None), (None, "b")]


def test_neighbor_values_are_collected_in_both_directions_per_edge_row(spark):
    rows = [("a", 1), ("a", 1), ("b", 2), ("c", None), ("d", 4)]
    vertices_df = frame(spark, rows, "id string, n int")
    result_df = collect_neighbor_values(
        vertices_df, make_edge_df(spark, "a-b b-a a-a c-d a-x"), "n"
    )
    assert dict(collect_rows(result_df)) == {
        "a": [1, 1, 2, 2],
        "b": [1, 1],
        "c": [4],
        "d": [],
    }


@pytest.mark.parametrize(
    ("current", "candidates", "merged", "updated"),
    [
        ({}, [], {}, ""),
        ({}, [{}], {}, ""),
        ({}, [{}, {}], {}, ""),
        (dict(a=2), [{}], dict(a=2), ""),
        (dict(a=2), [dict(a=2)], dict(a=2), "a"),
        (dict(a=2), [dict(c=4), dict(a=6)], dict(a=2, c=4), "c"),
        (dict(a=6), [dict(c=4), dict(a=2)], dict(a=2, c=4), "ac"),
        (
            dict(a=1, d=1, e=0),
            [dict(e=2, b=2), dict(e=2, c=2)],
            dict(a=1, b=2, c=2, d=1, e=0),
            "bc",
        ),
    ],
)
def test_merge_keeps_minimum_distance(spark, current, candidates, merged, updated):
    rows = merge_distances(
        *[make_distance_df(spark, distances) for distances in (current, *candidates)]
    ).collect()
    assert {row.neighbor: row.distance for row in rows} == merged
    assert {row.neighbor for row in rows if row.updated} == set(updated)


def test_merge_into_table_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), STATE_SCHEMA, ("id", "neighbor"))
    merge_into_table(table, make_distance_df(spark, dict(a=3, b=1)))
    for _ in range(2):
        merge_into_table(
            table,
            make_distance_df(spark, dict(a=2)),
            make_distance_df(spark, dict(b=5)),
        )
        assert sorted(collect_rows(table.read())) == [
            ("v", "a", 2, True),
            ("v", "b", 1, False),
        ]


def test_repeated_expand_hop_matches_full_search(spark):
    edges = random_edges(3, 30, 40)
    graph = Graph.from_edges(make_edge_df(spark, edges), page_size=3)
    state_df = seed_distances(graph.vertices)
    for hop in (1, 2, 3):
        state_df = expand_hop(state_df, graph)
        expected = [(*row, row[2] == hop) for row in expected_distance_rows(edges, hop)]
        assert sorted(collect_rows(state_df)) == expected
