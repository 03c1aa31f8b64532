"""Tests for neighbor lists and distance tables on small, hand-checked graphs."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from hopspan import (
    distance_maps,
    hop_distances,
    neighbor_lists,
    neighborhoods,
    source_distances,
)
from tests.support import (
    chain,
    expected_distance_rows,
    make_edge_df,
    frame,
    make_id_df,
    random_edges,
    collect_rows,
    tiny_limits,
)

# Each entry is (edges, distance matrix). A dot marks a pair beyond the largest k tested.
GRAPHS = {
    "cycle": (
        "a-b b-c c-d d-e e-a",
        """a 0 1 2 2 1
           b 1 0 1 2 2
           c 2 1 0 1 2
           d 2 2 1 0 1
           e 1 2 2 1 0""",
    ),
    "social": (
        "david-paula david-kim kim-tim tim-paula ann-tim watson-david mary-watson",
        """ann    0 3 2 . 2 1 .
           david  3 0 1 2 1 2 1
           kim    2 1 0 3 2 1 2
           mary   . 2 3 0 3 . 1
           paula  2 1 2 3 0 1 2
           tim    1 2 1 . 1 0 3
           watson . 1 2 1 2 3 0""",
    ),
    "cycle_with_tail": (
        "a-b b-c c-d d-e e-a e-f f-g g-h h-i i-j j-k",
        """a 0 1 2 2 1 2 3 4 5 . .
           b 1 0 1 2 2 3 4 5 . . .
           c 2 1 0 1 2 3 4 5 . . .
           d 2 2 1 0 1 2 3 4 5 . .
           e 1 2 2 1 0 1 2 3 4 5 .
           f 2 3 3 2 1 0 1 2 3 4 5
           g 3 4 4 3 2 1 0 1 2 3 4
           h 4 5 5 4 3 2 1 0 1 2 3
           i 5 . . 5 4 3 2 1 0 1 2
           j . . . . 5 4 3 2 1 0 1
           k . . . . . 5 4 3 2 1 0""",
    ),
    "two_components": (
        "a-b b-c d-c d-e f-g g-h h-f",
        """a 0 1 2 . . . . .
           b 1 0 1 2 . . . .
           c 2 1 0 1 2 . . .
           d . 2 1 0 1 . . .
           e . . 2 1 0 . . .
           f . . . . . 0 1 1
           g . . . . . 1 0 1
           h . . . . . 1 1 0""",
    ),
}


def lists_from_matrix(matrix, k):
    rows = {line.split()[0]: line.split()[1:] for line in matrix.splitlines()}
    valid_distances = [str(hops) for hops in range(1, k + 1)]
    return [
        (
            vertex,
            [
                neighbor
                for neighbor, cell in zip(rows, cells)
                if cell in valid_distances
            ],
            [int(cell) for cell in cells if cell in valid_distances],
        )
        for vertex, cells in rows.items()
    ]


@pytest.mark.parametrize(
    ("name", "k"),
    [
        *[("cycle", k) for k in (1, 2, 5)],
        *[("social", k) for k in (1, 2, 3)],
        ("cycle_with_tail", 5),
        ("two_components", 2),
    ],
)
def test_neighbor_lists_match_distance_matrix_in_order(spark, name, k):
    edges, matrix = GRAPHS[name]
    assert collect_rows(
        neighborhoods(make_edge_df(spark, edges), k)
    ) == lists_from_matrix(matrix, k)


def test_keeps_neighbor_whose_id_is_a_substring(spark):
    assert collect_rows(neighborhoods(make_edge_df(spark, "ann-anna 1-12"), 1)) == [
        ("1", ["12"], [1]),
        ("12", ["1"], [1]),
        ("ann", ["anna"], [1]),
        ("anna", ["ann"], [1]),
    ]


def test_ids_sort_in_utf8_byte_order(spark):
    leaves = ["10", "9", "B", "a", "\N{FULLWIDTH LATIN SMALL LETTER Z}", "\N{SEEDLING}"]
    lists = collect_rows(
        neighborhoods(make_edge_df(spark, [("!", leaf) for leaf in leaves[::-1]]), 2)
    )
    assert [row[0] for row in lists] == ["!", *leaves]
    assert lists[0][1] == leaves


def test_numeric_ids_are_cast_to_string(spark):
    edges = frame(spark, [(9, 10), (9, 100)], "src int, dst bigint")
    assert collect_rows(neighborhoods(edges, 1))[-1] == ("9", ["10", "100"], [1, 1])


def test_deduplicates_undirected_edges_and_keeps_self_loop_vertices(spark):
    assert collect_rows(
        neighborhoods(make_edge_df(spark, "a-a b-c b-c c-b c-c"), 2)
    ) == [
        ("a", [], []),
        ("b", ["c"], [1]),
        ("c", ["b"], [1]),
    ]


def test_zero_hops_returns_empty_lists(spark):
    assert collect_rows(neighborhoods(make_edge_df(spark, "a-b"), 0)) == [
        ("a", [], []),
        ("b", [], []),
    ]


def test_negative_hop_limit_is_rejected(spark):
    with pytest.raises(ValueError, match="negative"):
        neighborhoods(make_edge_df(spark, "a-b"), -1)


def test_search_terminates_early_when_hop_limit_exceeds_diameter(spark):
    lists = neighborhoods(make_edge_df(spark, "a-b"), 40_000)
    assert collect_rows(lists) == [("a", ["b"], [1]), ("b", ["a"], [1])]
    assert lists.dtypes[1:] == [
        ("friends", "array<string>"),
        ("distances", "array<smallint>"),
    ]


def test_null_endpoints_are_skipped_or_raise_in_strict_mode(spark):
    edges = make_edge_df(spark, [("a", "b"), ("c", None)])
    assert [row[0] for row in collect_rows(neighborhoods(edges, 1))] == ["a", "b"]
    with pytest.raises(PySparkException, match="null dst"):
        neighborhoods(edges, 1, strict=True)
    with pytest.raises(PySparkException, match="null dst"):
        neighborhoods(edges, 1, vertices=make_id_df(spark, "ab"), strict=True)


def test_paths_use_only_supplied_vertices(spark):
    lists = neighborhoods(
        make_edge_df(spark, "a-b b-c c-d"), 3, make_id_df(spark, "aabdz")
    )
    assert collect_rows(lists) == [("a", ["b"], [1]), ("b", ["a"], [1])]


def test_zero_hops_returns_row_for_every_supplied_vertex(spark):
    lists = neighborhoods(make_edge_df(spark, "a-b"), 0, make_id_df(spark, "abz"))
    assert collect_rows(lists) == [(vertex, [], []) for vertex in "abz"]


def test_neighbor_lists_from_distance_table_match_matrix(spark):
    edges, matrix = GRAPHS["social"]
    distances = hop_distances(make_edge_df(spark, f"{edges} zed-zed"), 2)
    assert collect_rows(neighbor_lists(distances)) == [
        *lists_from_matrix(matrix, 2),
        ("zed", [], []),
    ]


def test_distance_maps_include_source_vertex(spark):
    maps = dict(
        collect_rows(
            distance_maps(neighborhoods(make_edge_df(spark, "a-b b-c z-z"), 2))
        )
    )
    assert maps["a"] == {"a": 0, "b": 1, "c": 2}
    assert maps["z"] == {"z": 0}


def test_hop_by_hop_search_fully_traverses_long_path(spark):
    edges = chain(30)
    with tiny_limits():
        actual = collect_rows(hop_distances(make_edge_df(spark, edges), 1000))
    assert sorted(actual) == expected_distance_rows(edges)


def test_deep_search_respects_hop_limit(spark):
    edges = chain(30) + random_edges(1, 50, 55)
    assert sorted(
        collect_rows(hop_distances(make_edge_df(spark, edges), 9))
    ) == expected_distance_rows(edges, 9)


def test_source_distances_match_filtered_all_pairs_distances(spark):
    edges = random_edges(2, 60, 70, hubs=1)
    sources = ["v0", "v7", "v7", "nobody", None]
    with tiny_limits():
        actual = collect_rows(
            source_distances(make_edge_df(spark, edges), make_id_df(spark, sources), 4)
        )
    assert sorted(actual) == [
        row for row in expected_distance_rows(edges, 4) if row[0] in sources
    ]


vertex = st.sampled_from("abcdefghijklmnop")


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(vertex, vertex), min_size=12, max_size=60), st.integers(0, 4))
def test_hop_distances_match_reference_bfs_on_random_graphs(spark, edges, k):
    with tiny_limits():
        actual = collect_rows(
            hop_distances(make_edge_df(spark, edges).repartition(3), k)
        )
    assert sorted(actual) == expected_distance_rows(edges, k)
