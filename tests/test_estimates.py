"""Brute-force checks for approximate results and results with more than one valid answer."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest

from hopspan import Graph
from hopspan.jobs import network
from hopspan.operators.label_index import build_labels
from hopspan.operators.similarity import find_similar_neighborhoods
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import (
    adjacency,
    all_pairs_distances,
    chain,
    make_edge_df,
    random_edges,
    collect_rows,
    run_sql,
    bfs_distances,
    tiny_limits,
)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, spark, medium_tables, tmp_path_factory):
    if request.param == "sample":
        yield medium_tables
    else:
        with tiny_limits():
            yield write_tables(
                tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
            )


def load_adjacency(data_dir, table):
    return adjacency(run_sql(f"SELECT src, dst FROM {table}", data_dir)[1])


def count_neighbors_by_hop(neighbors, k):
    """Return, for each vertex, the number of vertices at each distance from 1 to ``k``."""
    counts = {
        vertex: Counter(bfs_distances(neighbors, vertex, k).values())
        for vertex in neighbors
    }
    return {
        vertex: [hop_counts[hop] for hop in range(1, k + 1)]
        for vertex, hop_counts in counts.items()
    }


def fraction_within_tolerance(pairs, abs_tol):
    return np.mean(
        [abs(estimate - exact) <= max(exact / 10, abs_tol) for estimate, exact in pairs]
    )


def exact_betweenness(neighbors):
    """Compute normalized betweenness with Brandes' algorithm, vectorized per BFS level."""
    num_vertices = len(neighbors)
    vertex_index = {vertex: n for n, vertex in enumerate(neighbors)}
    tails, heads = np.array(
        [(vertex_index[v], vertex_index[u]) for v in neighbors for u in neighbors[v]]
    ).T
    totals = np.zeros(num_vertices)
    for source in range(num_vertices):
        path_counts = np.zeros(num_vertices)
        dependency = np.zeros(num_vertices)
        levels = []
        path_counts[source] = 1
        while len(
            arcs := np.flatnonzero((path_counts > 0)[tails] & (path_counts == 0)[heads])
        ):
            levels.append((tails[arcs], heads[arcs]))
            np.add.at(path_counts, heads[arcs], path_counts[tails[arcs]])
        for parents, children in levels[:0:-1]:
            np.add.at(
                dependency,
                parents,
                path_counts[parents]
                / path_counts[children]
                * (1 + dependency[children]),
            )
        totals += dependency
    return dict(zip(neighbors, totals / ((num_vertices - 1) * (num_vertices - 2))))


def assert_similar_pairs(rows, neighbors):
    neighborhoods = {
        vertex: set(bfs_distances(neighbors, vertex, 2)) for vertex in neighbors
    }

    def jaccard(u, v):
        intersection_size = len(neighborhoods[u] & neighborhoods[v])
        return intersection_size / (
            len(neighborhoods[u]) + len(neighborhoods[v]) - intersection_size
        )

    estimates = {(src, dst): estimate for src, dst, estimate in rows}
    expected_pairs = [
        (u, v)
        for u in neighbors
        for v in bfs_distances(neighbors, u, 4)
        if u < v and jaccard(u, v) >= 0.8
    ]
    assert len(estimates) == len(rows) and all(src < dst for src, dst in estimates)
    assert np.mean([pair in estimates for pair in expected_pairs]) >= 0.9
    assert min(jaccard(*pair) for pair in estimates) >= 0.6
    assert (
        max(abs(jaccard(*pair) - estimate) for pair, estimate in estimates.items())
        <= 0.1
    )


def test_similarity_is_accurate_for_neighborhoods_larger_than_sketch(spark):
    edges = [
        (f"club{club}", f"fan{club}.{fan}") for club in range(60) for fan in range(20)
    ]
    edges += [
        (f"star{size}", f"club{club}")
        for size in range(20, 61, 4)
        for club in range(size)
    ]
    similar_df = find_similar_neighborhoods(
        Graph.from_edges(make_edge_df(spark, edges)), 2, 0.77
    )
    rows = collect_rows(similar_df)
    assert_similar_pairs(rows, adjacency(edges))
    assert {("star52", "star60"), ("star40", "star48")} <= {row[:2] for row in rows}


def test_centers_are_over_two_hops_apart_and_cover_all_vertices(spark, data_dir):
    neighbors = load_adjacency(data_dir, "friendships")
    rows = collect_rows(network.spaced_centers(spark, data_dir))
    centers = {vertex for vertex, _, distance in rows if distance == 0}
    assert sorted(row[0] for row in rows) == sorted(neighbors)
    for vertex, center, distance in rows:
        nearby_centers = [
            (hops, v)
            for v, hops in bfs_distances(neighbors, vertex, 2).items()
            if v in centers
        ]
        assert (distance, center) == min(nearby_centers)
        assert vertex not in centers or len(nearby_centers) == 1


@pytest.mark.parametrize("landmarks", [1, 16])
def test_label_index_is_exact_and_much_smaller_than_all_pairs(spark, landmarks):
    edges = [*random_edges(7, 150, 160, hubs=2), *chain(5), ("z", "z")]
    rows = collect_rows(
        build_labels(
            Graph.from_edges(make_edge_df(spark, edges), page_size=8), landmarks
        )
    )
    labels = defaultdict(dict)
    exact = all_pairs_distances(edges)
    for vertex, center, distance in rows:
        labels[vertex][center] = distance
    for u, v in combinations(adjacency(edges), 2):
        common_centers = labels[u].keys() & labels[v].keys()
        path_lengths = [
            labels[u][center] + labels[v][center] for center in common_centers
        ]
        assert min(path_lengths, default=None) == exact.get((u, v))
    assert len(rows) < len(exact) / 8
