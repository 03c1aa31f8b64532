"""Tests that skew from hubs and hot keys is spread across tasks without affecting results."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, spark_partition_id

from hopspan import Graph, hop_distances
from hopspan.operators.edges import induced_edges
from hopspan.operators.landmarks import Landmarks
from hopspan.operators.paths import find_local_bridge_detours, find_shortest_paths
from hopspan.operators.reach import reach_by_hop
from hopspan.operators.rings import SearchLevel, RingSearch, rings_to_pairs
from hopspan.operators.separation import (
    PairSearch,
    resolve_distance_requests,
    with_distances,
)
from hopspan.operators.serving import nearest_vertices, paginate_adjacency
from hopspan.operators.structure import ego_networks, local_clustering_coefficients
from hopspan.operators.wedges import suggest_friends
from tests.support import (
    adjacency,
    all_pairs_distances,
    chain,
    expected_distance_rows,
    make_edge_df,
    make_id_df,
    random_edges,
    collect_rows,
    bfs_distances,
    shuffled_joins,
    star,
    tiny_limits,
)

# This star has ten billion pairs within two hops, so a test that materialized them would hang.
NUM_LEAVES = 100_000


@pytest.fixture(scope="module")
def giant_star(spark):
    return Graph.from_edges(
        make_edge_df(spark, [*star(NUM_LEAVES), ("leaf000000", "tail")])
    )


def test_hub_is_split_into_pages_near_page_size(giant_star):
    sizes = [
        len(page.neighbors) for page in giant_star.pages.where("id = 'hub'").collect()
    ]
    assert sum(sizes) == giant_star.max_degree == NUM_LEAVES
    assert max(sizes) < 1.2 * giant_star.page_size


def test_duplicate_edges_do_not_create_hubs(spark):
    graph = Graph.from_edges(
        make_edge_df(spark, [("a", "b"), ("b", "a"), ("a", "a")] * 5000)
    )
    assert not graph.hubs
    assert sorted(collect_rows(graph.pages)) == [("a", 0, 1, ["b"]), ("b", 0, 1, ["a"])]


def test_reach_is_counted_without_materializing_pairs(giant_star):
    counts = reach_by_hop(giant_star, 3).groupBy("at_1", "at_2", "at_3").count()
    assert sorted(collect_rows(counts)) == [
        (1, 1, NUM_LEAVES - 1, 1),
        (1, NUM_LEAVES - 1, 1, NUM_LEAVES - 1),
        (2, NUM_LEAVES - 1, 0, 1),
        (NUM_LEAVES, 1, 0, 1),
    ]


def test_pair_distances_avoid_expanding_through_hub(giant_star):
    pairs = giant_star.vertices.select(col("id").alias("src"), lit("tail").alias("dst"))
    counts = with_distances(giant_star, pairs, lit(4)).groupBy("distance").count()
    assert dict(collect_rows(counts)) == {0: 1, 1: 1, 2: 1, 3: NUM_LEAVES - 1}


def test_nearest_vertices_and_triangle_counts_scale_linearly(giant_star):
    nearest = nearest_vertices(giant_star, 3, 3).where("id = 'tail'").drop("id")
    assert collect_rows(nearest) == [
        (1, "leaf000000", 1),
        (2, "hub", 2),
        (3, "leaf000001", 3),
    ]
    assert collect_rows(
        local_clustering_coefficients(giant_star).agg(F.max("triangles"))
    ) == [(0,)]


def test_hub_pagination_preserves_order_across_range_partitions(giant_star):
    pages = sorted(
        collect_rows(paginate_adjacency(giant_star, 100).where("id = 'hub'"))
    )
    assert [page[1] for page in pages] == list(range(NUM_LEAVES // 100))
    assert [leaf for page in pages for leaf in page[2]] == [
        leaf for _, leaf in star(NUM_LEAVES)
    ]


def test_hop_distances_returns_all_pairs_of_star(spark):
    counts = (
        hop_distances(make_edge_df(spark, star(1500)), 3).groupBy("distance").count()
    )
    assert dict(collect_rows(counts)) == {0: 1501, 1: 3000, 2: 1500 * 1499}


def test_ring_row_size_stays_near_inbox_limit(spark):
    edges = star(300) + star(300, center="other hub")
    with tiny_limits():
        rings = collect_rows(
            RingSearch(Graph.from_edges(make_edge_df(spark, edges))).rings(2)
        )
    assert max(len(members) for _, _, members in rings) < 90
    assert sorted(
        (v, u, d) for v, d, members in rings for u in members
    ) == expected_distance_rows(edges, 2)


@pytest.mark.parametrize("k", [2, 3, 4])
def test_reach_is_exact_with_many_hubs(spark, k):
    edges = random_edges(k, 300, 420, hubs=2)
    expected = Counter(
        (source, hops) for (source, _), hops in all_pairs_distances(edges, k).items()
    )
    actual = collect_rows(
        reach_by_hop(Graph.from_edges(make_edge_df(spark, edges), page_size=3), k)
    )
    assert sorted(actual) == [
        (vertex, *[expected[vertex, hop] for hop in range(1, k + 1)])
        for vertex in sorted(adjacency(edges))
    ]


def test_paths_stop_at_vertices_above_max_relay_degree_at_any_depth(spark):
    edges = random_edges(8, 60, 75, hubs=2)
    neighbors = adjacency(edges)
    relays = {
        v: adjacent if len(adjacent) <= 5 else set()
        for v, adjacent in neighbors.items()
    }
    expected = [
        (source, vertex, hops)
        for source in neighbors
        for vertex, hops in bfs_distances(
            relays | {source: neighbors[source]}, source, 5
        ).items()
    ]
    search = RingSearch(
        Graph.from_edges(make_edge_df(spark, edges), page_size=3), max_relay_degree=5
    )
    assert sorted(collect_rows(rings_to_pairs(search.rings(5)))) == sorted(expected)


@pytest.mark.parametrize("page_size", [4, 1000])
def test_pair_distances_are_exact_for_all_pairs(spark, page_size):
    edges = [*random_edges(9, 90, 85, hubs=1), *chain(8), ("v00008", "v5")]
    ids = sorted(adjacency(edges))
    expected = all_pairs_distances(edges, 9)
    pairs = [(src, dst) for src in ids for dst in ids]
    graph = Graph.from_edges(make_edge_df(spark, edges), page_size=page_size)
    actual = collect_rows(with_distances(graph, make_edge_df(spark, pairs), lit(9)))
    assert {row[:2]: row[2] for row in actual} == {
        pair: expected.get(pair) for pair in pairs
    }


def test_landmark_trees_are_exact_when_landmarks_exceed_bitmask_width(spark):
    edges = random_edges(10, 170, 330)
    graph = Graph.from_edges(make_edge_df(spark, edges))
    trees = collect_rows(Landmarks.among(graph, graph.vertices).trees())
    assert sorted(row[:3] for row in trees) == expected_distance_rows(edges)


def test_suggestions_shortest_paths_and_bridges_scale_linearly(giant_star):
    suggestions = suggest_friends(giant_star, 2).where("id = 'leaf000001'").drop("id")
    assert collect_rows(suggestions) == [
        (1, "leaf000000", 1, "hub"),
        (2, "leaf000002", 1, "hub"),
    ]

    pairs = giant_star.vertices.select("id", explode(lit(["hub", "tail"]))).toDF(
        "src", "dst"
    )
    routes = (
        find_shortest_paths(giant_star, pairs)
        .where("src = 'leaf000007'")
        .select("route")
    )
    assert sorted(collect_rows(routes)) == [
        (["leaf000007", "hub"],),
        (["leaf000007", "hub", "leaf000000", "tail"],),
    ]
    assert collect_rows(
        find_local_bridge_detours(giant_star).groupBy("detour").count()
    ) == [(None, NUM_LEAVES + 1)]


@pytest.mark.parametrize("page_size", [2, 4])
def test_shortest_paths_and_detours_are_exact_with_many_hubs(spark, page_size):
    edges = random_edges(page_size, 60, 85, hubs=1)
    neighbors = adjacency(edges)
    paths = [(vertex,) for vertex in neighbors]
    for path in paths:
        paths += [
            (*path, v) for v in neighbors[path[-1]] if v not in path and len(path) <= 4
        ]
    paths_by_pair = defaultdict(list)
    for path in sorted(paths, key=lambda path: (len(path), path)):
        paths_by_pair[path[0], path[-1]].append(path)

    graph = Graph.from_edges(make_edge_df(spark, edges), page_size=page_size)
    routes = collect_rows(
        find_shortest_paths(
            graph, make_edge_df(spark, list(product(neighbors, repeat=2)))
        )
    )
    assert sorted(routes) == [
        (
            *pair,
            len(pair_paths[0]) - 1,
            sum(len(p) == len(pair_paths[0]) for p in pair_paths),
            list(pair_paths[0]),
        )
        for pair, pair_paths in sorted(paths_by_pair.items())
    ]
    detours = [
        (*pair, len(pair_paths[1]) - 1 if pair_paths[1:] else None)
        for pair, pair_paths in sorted(paths_by_pair.items())
        if pair[0] < pair[1] and len(pair_paths[0]) == 2
    ]
    assert sorted(collect_rows(find_local_bridge_detours(graph))) == [
        row for row in detours if row[2] != 2
    ]


@pytest.mark.parametrize("k", [2, 3])
def test_leaf_pairs_are_not_materialized_with_many_equal_degree_hubs(
    spark, monkeypatch, k
):
    num_stars = 100
    num_leaves = 120
    staged_levels = []
    edges = spark.range(num_stars * num_leaves).selectExpr(
        f"'hub' || id % {num_stars} AS src", "id AS dst"
    )
    graph = Graph.from_edges(edges, page_size=100)
    original_staged = SearchLevel.staged
    monkeypatch.setattr(
        SearchLevel,
        "staged",
        lambda *args: staged_levels.append(original_staged(*args)) or staged_levels[-1],
    )

    counts = collect_rows(reach_by_hop(graph, k).groupBy("at_1", "at_2").count())
    assert sorted(counts) == [
        (1, num_leaves - 1, num_stars * num_leaves),
        (num_leaves, 0, num_stars),
    ]
    pairs = spark.range(num_stars * num_leaves - num_stars).selectExpr(
        "string(id) src", f"string(id + {num_stars}) dst"
    )
    distances = with_distances(graph, pairs, lit(k + 1)).select("distance").distinct()
    assert collect_rows(distances) == [(2,)]
    assert {level.size for level in staged_levels if level.distance > 1} == {0}


def test_hub_on_boundary_of_many_ego_networks_is_not_expanded(spark):
    tails = [(f"tail{n}", f"leaf{n:06d}") for n in range(5000)]
    graph = Graph.from_edges(make_edge_df(spark, star(NUM_LEAVES) + tails))
    actual = collect_rows(ego_networks(graph, make_id_df(spark, dict(tails)), 2))
    expected = [
        [(tail, "hub", leaf, 2, 1), (tail, leaf, tail, 1, 0)] for tail, leaf in tails
    ]
    assert sorted(actual) == sorted(row for rows in expected for row in rows)


def test_pairs_are_deduplicated_and_hot_endpoint_is_spread_across_partitions(
    spark, monkeypatch
):
    search = PairSearch(Graph.from_edges(make_edge_df(spark, "a-v1 v1-v2")), 2)
    measure_results = []
    original_measure = PairSearch.measure
    monkeypatch.setattr("hopspan.operators.separation.PAIRS_PER_END_SHARD", 100)
    monkeypatch.setattr(
        PairSearch,
        "measure",
        lambda *args, **kwargs: measure_results.append(
            original_measure(*args, **kwargs)
        )
        or measure_results[0],
    )
    contacts = spark.range(18_000).selectExpr(
        "id",
        "if(id % 3 = 0, 'z', if(id < 3, 'a', 'u' || id % 9000)) AS src",
        "'v' || id % 9000 AS dst",
    )
    with shuffled_joins(spark):
        actual = dict(collect_rows(search.measure_repeated(contacts, "id")))
        dst_partitions = collect_rows(
            measure_results[0].select("dst", spark_partition_id())
        )
    assert actual == dict.fromkeys(range(18_000)) | {1: 1, 2: 2}
    assert len(dst_partitions) == 9002
    assert len({partition_id for dst, partition_id in dst_partitions if dst == "z"}) > 4


def test_join_to_large_vertex_table_spreads_hub_edges_across_partitions(spark):
    edges = [(leaf, hub) for hub, leaf in star(300)]
    vertices = make_id_df(spark, ["hub", "hub", None, *dict(edges[:200])])
    with tiny_limits(), shuffled_joins(spark):
        induced = induced_edges(make_edge_df(spark, edges), vertices)
        rows = collect_rows(induced.select("*", spark_partition_id()))
    assert sorted(row[:2] for row in rows) == edges[:200]
    assert len({partition_id for *_, partition_id in rows}) > 4


def test_requests_for_hot_vertex_are_spread_across_partitions(spark):
    requests = [(leaf, "tail") for _, leaf in star(60)]
    graph = Graph.from_edges(make_edge_df(spark, [*star(50), ("hub", "tail")]))
    with tiny_limits(), shuffled_joins(spark):
        resolved = resolve_distance_requests(
            graph, make_edge_df(spark, requests), lit(2)
        )
        rows = collect_rows(
            resolved.select("outcome", "distance", spark_partition_id())
        )
    assert Counter(row[:2] for row in rows) == {("found", 2): 50, ("unknown", None): 10}
    assert len({partition_id for *_, partition_id in rows}) > 4
