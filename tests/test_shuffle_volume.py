"""Shuffle volume of each operator with broadcast joins disabled, as on large tables."""

from __future__ import annotations

import time
import tracemalloc
from collections import Counter
from datetime import date
from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import expr, lit, substring, xxhash64

from hopspan import Graph, hop_distances
from hopspan.functions.task_kernels import label_overlaps
from hopspan.models.roles import assign_roles
from hopspan.operators.attributes import mixing_by_distance
from hopspan.operators.cohesion import core_numbers
from hopspan.operators.label_index import build_labels, lookup_label_distances
from hopspan.operators.maintenance import DistanceTable
from hopspan.operators.neighborhoods import neighborhood_maps
from hopspan.operators.numbering import VertexIndex
from hopspan.operators.overlay import overlaid_two_hop_reach
from hopspan.operators.paths import find_local_bridge_detours
from hopspan.operators.reach import two_hop_reach_by_date, reach_by_hop
from hopspan.operators.separation import PairSearch
from hopspan.operators.similarity import find_similar_neighborhoods
from hopspan.operators.sketches import (
    estimate_harmonic_centrality,
    estimate_reach,
    hop_plot,
)
from tests.support import (
    adjacency,
    chain,
    expected_distance_rows,
    make_edge_df,
    frame,
    random_edges,
    collect_rows,
    bfs_distances,
    shuffled_joins,
    star,
)


def with_incompressible_ids(edges):
    """Replace vertex ids with hashes so that compression cannot hide the cost of shuffling them."""
    return [
        tuple(sha256(str(vertex).encode()).hexdigest() for vertex in edge)
        for edge in edges
    ]


def make_community_edges(count, size):
    """Build star communities with some member-to-member edges and centers linked in a cycle."""
    center_edges = [(f"c{c}", f"m{c}.{m}") for c in range(count) for m in range(size)]
    member_edges = [
        (f"m{c}.{m}", f"m{c}.{m + 1}") for c in range(count) for m in range(size // 2)
    ]
    return (
        center_edges
        + member_edges
        + [(f"c{c}", f"c{(c + 1) % count}") for c in range(count)]
    )


def measure_shuffle_kb(spark, build_df):
    """Return the kilobytes shuffled while calling ``build_df`` and materializing its result."""
    metrics = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    registry = metrics.getSourcesByName("executor").head().metricRegistry()
    bytes_written = registry.counter("shuffleBytesWritten")
    bytes_before = bytes_written.getCount()
    with shuffled_joins(spark):
        build_df().write.format("noop").mode("append").save()
    return (bytes_written.getCount() - bytes_before) // 1000


def make_graph(spark, edges):
    return Graph.from_edges(make_edge_df(spark, edges))


def test_hop_plot_does_not_shuffle_hub_sketch_per_edge(spark):
    graph = make_graph(spark, star(3000))
    assert measure_shuffle_kb(spark, lambda: hop_plot(graph, 3)) < 1200


def test_initialize_and_add_edges_avoid_full_table_shuffle(spark, tmp_path):
    table = DistanceTable(spark, str(tmp_path), 3)

    def initialize_and_add_edges():
        table.initialize(make_edge_df(spark, make_community_edges(10, 60)))
        return table.add_edges(make_edge_df(spark, "m0.1-m5.1"))

    assert measure_shuffle_kb(spark, initialize_and_add_edges) < 1400


@pytest.mark.parametrize("odd", ["", "x\x1fy"])
def test_shuffle_packing_preserves_edge_case_ids(spark, odd):
    edges = [("a", odd), (odd, "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("z", "z")]
    assert sorted(
        collect_rows(hop_distances(make_edge_df(spark, edges), 4))
    ) == expected_distance_rows(edges, 4)


def test_harmonic_centrality_shuffles_only_increased_registers(spark):
    graph = make_graph(spark, make_community_edges(5, 300))
    assert (
        measure_shuffle_kb(
            spark, lambda: estimate_harmonic_centrality(graph, 6, precision=10)
        )
        < 800
    )


def test_similarity_does_not_shuffle_sketch_per_pair(spark):
    graph = make_graph(spark, with_incompressible_ids(star(190)))
    assert (
        measure_shuffle_kb(spark, lambda: find_similar_neighborhoods(graph, 2, 0.77))
        < 900
    )


def test_mixing_by_distance_does_not_shuffle_vertex_pairs(spark):
    graph = make_graph(spark, with_incompressible_ids(make_community_edges(10, 60)))
    members_df = graph.vertices.withColumn("area", substring("id", 1, 1))
    assert (
        measure_shuffle_kb(
            spark, lambda: mixing_by_distance(graph, members_df, "area", 3)
        )
        < 3000
    )


def test_pair_search_does_not_shuffle_neighborhood_ids(spark):
    edges = with_incompressible_ids(make_community_edges(10, 60))
    search = PairSearch(make_graph(spark, edges), 3)
    pairs_df = make_edge_df(spark, edges[:50]).withColumn("key", xxhash64("src", "dst"))
    assert (
        measure_shuffle_kb(spark, lambda: search.measure_repeated(pairs_df, "key"))
        < 800
    )


def test_reach_estimates_are_independent_of_block_and_page_size(spark, monkeypatch):
    edges_df = make_edge_df(spark, random_edges(3, 300, 400, hubs=3))
    expected = dict(collect_rows(estimate_reach(Graph.from_edges(edges_df), 3)))
    monkeypatch.setattr("hopspan.operators.sketches.REGISTERS_PER_BLOCK", 50 << 11)
    assert (
        dict(collect_rows(estimate_reach(Graph.from_edges(edges_df, page_size=4), 3)))
        == expected
    )


def test_label_index_build_and_lookup_stay_within_shuffle_budget(spark):
    edges = with_incompressible_ids(make_community_edges(3, 200))
    graph = make_graph(spark, edges)
    pairs_df = make_edge_df(spark, edges[:5])
    assert (
        measure_shuffle_kb(
            spark, lambda: lookup_label_distances(build_labels(graph, 2), pairs_df)
        )
        < 1500
    )


def test_label_overlaps_does_not_allocate_python_object_per_id():
    batch = pa.record_batch({"members": [[f"{n:0200d}"] for n in range(200_000)]})
    tracemalloc.start()
    try:
        (labeled,) = label_overlaps([batch], seed=0)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert labeled["id"] == labeled["label"] and len(labeled) == len(batch)
    assert peak_bytes < batch.nbytes


def test_label_overlaps_limits_chunks_of_short_ids_by_count():
    batch = pa.record_batch({"members": [["a", "b"]] * 100_000})
    assert len(list(label_overlaps([batch] * 9, seed=0))) == 3


def test_label_search_does_not_shuffle_string_ids(spark):
    graph = make_graph(spark, with_incompressible_ids(make_community_edges(4, 100)))
    assert measure_shuffle_kb(spark, lambda: build_labels(graph, 1)) < 1200


def test_neighborhood_maps_shuffle_frontier_once_per_partition(spark):
    edges_df = make_edge_df(
        spark, with_incompressible_ids(make_community_edges(4, 250))
    )
    assert measure_shuffle_kb(spark, lambda: neighborhood_maps(edges_df, 3)) < 40_000


def test_subsequent_batch_shuffles_multi_hop_pairs_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("hopspan.plans.staging.BROADCAST_ROWS", 0)
    table = DistanceTable(spark, str(tmp_path), 2)
    table.initialize(make_edge_df(spark, make_community_edges(10, 60)))
    table.add_edges(make_edge_df(spark, "m0.1-m5.1"))
    removal_df = make_edge_df(spark, "c0-m0.1").withColumn("present", lit(False))
    assert measure_shuffle_kb(spark, lambda: table.apply(removal_df)) < 350


def test_purge_shuffles_table_once(spark, tmp_path):
    table = DistanceTable(spark, str(tmp_path), 2)
    table.initialize(make_edge_df(spark, make_community_edges(10, 60)))
    assert (
        measure_shuffle_kb(spark, lambda: table.purge(spark.sql("SELECT 'm0.1' AS id")))
        < 650
    )


def test_hop_distances_shuffle_frontier_once_per_partition(spark):
    edges_df = make_edge_df(spark, make_community_edges(10, 100))
    assert measure_shuffle_kb(spark, lambda: hop_distances(edges_df, 3)) < 700


def test_core_refinement_does_not_shuffle_string_ids(spark):
    graph = make_graph(spark, with_incompressible_ids(make_community_edges(10, 100)))
    assert measure_shuffle_kb(spark, lambda: core_numbers(graph)) < 4500


def test_initial_snapshot_is_written_without_shuffling_pairs(spark, tmp_path):
    table = DistanceTable(spark, str(tmp_path), 2)
    edges_df = make_edge_df(spark, make_community_edges(10, 100))
    assert (
        measure_shuffle_kb(spark, lambda: table.initialize(edges_df) or table.read())
        < 400
    )


def test_detour_search_does_not_shuffle_string_ids(spark):
    graph = make_graph(spark, with_incompressible_ids(make_community_edges(10, 40)))
    assert measure_shuffle_kb(spark, lambda: find_local_bridge_detours(graph)) < 1700


def test_role_assignment_shuffles_frontier_once_per_partition(spark):
    graph = make_graph(spark, make_community_edges(10, 200))
    assert (
        measure_shuffle_kb(spark, lambda: assign_roles(reach_by_hop(graph, 3), 2))
        < 2000
    )


def test_reach_by_hop_shuffles_frontier_once_per_partition(spark):
    graph = make_graph(spark, make_community_edges(10, 200))
    assert measure_shuffle_kb(spark, lambda: reach_by_hop(graph, 3)) < 2000


def test_reach_by_date_packs_shuffled_lists(spark):
    edges_df = make_edge_df(spark, make_community_edges(4, 600)).withColumn(
        "day", expr("date'2025-02-01'")
    )
    assert (
        measure_shuffle_kb(spark, lambda: two_hop_reach_by_date(edges_df, "day")) < 3300
    )


def test_harmonic_centrality_packs_shuffled_sketches(spark):
    graph = make_graph(spark, random_edges(5, 4000, 7000))
    assert (
        measure_shuffle_kb(
            spark, lambda: estimate_harmonic_centrality(graph, 6, precision=10)
        )
        < 5300
    )


def test_label_search_does_not_reshuffle_graph_in_later_hops(spark):
    graph = make_graph(spark, star(4000) + chain(5))
    assert measure_shuffle_kb(spark, lambda: build_labels(graph, 1)) < 1150


def test_frontier_is_shuffled_once_per_partition_with_small_hub(spark, monkeypatch):
    monkeypatch.setattr("hopspan.operators.graph.PAGE_SIZE", 70)
    edges_df = make_edge_df(spark, make_community_edges(20, 60) + star(80))
    assert measure_shuffle_kb(spark, lambda: hop_distances(edges_df, 3)) < 650


@pytest.mark.parametrize("k", [3, 4])
def test_distances_are_exact_when_small_hub_exceeds_inbox_limit(spark, monkeypatch, k):
    monkeypatch.setattr("hopspan.operators.graph.PAGE_SIZE", 12)
    monkeypatch.setattr("hopspan.operators.graph._PAIRS_PER_HOME", 200)
    monkeypatch.setattr("hopspan.operators.rings.INBOX_LIMIT", 200)
    edges = (
        random_edges(4, 200, 260) + [("v0", f"v{n}") for n in range(30)] + [("z", "z")]
    )
    edges_df = make_edge_df(spark, edges)
    expected = expected_distance_rows(edges, k)
    graph = Graph.from_edges(edges_df)
    assert graph.hubs and not graph.has_heavy_hubs
    assert sorted(collect_rows(hop_distances(edges_df, k))) == expected
    maps = collect_rows(neighborhood_maps(edges_df, k))
    assert len(maps) == graph.vertex_count
    assert (
        sorted((v, *entry) for v, distances in maps for entry in distances.items())
        == expected
    )


def test_large_change_batch_does_not_shuffle_stored_two_hop_pairs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("hopspan.plans.staging.BROADCAST_ROWS", 0)
    monkeypatch.setattr("hopspan.plans.staging.BROADCAST_BYTES", 0)
    edges = make_community_edges(10, 60)
    table = DistanceTable(spark, str(tmp_path), 2)
    table.initialize(make_edge_df(spark, edges))
    added = [("m0.0", "m5.1"), ("m0.1", "new"), edges[2]]
    removals_df = make_edge_df(spark, [*edges[:2], ("c0", "c5")]).withColumn(
        "present", lit(False)
    )
    changes_df = removals_df.union(
        make_edge_df(spark, added).withColumn("present", lit(True))
    )
    assert measure_shuffle_kb(spark, lambda: table.apply(changes_df)) < 150
    assert sorted(collect_rows(table.read())) == expected_distance_rows(
        edges[2:] + added, 2, least=1
    )


def test_role_assignment_with_small_hub_does_not_shuffle_string_ids(spark):
    edges = with_incompressible_ids(make_community_edges(20, 60) + star(80))
    graph = Graph.from_edges(make_edge_df(spark, edges), page_size=70)
    get_roles = cache(lambda: assign_roles(reach_by_hop(graph, 3), 2))
    assert measure_shuffle_kb(spark, get_roles) < 1500
    counts = Counter(
        (source, hops) for source, _, hops in expected_distance_rows(edges, 3)
    )
    expected = [
        (v, counts[v, 1], counts[v, 2], counts[v, 3]) for v, hops in counts if hops == 0
    ]
    assert sorted(collect_rows(get_roles().drop("role_no"))) == expected


def test_vertex_indexing_does_not_shuffle_adjacency_pages(spark):
    graph = make_graph(spark, with_incompressible_ids(random_edges(6, 2000, 4000)))
    assert measure_shuffle_kb(spark, lambda: VertexIndex.of(graph).graph.pages) < 900


def make_dated_edge_df(spark, edges_by_day):
    rows = [(day, *edge) for day, edges in edges_by_day.items() for edge in edges]
    return frame(spark, rows, "day date, src string, dst string")


def test_dates_with_overlapping_edges_share_one_search(spark):
    edges = with_incompressible_ids(random_edges(7, 2000, 4000))
    edges_df = make_dated_edge_df(
        spark, {date(2025, month, 1): edges[month * 50 :] for month in range(1, 5)}
    )
    assert (
        measure_shuffle_kb(spark, lambda: two_hop_reach_by_date(edges_df, "day")) < 7500
    )


@pytest.mark.parametrize("odd", ["", "x\x1fy"])
def test_overlaid_reach_matches_bfs_for_each_date(spark, odd):
    edges = [
        ("z", "z"),
        ("v1", "v1"),
        *random_edges(8, 40, 70),
        ("v2", odd),
        ("v3", None),
    ]
    edges_by_day = {
        date(2025, 1, 1): edges,
        date(2025, 2, 1): edges[9:],
        date(2025, 3, 1): edges[:-9],
    }
    expected = [
        (day, vertex, len(neighbors), len(bfs_distances(adjacency_map, vertex, 2)) - 1)
        for day, adjacency_map in zip(
            edges_by_day, map(adjacency, edges_by_day.values())
        )
        for vertex, neighbors in adjacency_map.items()
    ]
    result_df = overlaid_two_hop_reach(
        make_dated_edge_df(spark, edges_by_day | {None: edges}), "day"
    )
    assert sorted(collect_rows(result_df)) == sorted(expected)
