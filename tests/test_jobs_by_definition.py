"""Compare jobs and side outputs on edge-case tables with independent brute-force references."""

from __future__ import annotations

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from hopspan.jobs import files, neighborhoods, network, pairs
from hopspan.jobs.__main__ import find_jobs
from tests import definitions
from tests.definitions import InputTables
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import (
    adjacency,
    assert_same_rows,
    chain,
    links,
    random_edges,
    collect_rows,
    bfs_distances,
    tiny_limits,
)

JOBS = {name: job for name, job in find_jobs().items() if hasattr(definitions, name)}
# A cycle, a cycle with a tail, two triangles sharing a vertex, and a sparse graph with two hubs.
MIXED_TOPOLOGY_EDGES = [
    *links("a-b b-c c-d d-e e-a f-g g-h h-i i-f i-v00000 p-q q-r r-p r-s s-t t-r"),
    *chain(3),
    *random_edges(3, 70, 60, hubs=2),
]


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


def run_jobs_concurrently(spark, input_dir, job_names):
    """Run jobs in a thread pool and return a future of the collected rows for each job name.

    Jobs run concurrently because a single small job leaves most cores idle.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(
                lambda job: collect_rows(job(spark, input_dir)), JOBS[name]
            )
            for name in job_names
        }


@pytest.fixture(scope="module")
def results(request, spark, odd_folder):
    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_job_matches_its_definition
    ]
    return run_jobs_concurrently(
        spark, odd_folder, [test.callspec.params["name"] for test in selected_tests]
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_its_definition(name, results, odd_folder):
    expected = list(getattr(definitions, name)(InputTables(odd_folder)))
    assert expected
    assert_same_rows(results[name].result(), expected)


def test_jobs_match_definitions_on_mixed_topology_graph(spark, tmp_path):
    watchlist_rows = [
        ("all", vertex, None) for vertex in adjacency(MIXED_TOPOLOGY_EDGES)
    ]
    input_dir = write_tables(
        tmp_path,
        generate_edge_case_tables()
        | {"friendships": MIXED_TOPOLOGY_EDGES, "watchlists": watchlist_rows},
    )
    job_names = [
        "bounded_betweenness",
        "watchlist_ego_networks",
        "cut_vertex_impact",
        "neighborhood_anonymity_audit",
        "distance_history_table",
        "core_numbers",
    ]
    with tiny_limits():
        for name, future in run_jobs_concurrently(spark, input_dir, job_names).items():
            assert_same_rows(
                future.result(), getattr(definitions, name)(InputTables(input_dir))
            )


def test_export_splits_records_only_on_line_feeds_in_ids(spark, tmp_path):
    neighbor_by_vertex = {"a\n\n\nb": "c\r", "d\re": "f\n", "g": "g"}
    reports = [
        (
            report_id,
            vertex,
            None,
            datetime(2025, 1, 1),
            [{"neighbor": neighbor, "distance": 1}],
        )
        for report_id, (vertex, neighbor) in enumerate(neighbor_by_vertex.items())
    ]
    input_dir = write_tables(tmp_path, {"distance_reports": reports})
    lines = [
        line for (line,) in collect_rows(files.distance_report_export(spark, input_dir))
    ]
    assert sorted(lines) == ["", "", ",1", "a", "b\tc\r,1", "d\re\tf", "g\t"]


def test_side_outputs_contain_hubs_and_reciprocal_edges(spark, odd_folder, tmp_path):
    tables = InputTables(odd_folder)
    neighborhoods.hub_free_distances(spark, odd_folder, str(tmp_path), hub_degree=8)
    hubs = [
        (v, len(neighbors))
        for v, neighbors in tables.graph("contacts").items()
        if len(neighbors) > 8
    ]
    assert hubs and sorted(
        collect_rows(spark.read.parquet(f"{tmp_path}/hubs"))
    ) == sorted(hubs)

    neighborhoods.reciprocal_contact_neighborhoods(spark, odd_folder, str(tmp_path))
    directed_edges = {
        (contact.src, contact.dst) for contact in tables.personal_contacts()
    }
    reciprocal_edges = [
        (a, b) for a, b in directed_edges if a < b and (b, a) in directed_edges
    ]
    assert reciprocal_edges and sorted(
        collect_rows(spark.read.parquet(f"{tmp_path}/edges"))
    ) == sorted(reciprocal_edges)


def test_persisted_index_serves_requests_without_contacts_table(
    spark, odd_folder, tmp_path_factory
):
    index_dir = str(tmp_path_factory.mktemp("index"))
    pairs.distance_label_index(spark, odd_folder, index_dir)
    requests = generate_edge_case_tables()["pair_requests"]
    actual_rows = []
    for batch in (requests[::2], requests[1::2]):
        batch_dir = write_tables(
            tmp_path_factory.mktemp("batch"), {"pair_requests": batch}
        )
        actual_rows += collect_rows(
            pairs.indexed_pair_distances(spark, batch_dir, index_dir)
        )
    assert_same_rows(
        actual_rows, definitions.indexed_pair_distances(InputTables(odd_folder))
    )


def test_shards_are_balanced_and_self_contained_with_low_edge_cut(
    spark, medium_tables, tmp_path
):
    graph = InputTables(medium_tables).graph("friendships")
    rows = collect_rows(network.halo_shard_export(spark, medium_tables, str(tmp_path)))
    shard_by_vertex = {vertex: shard for shard, vertex, depth in rows if depth == 0}
    assert max(Counter(shard_by_vertex.values()).values()) == math.ceil(len(graph) / 8)
    cut_edge_flags = [
        shard_by_vertex[v] != shard_by_vertex[u] for v in graph for u in graph[v]
    ]
    assert sum(cut_edge_flags) <= 0.4 * len(cut_edge_flags)

    edges = collect_rows(spark.read.parquet(f"{tmp_path}/shards/edges"))
    expected_depths = {}
    shard_graphs = [
        adjacency((a, b) for a, b, shard in edges if shard == shard_id)
        for shard_id in range(8)
    ]
    for vertex in graph:
        distances = bfs_distances(graph, vertex, 2)
        assert (
            not graph[vertex]
            or bfs_distances(shard_graphs[shard_by_vertex[vertex]], vertex, 2)
            == distances
        )
        for target, hops in distances.items():
            expected_depths[shard_by_vertex[vertex], target] = min(
                hops, expected_depths.get((shard_by_vertex[vertex], target), 2)
            )
    assert sorted(rows) == sorted(
        (*key, depth) for key, depth in expected_depths.items()
    )
