"""Tests that every job with an exact result returns the same rows as its reference SQL query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from hopspan.jobs import (
    files,
    files_sql,
    maintenance,
    maintenance_sql,
    neighborhoods,
    neighborhoods_sql,
    network,
    network_sql,
    pairs,
    pairs_sql,
    quality,
    quality_sql,
    reach,
    reach_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    structure,
    structure_sql,
    watchlists,
    watchlists_sql,
)
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import assert_same_rows, collect_rows, run_sql, tiny_limits

SQL_BY_JOB = {
    files.neighborhood_file_job: files_sql.TWO_HOP_LINES,
    files.neighborhood_file_job_ids_only: files_sql.TWO_HOP_ID_LINES,
    files.edge_file_load: files_sql.LOADED_EDGES,
    files.clean_edge_file_export: files_sql.CLEAN_EDGES,
    files.distance_report_export: files_sql.REPORTED_DISTANCE_LINES,
    neighborhoods.neighborhood_lists: neighborhoods_sql.TWO_HOP_LISTS,
    neighborhoods.member_neighborhood_lists: neighborhoods_sql.ACTIVE_MEMBER_LISTS,
    neighborhoods.exhaustive_neighborhood_lists: neighborhoods_sql.UNBOUNDED_ALIAS_LISTS,
    neighborhoods.copurchase_neighborhoods: neighborhoods_sql.COPURCHASE_LISTS,
    neighborhoods.reciprocal_contact_neighborhoods: neighborhoods_sql.RECIPROCAL_CONTACT_LISTS,
    neighborhoods.hop_distance_table: neighborhoods_sql.THREE_HOP_DISTANCES,
    neighborhoods.distance_map_table: neighborhoods_sql.THREE_HOP_MAP_ENTRIES,
    neighborhoods.resumable_hop_distances: neighborhoods_sql.FIVE_HOP_ALIAS_DISTANCES,
    neighborhoods.hub_free_distances: neighborhoods_sql.HUB_FREE_DISTANCES,
    neighborhoods.nearest_twenty: neighborhoods_sql.NEAREST_TWENTY,
    neighborhoods.paged_adjacency_export: neighborhoods_sql.ADJACENCY_PAGES,
    steps.undirected_edges: steps_sql.BIDIRECTIONAL_EDGES,
    steps.graph_vertices: steps_sql.CONTACT_VERTICES,
    steps.initial_search_state: steps_sql.ZERO_HOP_STATE,
    steps.neighbor_values: steps_sql.NEIGHBOR_AREAS,
    steps.merge_distances: steps_sql.MERGED_CLAIMS,
    steps.expand_one_hop: steps_sql.STATE_AFTER_ONE_HOP,
    maintenance.distance_table_add_edges: maintenance_sql.DISTANCES_CHANGED_BY_ADDITIONS,
    maintenance.distance_table_apply_changes: maintenance_sql.DISTANCES_CHANGED_BY_FEED,
    maintenance.closed_account_purge: maintenance_sql.DISTANCES_CHANGED_BY_PURGE,
    maintenance.reach_snapshots: maintenance_sql.MONTHLY_REACH,
    quality.edge_file_audit: quality_sql.LINE_CLASSES_PER_FILE,
    quality.edge_table_profile: quality_sql.EDGE_TABLE_PROFILES,
    quality.vertex_table_check: quality_sql.VERTEX_MISMATCHES,
    quality.degree_distribution: quality_sql.TWO_HOP_COST_BY_DEGREE,
    quality.distance_report_audit: quality_sql.CLAIM_VERDICTS,
    reach.reach_by_hop: reach_sql.REACH_BY_HOP,
    reach.contact_two_hop_reach: reach_sql.CONTACT_REACH,
    reach.weekly_contact_reach: reach_sql.WEEKLY_REACH,
    reach.merged_identity_reach: reach_sql.OWNER_REACH,
    reach.top_reach_per_area: reach_sql.TOP_REACH_PER_AREA,
    reach.neighborhood_attribute_profile: reach_sql.ATTRIBUTE_PROFILES,
    reach.area_mixing_by_distance: reach_sql.AREA_MIXING,
    reach.neighborhood_top_interests: reach_sql.SUGGESTED_INTERESTS,
    pairs.pair_separation: pairs_sql.REQUEST_OUTCOMES,
    pairs.contact_pair_separation: pairs_sql.CONTACT_DISTANCES_WITHIN_FOUR,
    pairs.pair_shortest_paths: pairs_sql.SHORTEST_ROUTES,
    pairs.mutual_contact_scores: pairs_sql.MUTUAL_CONTACT_SCORES,
    pairs.landmark_distance_trees: pairs_sql.LANDMARK_TREES,
    pairs.landmark_pair_estimates: pairs_sql.LANDMARK_BOUNDS,
    pairs.indexed_pair_distances: pairs_sql.UNBOUNDED_CONTACT_DISTANCES,
    structure.friend_suggestions: structure_sql.FRIEND_SUGGESTIONS,
    structure.local_bridges: structure_sql.BRIDGE_DETOURS,
    structure.clustering_coefficients: structure_sql.CLUSTERING_COEFFICIENTS,
    structure.identical_neighborhood_groups: structure_sql.TWIN_GROUPS,
    watchlists.watchlist_neighborhoods: watchlists_sql.WATCHLIST_FOUR_HOP_DISTANCES,
    watchlists.watchlist_ego_networks: watchlists_sql.EGO_NETWORKS,
    watchlists.watchlist_exposure: watchlists_sql.NEAREST_WATCHLIST_VERTICES,
    watchlists.time_respecting_spread: watchlists_sql.EARLIEST_ARRIVALS,
    watchlists.watchlist_proximity_rank: watchlists_sql.PROXIMITY_SCORES,
    network.connected_components: network_sql.FRIENDSHIP_COMPONENTS,
    network.eccentricity_and_closeness: network_sql.ECCENTRICITIES,
    network.distance_histogram: network_sql.PAIRS_BY_DISTANCE,
    network.bounded_betweenness: network_sql.SHORT_RANGE_BETWEENNESS,
    network.neighbor_vote_communities: network_sql.LABEL_PROPAGATION_COMMUNITIES,
    network.greedy_reach_cover: network_sql.GREEDY_COVER,
    streams.stream_edge_file_adjacency: streams_sql.ADJACENCY_LISTS,
    streams.stream_current_friendships: streams_sql.CURRENT_EDGES,
    streams.stream_two_hop_distances: streams_sql.CURRENT_TWO_HOP_DISTANCES,
    streams.stream_watchlist_alerts: streams_sql.WATCHLIST_ALERTS,
    streams.stream_alias_components: streams_sql.ALIAS_COMPONENTS,
    streams.stream_distance_merge: streams_sql.MIN_DISTANCE_CLAIMS,
    streams.stream_daily_degree: streams_sql.DAILY_DEGREES,
    streams.stream_contact_distances: streams_sql.TAGGED_CONTACTS,
    streams.stream_relay_paths: streams_sql.RELAY_PATHS,
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, spark, small_tables, tmp_path_factory):
    """Yield a directory of sample tables, edge-case tables (with tiny limits) or empty tables."""
    if request.param == "sample":
        input_dir = small_tables
    else:
        tables = generate_edge_case_tables() if request.param == "odd" else {}
        input_dir = write_tables(tmp_path_factory.mktemp(request.param), tables)
    with tiny_limits() if request.param == "odd" else nullcontext():
        yield input_dir


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected job, run concurrently as one small job leaves most cores idle."""

    def run_job(job):
        result = job(spark, data_dir)
        return result.columns, collect_rows(result)

    tests = [item for item in request.session.items if item.module is request.module]
    selected_jobs = dict.fromkeys(item.callspec.params["job"] for item in tests)
    pool = ThreadPoolExecutor(max_workers=6)
    yield {job: pool.submit(run_job, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(job, results, data_dir):
    expected_columns, expected_rows = run_sql(SQL_BY_JOB[job], data_dir)
    columns, rows = results[job].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
