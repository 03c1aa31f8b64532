"""Tests for connected components and the per-task kernels they rely on."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hopspan.functions.task_kernels import label_overlaps, search_components
from hopspan.operators import components
from tests.support import (
    adjacency,
    chain,
    expected_distance_rows,
    make_edge_df,
    collect_rows,
    bfs_distances,
)

vertex = st.sampled_from(["", " ", *"abcdefghijklmnopqrst"])
edge_lists = st.lists(st.tuples(vertex, vertex), min_size=1, max_size=30)


def expected_components(edges):
    neighbors = adjacency(edges)
    return {frozenset(bfs_distances(neighbors, source)) for source in neighbors}


@settings(deadline=None, database=None)
@given(edge_lists, st.integers(0, 5))
def test_label_overlaps_assigns_one_label_per_component(edges, seed):
    batch = pa.record_batch({"members": [list(edge) for edge in edges]})
    members_by_label = defaultdict(set)
    for result in label_overlaps([batch.slice(0, 1), batch.slice(1)], seed):
        for row in result.to_pylist():
            members_by_label[row["label"]].add(row["id"])
    assert set(map(frozenset, members_by_label.values())) == expected_components(edges)
    assert all(label in members for label, members in members_by_label.items())


@settings(deadline=None, database=None)
@given(edge_lists, st.integers(0, 12), st.sampled_from([5, 1000]))
def test_search_components_finds_all_distances_within_k_hops(
    edges, k, steps_per_search
):
    neighbors = adjacency(edges)
    pages = [
        [(v, sorted(neighbors[v])) for v in component]
        for component in expected_components(edges)
    ]
    page_type = pa.struct([("id", pa.string()), ("neighbors", pa.list_(pa.string()))])
    batch = pa.record_batch({"pages": pa.array(pages, pa.list_(page_type))})
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "hopspan.functions.task_kernels.STEPS_PER_SEARCH", steps_per_search
        )
        rings = [
            row
            for result in search_components([batch], k)
            for row in result.to_pylist()
        ]
    actual = [
        (ring["id"], member, ring["distance"])
        for ring in rings
        for member in ring["members"]
    ]
    assert sorted(actual) == expected_distance_rows(edges, k)


def test_long_chain_across_many_partitions_converges_in_few_passes(spark, monkeypatch):
    staged_dfs, original_stage = [], components.stage

    def stage_spy(df, **metrics):
        staged_dfs.append(df)
        return original_stage(df, **metrics)

    monkeypatch.setattr(components, "stage", stage_spy)
    edges = random.Random(0).sample(chain(20_000), 20_000)
    components_df = components.connected_components(
        make_edge_df(spark, edges).repartition(32)
    )
    groups = collect_rows(components_df.groupBy("component", "component_size").count())
    assert groups == [("v00000", 20_001, 20_001)]
    assert len(staged_dfs) < 15
