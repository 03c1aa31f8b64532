"""Tests that results do not depend on executor-local state."""

from __future__ import annotations

import pytest

from hopspan import hop_distances
from tests.support import (
    expected_distance_rows,
    make_edge_df,
    simulate_executor_loss,
    random_edges,
    collect_rows,
    tiny_limits,
)


@pytest.mark.parametrize("k", [4, 20])
def test_search_result_survives_executor_loss(spark, k):
    edges = random_edges(12, 40, 40, hubs=1)
    with tiny_limits():
        distances = hop_distances(make_edge_df(spark, edges), k)
    for _ in range(2):
        simulate_executor_loss(spark)
        assert sorted(collect_rows(distances)) == expected_distance_rows(edges, k)
