"""Jobs that analyze local graph structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopspan.jobs.common import load_graph
from hopspan.operators import structure
from hopspan.operators.paths import find_local_bridge_detours
from hopspan.operators.wedges import suggest_friends


def friend_suggestions(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each account's top ``count`` friends of friends, ranked by mutual friend count."""
    return suggest_friends(load_graph(spark, data_dir, "friendships"), count)


def local_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find friendships whose endpoints have no mutual friend, with the shortest detour length."""
    return find_local_bridge_detours(load_graph(spark, data_dir, "friendships"))


def clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's local clustering coefficient in the contact graph."""
    return structure.local_clustering_coefficients(
        load_graph(spark, data_dir, "contacts")
    )


def identical_neighborhood_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts with identical sets of two or more friends to find bot farms or duplicates."""
    return structure.group_by_identical_neighbors(
        load_graph(spark, data_dir, "friendships"), min_degree=2
    )
