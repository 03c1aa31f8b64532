"""Jobs that traverse the graph from watchlisted accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hopspan.jobs.common import load_graph
from hopspan.operators.neighborhoods import source_distances
from hopspan.operators.propagation import (
    earliest_arrivals,
    find_nearest_source,
    personalized_pagerank,
)
from hopspan.operators.structure import ego_networks
from hopspan.sources.tables import load_table


def watchlist_neighborhoods(
    spark: SparkSession, data_dir: str, k: int = 4
) -> DataFrame:
    """Compute friendship distances from watchlisted accounts, to a depth too costly for all pairs."""
    friendships = load_table(spark, data_dir, "friendships")
    return source_distances(friendships, _load_watchlists(spark, data_dir), k).where(
        col("distance") > 0
    )


def watchlist_ego_networks(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Extract the induced ``k``-hop friendship subgraph around each watchlisted account."""
    return ego_networks(
        load_graph(spark, data_dir, "friendships"), _load_watchlists(spark, data_dir), k
    )


def watchlist_exposure(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find each account's nearest watchlisted account within ``k`` contact hops, per watchlist."""
    graph = load_graph(spark, data_dir, "contacts")
    return find_nearest_source(
        graph, _load_watchlists(spark, data_dir), k, by=["list_name"]
    )


def time_respecting_spread(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Compute earliest arrival times from each watchlist along directed, time-respecting paths."""
    sources = _load_watchlists(spark, data_dir).withColumnRenamed("listed_at", "since")
    return earliest_arrivals(
        load_table(spark, data_dir, "contacts"), sources, k, by="list_name"
    )


def watchlist_proximity_rank(
    spark: SparkSession, data_dir: str, steps: int = 10
) -> DataFrame:
    """Compute personalized PageRank on the contact graph, seeded with the watchlisted accounts."""
    graph = load_graph(spark, data_dir, "contacts")
    return personalized_pagerank(
        graph, _load_watchlists(spark, data_dir), steps, restart=0.15
    )


def _load_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "watchlists")
