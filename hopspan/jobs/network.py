"""Graph-wide jobs: components, communities, centrality and partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopspan.jobs.common import load_graph, resolve_output_dir
from hopspan.operators import betweenness, cohesion, components, eccentricity, selection
from hopspan.operators.anonymity import anonymity_set_sizes
from hopspan.operators.propagation import label_propagation
from hopspan.operators.sharding import write_shards
from hopspan.plans.staging import publishing, staging_scope
from hopspan.sources.tables import load_table


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each account with its connected component in the friendship graph."""
    return components.connected_components(load_table(spark, data_dir, "friendships"))


def eccentricity_and_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eccentricity, closeness, and component radius and diameter in the alias graph."""
    return eccentricity.eccentricities(load_graph(spark, data_dir, "alias_links"))


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alias pairs at each distance, to help choose a hop limit."""
    return eccentricity.pairs_by_distance(load_graph(spark, data_dir, "alias_links"))


def bounded_betweenness(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Compute betweenness centrality over shortest paths of at most ``k`` hops."""
    return betweenness.short_range_betweenness(
        load_graph(spark, data_dir, "friendships"), k
    )


def neighbor_vote_communities(
    spark: SparkSession, data_dir: str, steps: int = 5
) -> DataFrame:
    """Detect communities in the friendship graph using label propagation."""
    return label_propagation(load_graph(spark, data_dir, "friendships"), steps)


def greedy_reach_cover(
    spark: SparkSession, data_dir: str, k: int = 2, picks: int = 10
) -> DataFrame:
    """Select campaign seed accounts by greedy maximum coverage of ``k``-hop neighborhoods."""
    return selection.greedy_max_coverage(
        load_graph(spark, data_dir, "friendships"), k, picks
    )


def spaced_centers(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Cluster accounts around an independent set of centers, for use as experiment units."""
    return selection.independent_set_clusters(
        load_graph(spark, data_dir, "friendships"), k
    )


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's core number (k-core decomposition) in the contact graph."""
    return cohesion.core_numbers(load_graph(spark, data_dir, "contacts"))


def cut_vertex_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the friendship graph's cut vertices and measure what removing each disconnects."""
    return cohesion.cut_vertices(load_graph(spark, data_dir, "friendships"))


def neighborhood_anonymity_audit(
    spark: SparkSession, data_dir: str, levels: int = 3
) -> DataFrame:
    """Compute anonymity set sizes to find accounts re-identifiable from graph structure alone."""
    return anonymity_set_sizes(load_graph(spark, data_dir, "friendships"), levels)


def halo_shard_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: int = 8,
    k: int = 2,
) -> DataFrame:
    """Write the friendships as balanced shards with a ``k``-hop halo and return their vertices."""
    path = f"{resolve_output_dir(spark, output_dir)}/shards"
    with staging_scope(spark), publishing(spark, path) as (staging_path,):
        write_shards(
            load_graph(spark, data_dir, "friendships"), staging_path, shards, k
        )
    vertices = spark.read.schema("id string, depth int, shard_no int").parquet(
        f"{path}/vertices"
    )
    return vertices.select("shard_no", "id", "depth")
