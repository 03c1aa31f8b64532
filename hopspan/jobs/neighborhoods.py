"""Jobs that compute neighborhoods and distances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, concat, count_distinct, explode, isnan, lit

from hopspan.functions.pairs import sorted_endpoints
from hopspan.jobs.common import load_graph, resolve_output_dir
from hopspan.operators.edges import (
    cooccurrence_edges,
    edges_excluding_vertices,
    reciprocal_edges,
)
from hopspan.operators.neighborhoods import (
    hop_distances,
    neighborhood_maps,
    neighborhoods,
)
from hopspan.operators.resumable import ResumableSearch
from hopspan.operators.rings import RingSearch, rings_to_pairs
from hopspan.operators.serving import nearest_vertices, paginate_adjacency
from hopspan.operators.weighted import weighted_shortest_paths
from hopspan.plans.staging import stage
from hopspan.sources.tables import build_table, load_table, publish_table

MAX_LIST_DISTANCE = 32767


def neighborhood_lists(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """List each account's neighbors within ``k`` hops in the friendship graph, with distances."""
    return neighborhoods(load_table(spark, data_dir, "friendships"), k)


def member_neighborhood_lists(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Compute friendship neighborhoods on the subgraph of active members."""
    active_members = load_table(spark, data_dir, "members").where(
        col("account_status") == "active"
    )
    return neighborhoods(
        load_table(spark, data_dir, "friendships"), k, vertices=active_members
    )


def exhaustive_neighborhood_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all ids reachable from each id through alias links, with distances."""
    return neighborhoods(load_table(spark, data_dir, "alias_links"), MAX_LIST_DISTANCE)


def copurchase_neighborhoods(
    spark: SparkSession, data_dir: str, k: int = 2, bulk_quantity: int = 44
) -> DataFrame:
    """Compute product neighborhoods, linking products bought in bulk in the same order."""
    line_items = load_table(spark, data_dir, "lineitem")
    bulk_items = line_items.where(
        (col("l_quantity") >= bulk_quantity) & ~isnan("l_quantity")
    )
    products = bulk_items.select("l_orderkey", concat(lit("p"), "l_partkey")).toDF(
        "group", "id"
    )
    return neighborhoods(stage(cooccurrence_edges(products)).frame, k)


def reciprocal_contact_neighborhoods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 2
) -> DataFrame:
    """Write reciprocal contact edges, excluding service accounts, and return the neighborhoods."""
    service_accounts = load_table(spark, data_dir, "service_accounts")
    edges = reciprocal_edges(
        edges_excluding_vertices(
            load_table(spark, data_dir, "contacts"), service_accounts
        )
    )
    return neighborhoods(
        publish_table(edges, f"{resolve_output_dir(spark, output_dir)}/edges"), k
    )


def hop_distance_table(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return friendship distances as one row per pair, which scales to any neighborhood size."""
    return hop_distances(load_table(spark, data_dir, "friendships"), k)


def distance_map_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Write a map of friendship distances per account and return the exploded entries."""
    friendships = load_table(spark, data_dir, "friendships")
    path = f"{resolve_output_dir(spark, output_dir)}/maps"
    maps_df = build_table(spark, path, lambda: neighborhood_maps(friendships, k))
    return maps_df.select("id", explode("friends").alias("neighbor", "distance"))


def resumable_hop_distances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    pause_after: int = 2,
) -> DataFrame:
    """Compute alias link distances in two runs; the second resumes from the first's checkpoint."""
    edges = load_table(spark, data_dir, "alias_links")
    path = f"{resolve_output_dir(spark, output_dir)}/hops"
    for hop in ResumableSearch(edges, path).steps(k):
        if hop >= pause_after:
            break
    return ResumableSearch(edges, path).run(k)


def hub_free_distances(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 2,
    hub_degree: int = 50,
) -> DataFrame:
    """Compute contact distances without routing through hubs; write the hubs as a side output."""
    graph = load_graph(spark, data_dir, "contacts")
    hubs = graph.degrees.where(col("degree") > hub_degree).toDF("id", "neighbors")
    hubs.write.parquet(f"{resolve_output_dir(spark, output_dir)}/hubs")
    rings = RingSearch(graph, max_relay_degree=hub_degree).rings(k)
    return rings_to_pairs(rings.where(col("distance") > 0))


def tie_strength_distances(
    spark: SparkSession, data_dir: str, budget: int = 6
) -> DataFrame:
    """Compute weighted shortest paths, where an edge with n contacts costs ``ceil(budget / n)``."""
    contacts = load_table(spark, data_dir, "contacts").where(col("src") != col("dst"))
    personal_contacts = edges_excluding_vertices(
        contacts, load_table(spark, data_dir, "service_accounts")
    )
    cost = ceil(budget / count_distinct("contact_id")).cast("int")
    return weighted_shortest_paths(
        personal_contacts.groupBy(*sorted_endpoints()).agg(cost.alias("cost")), budget
    )


def nearest_twenty(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return each account's 20 nearest neighbors in the contact graph, for serving."""
    return nearest_vertices(load_graph(spark, data_dir, "contacts"), count=20, k=k)


def paged_adjacency_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = 100,
) -> DataFrame:
    """Write and return each account's full contact list, paginated."""
    path = f"{resolve_output_dir(spark, output_dir)}/pages"
    return build_table(
        spark,
        path,
        lambda: paginate_adjacency(load_graph(spark, data_dir, "contacts"), page_size),
    )
