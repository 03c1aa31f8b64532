"""Jobs that compute exact neighborhood counts and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hopspan.functions.times import week_start
from hopspan.jobs.common import load_graph
from hopspan.operators import attributes, reach
from hopspan.operators.edges import edges_excluding_vertices
from hopspan.operators.identities import resolved_identity_reach
from hopspan.sources.tables import load_table


def reach_by_hop(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Compute each account's reach per hop and its harmonic centrality within ``k`` hops."""
    harmonic = sum(col(f"at_{hop}") / hop for hop in range(1, k + 1))
    hop_counts = reach.reach_by_hop(load_graph(spark, data_dir, "friendships"), k)
    return hop_counts.withColumn("harmonic", harmonic)


def contact_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's exact two-hop reach in the contact graph, including hubs."""
    return reach.two_hop_reach(load_graph(spark, data_dir, "contacts"))


def weekly_contact_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two-hop reach in each week's contact graph, excluding service accounts."""
    contacts = load_table(spark, data_dir, "contacts").where(col("src") != col("dst"))
    personal_contacts = edges_excluding_vertices(
        contacts, load_table(spark, data_dir, "service_accounts")
    )
    weekly_contacts = personal_contacts.withColumn(
        "week_start", week_start(col("sent_at"))
    )
    return reach.two_hop_reach_by_date(weekly_contacts, "week_start")


def merged_identity_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two-hop reach per owner after merging accounts connected by alias links."""
    friendships = load_table(spark, data_dir, "friendships")
    return resolved_identity_reach(
        friendships, load_table(spark, data_dir, "alias_links")
    )


def top_reach_per_area(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` members of each home area by two-hop friendship reach."""
    graph = load_graph(spark, data_dir, "friendships")
    members = load_table(spark, data_dir, "members")
    return attributes.top_members_by_reach(graph, members, "home_area", count)


def neighborhood_attribute_profile(
    spark: SparkSession, data_dir: str, k: int = 2
) -> DataFrame:
    """Aggregate status, area and age features over each account's ``k``-hop neighborhood."""
    graph = load_graph(spark, data_dir, "friendships")
    return attributes.attribute_profile(
        graph, load_table(spark, data_dir, "members"), k
    )


def area_mixing_by_distance(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Compute the share of same-area pairs by home area and friendship distance."""
    graph = load_graph(spark, data_dir, "friendships")
    members = load_table(spark, data_dir, "members")
    mixing = attributes.mixing_by_distance(graph, members, "home_area", k)
    shares = mixing.withColumn("same_area_share", col("alike") / col("pairs"))
    return shares.withColumnRenamed("alike", "same_area_pairs")


def neighborhood_top_interests(
    spark: SparkSession, data_dir: str, k: int = 2, count: int = 3
) -> DataFrame:
    """Recommend the top interests in each account's neighborhood that it does not already have."""
    graph = load_graph(spark, data_dir, "friendships")
    return attributes.suggested_interests(
        graph, load_table(spark, data_dir, "members"), k, count
    )
