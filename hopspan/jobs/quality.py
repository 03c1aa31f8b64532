"""Data quality jobs that validate and profile the inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hopspan.jobs.common import load_graph
from hopspan.operators.claims import audit_claims, explode_report_claims
from hopspan.operators.profiling import (
    profile_edges,
    two_hop_cost_by_degree,
    find_vertex_mismatches,
)
from hopspan.sources.edge_files import audit_edge_lines
from hopspan.sources.tables import load_table

EDGE_TABLES = ("friendships", "alias_links", "contacts")


def edge_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed lines by type in each edge file and report which files pass validation."""
    return audit_edge_lines(load_table(spark, data_dir, "edge_lines"))


def edge_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null endpoints, self-loops, duplicates and reversed pairs in each edge table."""
    profiles = [
        profile_edges(load_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in EDGE_TABLES
    ]
    return reduce(DataFrame.unionByName, profiles)


def vertex_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find friendship endpoints missing from the members table, and members with no friendships."""
    friendships = load_table(spark, data_dir, "friendships")
    return find_vertex_mismatches(friendships, load_table(spark, data_dir, "members"))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of a two-hop expansion of the contact graph, broken down by degree."""
    return two_hop_cost_by_degree(load_table(spark, data_dir, "contacts"))


def distance_report_audit(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Validate the reported distances against the friendship graph."""
    claims = explode_report_claims(load_table(spark, data_dir, "distance_reports"))
    return audit_claims(load_graph(spark, data_dir, "friendships"), claims, k)
