"""Jobs that each run a single step of a breadth-first search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopspan.jobs.common import load_graph, resolve_output_dir
from hopspan.operators import edges, stepwise
from hopspan.operators.claims import explode_report_claims, split_by_origin
from hopspan.plans.staging import stage
from hopspan.sources.stored import KeyedTable
from hopspan.sources.tables import load_table


def undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every friendship row in both directions."""
    return edges.undirected_edges(load_table(spark, data_dir, "friendships"))


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct accounts in the contact log."""
    return edges.graph_vertices(load_table(spark, data_dir, "contacts"))


def initial_search_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial search state, with each member at distance zero from itself."""
    return stepwise.seed_distances(load_table(spark, data_dir, "members"))


def neighbor_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the home areas of each member's friends, once per friendship row."""
    members = load_table(spark, data_dir, "members")
    friendships = load_table(spark, data_dir, "friendships")
    return edges.collect_neighbor_values(members, friendships, "home_area").toDF(
        "id", "areas"
    )


def merge_distances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the reported state, upsert the candidate distances, and return the merged table."""
    stored, candidates = _load_reported_state(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/state"
    table = KeyedTable(spark, path, stepwise.STATE_SCHEMA, keys=())
    table.replace(stepwise.merge_distances(stored), version=0)
    stepwise.merge_into_table(table, candidates)
    return table.read()


def expand_one_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate updated distances one hop along friendship edges and merge them into the state."""
    state = stage(
        stepwise.merge_distances(*_load_reported_state(spark, data_dir))
    ).frame
    return stepwise.expand_hop(state, load_graph(spark, data_dir, "friendships"))


def _load_reported_state(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return split_by_origin(
        explode_report_claims(load_table(spark, data_dir, "distance_reports"))
    )
