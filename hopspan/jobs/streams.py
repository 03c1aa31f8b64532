"""Streaming jobs, each backfilled from its archived feed with a restart between batches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hopspan.functions.times import epoch_micros
from hopspan.jobs.common import load_graph, resolve_output_dir
from hopspan.sources.tables import load_table
from hopspan.streaming import contacts, edges, reports
from hopspan.streaming.backfill import backfill
from hopspan.streaming.base import StreamJob


def stream_edge_file_adjacency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update adjacency lists as edge files arrive."""
    job = edges.AdjacencyLists(spark, resolve_output_dir(spark, output_dir))
    lines = load_table(spark, data_dir, "edge_lines")
    return backfill(job, lines, col("line_id"), text_column="line")


def stream_current_friendships(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a change feed to the friendships, handling late, duplicate and conflicting events."""
    snapshot = load_table(spark, data_dir, "friendships")
    job = edges.CurrentEdges(snapshot, resolve_output_dir(spark, output_dir))
    return _backfill_by_time(job, data_dir, "friendship_changes")


def stream_two_hop_distances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the two-hop distance table as friendships are added and removed."""
    snapshot = load_table(spark, data_dir, "friendships")
    job = edges.CurrentDistances(snapshot, 2, resolve_output_dir(spark, output_dir))
    return _backfill_by_time(job, data_dir, "friendship_changes")


def stream_watchlist_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a new friendship puts an account within two hops of a watchlisted one."""
    graph = load_graph(spark, data_dir, "friendships")
    watchlists = load_table(spark, data_dir, "watchlists")
    job = edges.WatchlistAlerts(
        graph, watchlists, resolve_output_dir(spark, output_dir)
    )
    return _backfill_by_time(job, data_dir, "friendship_changes")


def stream_alias_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the alias graph's connected components. Links have no timestamp; any order works."""
    job = edges.IncrementalComponents(spark, resolve_output_dir(spark, output_dir))
    return backfill(
        job, load_table(spark, data_dir, "alias_links"), F.hash("src", "dst")
    )


def stream_distance_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each pair's minimum reported distance, with its first report time and report count."""
    job = reports.MinReportedDistances(spark, resolve_output_dir(spark, output_dir))
    return _backfill_by_time(job, data_dir, "distance_reports", "reported_at")


def stream_daily_degree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each account's contacts and distinct neighbors per day, to detect emerging hubs."""
    job = contacts.DailyDegrees(spark, resolve_output_dir(spark, output_dir))
    return _backfill_by_time(job, data_dir, "contacts")


def stream_contact_distances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Enrich each contact with the friendship distance of its endpoints, to identify strangers."""
    graph = load_graph(spark, data_dir, "friendships")
    job = contacts.ContactDistances(graph, k, resolve_output_dir(spark, output_dir))
    return _backfill_by_time(job, data_dir, "contacts")


def stream_relay_paths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, minutes: int = 10
) -> DataFrame:
    """Detect non-service accounts that contact a third account within ``minutes`` of a contact."""
    service_accounts = load_table(spark, data_dir, "service_accounts")
    max_gap = timedelta(minutes=minutes)
    job = contacts.RelayPaths(
        service_accounts, max_gap, resolve_output_dir(spark, output_dir)
    )
    return _backfill_by_time(job, data_dir, "contacts")


def _backfill_by_time(
    job: StreamJob, data_dir: str, table_name: str, time_column: str = "received_at"
) -> DataFrame:
    return backfill(
        job, load_table(job.spark, data_dir, table_name), epoch_micros(col(time_column))
    )
