"""Jobs that update stored distance tables or rebuild their history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hopspan.jobs.common import resolve_output_dir
from hopspan.operators.changes import (
    latest_edge_states,
    edge_snapshots,
    is_valid_change,
)
from hopspan.operators.history import two_hop_distance_history
from hopspan.operators.maintenance import DistanceTable, classify_distance_change
from hopspan.operators.reach import two_hop_reach_by_date
from hopspan.plans.staging import stage
from hopspan.sources.stored import DatePartitionedTable, KeyedTable
from hopspan.sources.tables import SCHEMAS, build_table, load_table

MONTH_STARTS = (date(2025, 2, 1), date(2025, 3, 1), date(2025, 4, 1))
HISTORY_SCHEMA = "snapshot_date date, id string, neighbors bigint, reach bigint"


def distance_table_add_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Apply the change feed's additions to a stored distance table and return the changed rows."""
    table = _build_friendship_distance_table(
        spark, data_dir, resolve_output_dir(spark, output_dir), k
    )
    changes = load_table(spark, data_dir, "friendship_changes")
    return table.add_edges(changes.where(col("change_type") == "add"))


def distance_table_apply_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 2
) -> DataFrame:
    """Apply the full change feed to a stored distance table and return how each pair changed."""
    base_dir = resolve_output_dir(spark, output_dir)
    table = _build_friendship_distance_table(spark, data_dir, base_dir, k)
    changes = load_table(spark, data_dir, "friendship_changes")
    schema = SCHEMAS["friendship_changes"]
    quarantine = KeyedTable(spark, f"{base_dir}/invalid", schema, ("change_id",))
    quarantine.apply(changes.where(~is_valid_change()).distinct())
    return table.apply(latest_edge_states(changes)).withColumn(
        "effect", classify_distance_change()
    )


def closed_account_purge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 2
) -> DataFrame:
    """Purge closed accounts from a stored distance table; count lost neighbors per account."""
    table = _build_friendship_distance_table(
        spark, data_dir, resolve_output_dir(spark, output_dir), k
    )
    members = load_table(spark, data_dir, "members")
    return table.purge(members.where(col("account_status") == "closed"))


def reach_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[date] = MONTH_STARTS,
) -> DataFrame:
    """Snapshot each account's two-hop reach at the start of each day and return the history.

    Only the partitions for ``days`` are overwritten; others from earlier runs are preserved.
    """
    friendships = load_table(spark, data_dir, "friendships")
    edges = edge_snapshots(
        friendships, load_table(spark, data_dir, "friendship_changes"), days
    )
    non_loop_edges = stage(edges.where(col("src") != col("dst"))).frame
    reach = two_hop_reach_by_date(non_loop_edges, "snapshot_date")
    path = f"{resolve_output_dir(spark, output_dir)}/history"
    history = DatePartitionedTable(spark, path, HISTORY_SCHEMA, "snapshot_date")
    history.replace(stage(reach).frame, days)
    return history.read()


def distance_history_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the time intervals during which each pair was one or two hops apart."""
    tables = [
        load_table(spark, data_dir, name)
        for name in ("friendships", "friendship_changes")
    ]
    path = f"{resolve_output_dir(spark, output_dir)}/distance_history"
    return build_table(spark, path, lambda: two_hop_distance_history(*tables))


def _build_friendship_distance_table(
    spark: SparkSession, data_dir: str, base_dir: str, k: int
) -> DistanceTable:
    table = DistanceTable(spark, f"{base_dir}/distances_within_{k}", k)
    table.initialize(load_table(spark, data_dir, "friendships"))
    return table
