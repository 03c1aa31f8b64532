"""Apply a change feed of edge additions and removals with late, duplicate or out-of-order events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, to_date

from hopspan.functions.pairs import has_both_endpoints, sorted_endpoints
from hopspan.operators.edges import normalize_edges


def is_valid_change() -> Column:
    """Check that both endpoints are set and ``change_type`` is 'add' or 'remove'. Never null."""
    return has_both_endpoints() & col("change_type").isin("add", "remove").eqNullSafe(
        True
    )


def latest_edge_states(changes: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``(src, dst, present, changed_at)`` from each undirected edge's latest valid change.

    Changes are ordered by ``changed_at``, with ties broken by ``change_id``. State is tracked
    separately for each ``group_cols`` key. On a streaming DataFrame this is a stateful aggregation.
    """
    edge_state = struct(
        "changed_at", "change_id", (col("change_type") == "add").alias("present")
    )
    by_edge = changes.where(is_valid_change()).groupBy(*group_cols, *sorted_endpoints())
    return by_edge.agg(F.max(edge_state).alias("last")).select(
        *group_cols, "src", "dst", "last.present", "last.changed_at"
    )


def edge_snapshots(
    edges: DataFrame, changes: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return ``(snapshot_date, src, dst)`` for the edges as of the start of each day in ``dates``."""
    snapshot_date = explode(lit(list(dates))).alias("snapshot_date")
    prior_changes = changes.select("*", snapshot_date).where(
        to_date("changed_at") < col("snapshot_date")
    )
    latest_states = latest_edge_states(prior_changes, "snapshot_date")
    base_edges = normalize_edges(edges).select(snapshot_date, *sorted_endpoints())
    unchanged_edges = base_edges.join(latest_states, base_edges.columns, "left_anti")
    return unchanged_edges.unionByName(
        latest_states.where("present").select(*base_edges.columns)
    )
