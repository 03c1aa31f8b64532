"""Breadth-first search that advances one hop at a time over caller-managed state.

The state is a table ``(id, neighbor, distance, updated)`` with one row per pair. ``updated``
marks the frontier: the rows that the next hop propagates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from hopspan.operators.edges import vertex_ids
from hopspan.operators.graph import Graph
from hopspan.sources.stored import KeyedTable

STATE_SCHEMA = "id string, neighbor string, distance int, updated boolean"


def seed_distances(vertices: DataFrame) -> DataFrame:
    """Return the initial state, in which every vertex reaches itself at distance 0."""
    return vertex_ids(vertices).withColumns(
        {"neighbor": col("id"), "distance": lit(0), "updated": lit(True)}
    )


def merge_distances(current: DataFrame, *candidates: DataFrame) -> DataFrame:
    """Return the minimum distance per pair across ``current`` and all candidate tables.

    A pair is ``updated`` if a candidate has that minimum, i.e. it is new, shorter or equal.
    """
    tables = [_tagged(current, False), *(_tagged(table, True) for table in candidates)]
    min_candidate_distance = F.min(when(col("offered"), col("distance")))
    return (
        reduce(DataFrame.unionByName, tables)
        .groupBy("id", "neighbor")
        .agg(
            F.min("distance").alias("distance"),
            min_candidate_distance.eqNullSafe(F.min("distance")).alias("updated"),
        )
    )


def expand_hop(state: DataFrame, edges: DataFrame | Graph) -> DataFrame:
    """Advance one hop by sending each vertex's updated rows to its neighbors at distance + 1.

    When running several hops, pass a ``Graph`` so that the edges are grouped only once.
    """
    graph = edges if isinstance(edges, Graph) else Graph.from_edges(edges)
    frontier = state.where("updated").select(
        "id", "neighbor", col("distance").cast("int")
    )
    return merge_distances(
        state, graph.send(frontier).withColumn("distance", col("distance") + 1)
    )


def merge_into_table(table: KeyedTable, *candidates: DataFrame) -> None:
    """Atomically merge candidate distances into a stored state table."""
    table.replace(merge_distances(table.read(), *candidates))


def _tagged(distances: DataFrame, is_candidate: bool) -> DataFrame:
    return distances.select(
        "id",
        "neighbor",
        col("distance").cast("int"),
        lit(is_candidate).alias("offered"),
    )
