"""Bidirectional search for paths of up to four hops, built by joining two-hop half paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    equal_null,
    every,
    isnotnull,
    lit,
    struct,
    when,
)

from hopspan.functions.pairs import explode_endpoints, sorted_endpoints
from hopspan.operators.graph import Graph
from hopspan.operators.intersections import join_common_neighbors
from hopspan.operators.numbering import VertexIndex
from hopspan.operators.wedges import count_non_hub_wedges
from hopspan.plans.staging import stage

_ENDPOINT_COLUMNS = ("src", "dst")


def find_shortest_paths(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Return the rows of ``pairs`` whose endpoints are vertices within four hops of each other.

    Adds ``distance`` (the shortest-path length), ``path_count`` (the number of shortest paths) and
    ``route`` (the lexicographically smallest one, starting from ``src``). Each path is counted
    once, at its middle vertex. If it has two, the one closer to ``dst`` is used.
    """
    endpoints = pairs.select(explode_endpoints())
    wedges = count_non_hub_wedges(graph, owners=endpoints.union(graph.hub_ids))
    zero_hop_paths = graph.vertices_in(endpoints).withColumns(
        {"neighbor": col("id"), "hops": lit(0), "paths": lit(1)}
    )
    half_paths = stage(
        _build_half_paths(wedges).unionByName(zero_hop_paths, allowMissingColumns=True)
    ).frame

    src_hops = col("src_hops")
    dst_hops = col("dst_hops")
    route = array_distinct(concat(array("src"), "between", array("dst")))
    paths_by_length = (
        _find_bidirectional_paths(
            graph, pairs.select("src", "dst").dropna().distinct(), half_paths
        )
        .where((src_hops - dst_hops).between(0, 1))
        .groupBy("src", "dst", (src_hops + dst_hops).alias("distance"))
        .agg(F.sum("paths").alias("path_count"), F.min(route).alias("route"))
    )
    best_path = F.min(struct("distance", "path_count", "route")).alias("best")
    shortest_paths = stage(paths_by_length.groupBy("src", "dst").agg(best_path)).lookup
    return pairs.join(shortest_paths, ["src", "dst"]).select(*pairs.columns, "best.*")


def find_local_bridge_detours(graph: Graph) -> DataFrame:
    """Return ``(src, dst, detour)`` for each edge whose endpoints have no common neighbor.

    ``detour`` is the distance between the endpoints with that edge removed, or null if over four.
    """
    vertex_index = VertexIndex.of(graph)
    graph = vertex_index.graph
    wedges = stage(count_non_hub_wedges(graph)).frame
    candidate_arcs = wedges.where(col("adjacent") & (col("mutual") == 0)).select(
        "id", "neighbor"
    )
    candidate_edges = candidate_arcs.where(col("id") < col("neighbor")).toDF(
        "src", "dst"
    )

    uses_edge = equal_null("src_gate", "dst") | equal_null("dst_gate", "src")
    detour_paths = _find_bidirectional_paths(
        graph, candidate_edges, _build_half_paths(wedges)
    ).where(~uses_edge)
    detour = (col("src_hops") + col("dst_hops")).alias("detour")
    detour_lengths = detour_paths.select("src", "dst", detour)
    by_edge = candidate_edges.unionByName(
        detour_lengths, allowMissingColumns=True
    ).groupBy("src", "dst")
    bridges = by_edge.agg(F.min("detour").alias("detour")).where(
        ~col("detour").eqNullSafe(2)
    )
    decoded = vertex_index.restore(
        vertex_index.restore(bridges, "src", "dst"), "dst", "src"
    )
    return decoded.select(*sorted_endpoints(), "detour")


def _build_half_paths(wedges: DataFrame) -> DataFrame:
    """Convert each wedge to a group of ``paths`` walks of length ``hops`` from ``id`` to ``neighbor``.

    ``via`` is the smallest intermediate vertex. ``gate`` is the first hop if all walks in the group
    share it, otherwise null.
    """
    adjacent = col("adjacent")
    mutual = col("mutual")
    via = col("via")
    return wedges.select(
        "id",
        "neighbor",
        when(adjacent, 1).otherwise(2).alias("hops"),
        when(adjacent, 1).otherwise(mutual).alias("paths"),
        when(~adjacent, via).alias("via"),
        when(adjacent, col("neighbor")).when(mutual == 1, via).alias("gate"),
    )


def _find_bidirectional_paths(
    graph: Graph, pairs: DataFrame, half_paths: DataFrame
) -> DataFrame:
    """Return groups of walks from ``src`` to ``dst``, with the schema of ``_join_half_paths``.

    Half paths through a hub are never enumerated. Instead, the hub replaces the adjacent endpoint,
    and its intersection with the other side is computed once for all pairs that need it.
    """
    direct_paths = _join_half_paths(pairs, half_paths)
    if not graph.hubs:
        return direct_paths
    self_starts = graph.vertices.selectExpr("id", "id AS start", "false AS is_hub")
    starts = self_starts.unionByName(
        graph.hub_arcs.selectExpr("id", "hub AS start", "true AS is_hub")
    )
    expanded_pairs = pairs.toDF("src_end", "dst_end")
    for side in _ENDPOINT_COLUMNS:
        expanded_pairs = expanded_pairs.join(
            starts.toDF(f"{side}_end", side, f"{side}_is_hub"), f"{side}_end"
        )
    expanded_pairs = stage(
        expanded_pairs.where(col("src_is_hub") | col("dst_is_hub"))
    ).frame

    hub_pairs = expanded_pairs.drop("src_end", "dst_end").distinct()
    hub_path_lookup = stage(_find_paths_via_hubs(hub_pairs, half_paths)).lookup
    hub_paths = expanded_pairs.join(hub_path_lookup, hub_pairs.columns).drop(
        *hub_pairs.columns
    )
    return direct_paths.unionByName(
        hub_paths.withColumnsRenamed({"src_end": "src", "dst_end": "dst"})
    )


def _find_paths_via_hubs(hub_pairs: DataFrame, half_paths: DataFrame) -> DataFrame:
    """Aggregate walks per row of ``hub_pairs`` and ``(src_hops, dst_hops)`` combination.

    Each hub endpoint adds one hop, for the edge from the original endpoint to the hub.
    """
    walks = _join_half_paths(hub_pairs, half_paths)
    for side in _ENDPOINT_COLUMNS:
        is_hub = col(f"{side}_is_hub")
        hops_col = f"{side}_hops"
        first_hop_col = f"{side}_gate"
        walks = walks.where(~is_hub | (col(hops_col) == 1)).withColumns(
            {
                hops_col: col(hops_col) + is_hub.cast("int"),
                first_hop_col: when(is_hub, col(side)).otherwise(col(first_hop_col)),
            }
        )
    src_hub, dst_hub = (
        array(when(col(f"{side}_is_hub"), col(side))) for side in _ENDPOINT_COLUMNS
    )
    return walks.groupBy(*hub_pairs.columns, "src_hops", "dst_hops").agg(
        F.sum("paths").alias("paths"),
        F.min(array_compact(concat(src_hub, "between", dst_hub))).alias("between"),
        *[_single_value_or_null(f"{side}_gate") for side in _ENDPOINT_COLUMNS],
    )


def _join_half_paths(pairs: DataFrame, half_paths: DataFrame) -> DataFrame:
    """Return one row per pair and vertex at which the half paths from its two endpoints meet.

    Adds each half's hop count and first hop (``*_hops``, ``*_gate``), the number of ``paths``, and
    ``between``: the smallest sequence of intermediate vertices, including the meeting vertex.
    """
    src_half = col("at_src")
    dst_half = col("at_dst")
    return join_common_neighbors(pairs, half_paths).select(
        *pairs.columns,
        *[col(f"at_{side}.hops").alias(f"{side}_hops") for side in _ENDPOINT_COLUMNS],
        *[col(f"at_{side}.gate").alias(f"{side}_gate") for side in _ENDPOINT_COLUMNS],
        (src_half.paths * dst_half.paths).alias("paths"),
        array_compact(array(src_half.via, "neighbor", dst_half.via)).alias("between"),
    )


def _single_value_or_null(column: str) -> Column:
    """Aggregate ``column`` to its value if it is the same in all rows, otherwise to null."""
    all_equal = every(isnotnull(column)) & (F.min(column) == F.max(column))
    return when(all_equal, F.min(column)).alias(column)
