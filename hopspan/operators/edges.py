"""Operators on edge list DataFrames with ``(src, dst)`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    flatten,
    raise_error,
    sort_array,
    when,
)

from hopspan.functions.pairs import (
    explode_both_directions,
    explode_endpoints,
    has_both_endpoints,
    sorted_endpoints,
)
from hopspan.plans.skew import LookupTable, salted_join
from hopspan.plans.staging import stage


def normalize_edges(edges: DataFrame, strict: bool = False) -> DataFrame:
    """Select both endpoints as strings. Drop rows with a null endpoint, or fail if ``strict``."""
    endpoints = edges.select(col("src").cast("string"), col("dst").cast("string"))
    if not strict:
        return endpoints.where(has_both_endpoints())
    return endpoints.withColumns(
        {
            name: coalesce(name, raise_error(f"edge with a null {name}"))
            for name in endpoints.columns
        }
    )


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in one scan, keeping duplicates, self-loops and nulls."""
    return edges.select(explode_both_directions())


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, with the smaller id first. Self-loops are kept."""
    return normalize_edges(edges).select(*sorted_endpoints()).distinct()


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct endpoints as ``id``, ignoring edges with a null endpoint."""
    return normalize_edges(edges).select(explode_endpoints()).distinct()


def vertex_ids(vertices: DataFrame) -> DataFrame:
    """Return the distinct non-null ``id`` values of a vertex table, cast to strings."""
    return vertices.select(col("id").cast("string")).dropna().distinct()


def induced_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the edges that have both endpoints in ``vertices``."""
    return _filter_by_endpoints(edges, vertices, "left_semi")


def edges_excluding_vertices(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the edges that have neither endpoint in ``vertices``."""
    return _filter_by_endpoints(edges, vertices, "left_anti")


def reciprocal_edges(directed_edges: DataFrame) -> DataFrame:
    """Return one edge for each pair of distinct ids that are linked in both directions."""
    is_ascending = (col("src") < col("dst")).alias("ascending")
    return (
        directed_edges.where(col("src") != col("dst"))
        .select(*sorted_endpoints(), is_ascending)
        .groupBy("src", "dst")
        .agg((F.min("ascending") != F.max("ascending")).alias("mutual"))
        .where("mutual")
        .select("src", "dst")
    )


def cooccurrence_edges(memberships: DataFrame) -> DataFrame:
    """Return an edge, smaller id first, for each pair of distinct ids in the same ``group``.

    An edge is emitted once per shared group. The self-join is salted to handle large groups.
    """
    deduplicated = stage(memberships.select("group", "id").dropna().distinct()).frame
    left = deduplicated.toDF("group", "src")
    right = deduplicated.toDF("group", "dst")
    joined = salted_join(left, right, ["group"], spread_by="dst")
    return joined.where(col("src") < col("dst")).select("src", "dst")


def collect_neighbor_values(
    vertices: DataFrame, edges: DataFrame, value_col: str
) -> DataFrame:
    """Return ``(id, values)`` with the sorted non-null ``value_col`` of each vertex's neighbors.

    ``vertices`` must have one value per id, and only edges with both endpoints in it are used. Each
    edge contributes in both directions, so duplicate edges produce duplicate values. Messages are
    pre-aggregated by value, so a hub receives one row per distinct value rather than one per edge.
    """
    vertex_values = stage(
        vertices.select("id", col(value_col).alias("value")).distinct()
    )
    directed_edges = undirected_edges(edges).toDF("receiver", "id")
    messages = LookupTable.of(vertex_values, directed_edges.select("id")).join(
        directed_edges, "id", "receiver", how="inner"
    )
    value_counts = messages.groupBy(col("receiver").alias("id"), "value").count()
    repeated_values = when(
        col("value").isNotNull(), array_repeat("value", col("count").cast("int"))
    )
    neighbor_values = value_counts.groupBy("id").agg(
        sort_array(flatten(collect_list(repeated_values))).alias("values")
    )
    return neighbor_values.join(vertex_values.frame.select("id"), "id")


def _filter_by_endpoints(edges: DataFrame, vertices: DataFrame, how: str) -> DataFrame:
    ids = stage(vertices.select(col("id").cast("string")).dropna())
    id_lookup = LookupTable.of(ids, edges.select(explode_endpoints()))
    filtered_by_src = id_lookup.join(edges, "src", spread_by="dst", how=how)
    return id_lookup.join(filtered_by_src, "dst", spread_by="src", how=how).select(
        *edges.columns
    )
