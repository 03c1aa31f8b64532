"""Data quality and skew checks that detect inputs that would break or slow down a search."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from hopspan.functions.pairs import explode_endpoints, has_both_endpoints
from hopspan.operators.edges import distinct_edges


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(id, degree)``: each vertex's number of distinct neighbors, excluding itself."""
    endpoints = distinct_edges(edges).select(
        explode_endpoints(), (col("src") != col("dst")).alias("proper")
    )
    return endpoints.groupBy("id").agg(count_if("proper").alias("degree"))


def profile_edges(edges: DataFrame) -> DataFrame:
    """Return a one-row summary of an edge table, with row counts by category and the vertex count.

    ``total_rows`` is the sum of ``null_end_rows``, ``loop_rows``, ``repeated_rows``,
    ``reversed_pairs`` and ``edges``.
    """
    src, dst, row_count, direction_count = (
        col(name) for name in ("src", "dst", "rows", "directions")
    )
    pairs = edges.groupBy(
        when(has_both_endpoints(), least(src, dst)).alias("src"),
        when(has_both_endpoints(), greatest(src, dst)).alias("dst"),
    ).agg(
        count("*").alias("rows"),
        (F.max(src < dst).cast("int") + F.max(src > dst).cast("int")).alias(
            "directions"
        ),
    )
    pair_metrics = {
        "total_rows": row_count,
        "null_end_rows": when(src.isNull(), row_count),
        "loop_rows": when(src == dst, row_count),
        "repeated_rows": when(src != dst, row_count - direction_count),
        "reversed_pairs": when(src != dst, direction_count - 1),
        "edges": when(src != dst, 1),
    }
    # Attribute each pair to its first endpoint, so one pass finds the vertices and sums the metrics.
    endpoints = pairs.select("*", posexplode(array(src, dst)).alias("end", "id"))
    per_vertex = endpoints.groupBy("id").agg(
        *[
            F.sum(when(col("end") == 0, value)).alias(name)
            for name, value in pair_metrics.items()
        ]
    )
    totals = [zeroifnull(F.sum(name)).alias(name) for name in pair_metrics]
    return per_vertex.agg(*totals, count("id").alias("vertices"))


def find_vertex_mismatches(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return ``(id, problem, neighbors)`` for the ids that a search over ``vertices`` would drop.

    ``problem`` is 'unlisted' for an edge endpoint missing from ``vertices``, or 'isolated' for a
    vertex with no edges.
    """
    listed_vertices = vertices.select("id", lit(True).alias("listed"))
    merged = (
        vertex_degrees(edges)
        .unionByName(listed_vertices, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.max("degree").alias("degree"), F.max("listed").alias("listed"))
    )
    problem = when(isnull("listed"), "unlisted").when(isnull("degree"), "isolated")
    return merged.select(
        "id", problem.alias("problem"), zeroifnull("degree").alias("neighbors")
    ).dropna(subset="problem")


def two_hop_cost_by_degree(edges: DataFrame) -> DataFrame:
    """Return the number of ``vertices`` of each degree and the ``two_hop_paths`` through them.

    ``path_share_from_here`` is the cumulative share of paths for this and all higher degrees. A
    graph with E edges has fewer than 2 * sqrt(E) + 1 distinct degrees, which bounds the size of
    the unpartitioned window.
    """
    degree = col("degree")
    histogram = vertex_degrees(edges).groupBy(degree).agg(count("*").alias("vertices"))
    costs = histogram.withColumn(
        "two_hop_paths", col("vertices") * degree * (degree - 1)
    )
    cumulative_paths = F.sum("two_hop_paths").over(Window.orderBy(degree.desc()))
    total_paths = F.sum("two_hop_paths").over(Window.partitionBy())
    return costs.withColumn(
        "path_share_from_here", try_divide(cumulative_paths, total_paths)
    )
