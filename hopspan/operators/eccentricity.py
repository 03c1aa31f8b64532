"""All-pairs distance statistics within each component, with no hop limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size, try_divide, zeroifnull

from hopspan.operators.components import deep_rings, graph_components
from hopspan.operators.graph import Graph
from hopspan.plans.skew import LookupTable
from hopspan.plans.staging import stage


def eccentricities(graph: Graph) -> DataFrame:
    """Return ``(id, reach, eccentricity, closeness, radius, diameter)`` for every vertex."""
    components = graph_components(graph)
    distance = col("distance")
    ring_size = size("members").cast("long")
    by_vertex = (
        deep_rings(graph, components=components).where(ring_size > 0).groupBy("id")
    )
    reach = F.sum(ring_size) - 1
    vertex_stats = by_vertex.agg(
        reach.alias("reach"),
        F.max(distance).alias("eccentricity"),
        zeroifnull(try_divide(reach, F.sum(ring_size * distance))).alias("closeness"),
    )
    with_component = stage(vertex_stats.join(components.frame, "id")).frame
    component_stats = with_component.groupBy("component").agg(
        F.min("eccentricity").alias("radius"), F.max("eccentricity").alias("diameter")
    )
    component_lookup = LookupTable.of(
        stage(component_stats), with_component.select("component")
    )
    joined = component_lookup.join(with_component, "component", spread_by="id")
    return joined.select(*vertex_stats.columns, "radius", "diameter")


def pairs_by_distance(graph: Graph) -> DataFrame:
    """Count unordered ``pairs`` per distance, with cumulative ``pairs_within`` and ``share_within``.

    The unpartitioned windows only process one row per distance.
    """
    rings = deep_rings(graph).where((col("distance") > 0) & (size("members") > 0))
    unordered_pairs = expr("sum(size(members)) div 2").alias("pairs")
    cumulative_pairs = F.sum("pairs").over(Window.orderBy("distance"))
    cumulative_share = cumulative_pairs / F.sum("pairs").over(Window.partitionBy())
    histogram = rings.groupBy("distance").agg(unordered_pairs)
    return histogram.withColumns(
        {"pairs_within": cumulative_pairs, "share_within": cumulative_share}
    )
