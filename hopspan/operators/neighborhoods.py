"""K-hop neighborhoods and shortest-path distances for each vertex."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from hopspan.operators.components import deep_rings
from hopspan.operators.edges import induced_edges, normalize_edges, vertex_ids
from hopspan.operators.graph import Graph
from hopspan.operators.rings import (
    RingSearch,
    validate_max_hops,
    rings_to_lists,
    rings_to_maps,
    rings_to_pairs,
)
from hopspan.plans.staging import stage

# For k at or above this threshold, finding connected components first costs less than the
# BFS iterations it saves.
DEEP_SEARCH_HOPS = 8


def neighborhoods(
    edges: DataFrame, k: int, vertices: DataFrame | None = None, strict: bool = False
) -> DataFrame:
    """Return ``(id, friends, distances)``: each vertex with all others within ``k`` hops.

    ``edges`` holds undirected ``(src, dst)`` rows. Rows and ``friends`` are sorted by id as a
    string, and ``distances`` holds the shortest-path distance to each friend. Edges with a null
    endpoint are dropped, or raise an error if ``strict`` is set.

    If ``vertices`` is given, the search is restricted to the subgraph induced by those ids.
    Vertices that are isolated in that subgraph are omitted, unless ``k`` is 0.

    Each row holds an entire neighborhood. Use ``hop_distances`` if that is too large for one row.
    """
    graph = _build_search_graph(edges, k, vertices, strict)
    if k < DEEP_SEARCH_HOPS:
        return RingSearch(graph).lists(k)
    rings = stage(deep_rings(graph, k), size=zeroifnull(F.sum(size("members"))))
    return rings_to_lists(rings.frame, rings.metrics["size"])


def hop_distances(
    edges: DataFrame, k: int, vertices: DataFrame | None = None, strict: bool = False
) -> DataFrame:
    """Return ``(id, neighbor, distance)`` for every ordered pair within ``k`` hops.

    Includes self-pairs at distance 0. Takes the same arguments as ``neighborhoods``, but supports
    neighborhoods of any size.
    """
    graph = _build_search_graph(edges, k, vertices, strict)
    return rings_to_pairs(
        RingSearch(graph).rings(k) if k < DEEP_SEARCH_HOPS else deep_rings(graph, k)
    )


def neighborhood_maps(
    edges: DataFrame, k: int, vertices: DataFrame | None = None, strict: bool = False
) -> DataFrame:
    """Compute ``distance_maps(neighborhoods(...))`` directly from the search, avoiding a sort."""
    graph = _build_search_graph(edges, k, vertices, strict)
    return (
        RingSearch(graph).maps(k)
        if k < DEEP_SEARCH_HOPS
        else rings_to_maps(deep_rings(graph, k))
    )


def source_distances(edges: DataFrame, sources: DataFrame, k: int) -> DataFrame:
    """Compute only the rows of ``hop_distances`` whose ``id`` is in ``sources``."""
    return rings_to_pairs(RingSearch(Graph.from_edges(edges), sources).rings(k))


def neighbor_lists(distances: DataFrame) -> DataFrame:
    """Aggregate a pairwise distance table into the sorted list format of ``neighborhoods``.

    An id that has only a self-pair gets empty lists.
    """
    grouped = distances.repartitionByRange("id").groupBy("id")
    lists = grouped.agg(
        sort_array(_collect_non_self_entries()).alias("entries")
    ).sortWithinPartitions("id")
    return lists.select("id", "entries.friends", "entries.distances")


def distance_maps(distances: DataFrame) -> DataFrame:
    """Return ``(id, friends)``, where ``friends`` maps vertex to distance, including self at 0.

    ``distances`` is either neighbor lists or a flat table with one row per pair.
    """
    lists = distances
    if "neighbor" in distances.columns:
        lists = distances.groupBy("id").agg(
            _collect_non_self_entries().alias("entries")
        )
        lists = lists.select("id", "entries.friends", "entries.distances")
    map_keys = concat(array("id"), "friends")
    map_values = concat(array(lit(0).cast("smallint")), "distances")
    return lists.select("id", map_from_arrays(map_keys, map_values).alias("friends"))


def _collect_non_self_entries() -> Column:
    entry = struct(
        col("neighbor").alias("friends"),
        col("distance").cast("smallint").alias("distances"),
    )
    return collect_list(when(col("neighbor") != col("id"), entry))


def _build_search_graph(
    edges: DataFrame, k: int, vertices: DataFrame | None, strict: bool
) -> Graph:
    validate_max_hops(k)
    if vertices is None:
        return Graph.from_edges(edges, strict)
    if k == 0:
        self_loops = vertex_ids(vertices).selectExpr("id AS src", "id AS dst")
        return Graph.from_edges(self_loops)
    return Graph.from_edges(
        stage(induced_edges(normalize_edges(edges, strict), vertices)).frame
    )
