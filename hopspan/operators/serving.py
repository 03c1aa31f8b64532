"""Neighborhood tables with bounded row sizes, for loading into serving stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from hopspan.operators.graph import Graph
from hopspan.plans.ranking import with_position_in_group, top_n_per_group
from hopspan.plans.staging import stage


def nearest_vertices(graph: Graph, count: int, k: int) -> DataFrame:
    """Return each vertex's ``count`` nearest vertices as ``(id, rank_no, neighbor, distance)``.

    Vertices within ``k`` hops are ranked by distance, then by id. The result is exact although only
    the ``count + 1`` smallest neighbors of each vertex are traversed: any later neighbor has at
    least ``count`` other vertices ranked before it. Only vertices with fewer than ``count`` results
    keep searching, so none collects more than ``count`` adjacency lists.
    """
    smallest_neighbors = stage(_get_smallest_neighbors(graph, count + 1)).frame
    first_ring = F.slice("head", 1, count if k > 0 else 0)
    state = smallest_neighbors.select("id", array(first_ring).alias("rings"))
    for _ in range(k - 1):
        state = _append_next_ring(graph, state, smallest_neighbors, count)
    entries = transform(
        "rings",
        lambda ring, index: transform(
            ring,
            lambda vertex: struct(
                vertex.alias("neighbor"), (index + 1).alias("distance")
            ),
        ),
    )
    ranked = state.select("id", posexplode(flatten(entries)).alias("index", "entry"))
    return ranked.select("id", (col("index") + 1).alias("rank_no"), "entry.*")


def paginate_adjacency(graph: Graph, page_size: int) -> DataFrame:
    """Split sorted adjacency lists into pages of ``page_size``, as ``(id, page_no, friends, total)``."""
    non_hub_adjacency = graph.without_hubs().pages
    last_page = greatest(ceil(col("degree") / page_size) - 1, lit(0)).cast("int")
    pages = non_hub_adjacency.withColumn(
        "page_no", explode(sequence(lit(0), last_page))
    ).select(
        "id",
        "page_no",
        F.slice(
            sort_array("neighbors"), col("page_no") * page_size + 1, page_size
        ).alias("friends"),
        col("degree").alias("total"),
    )
    if not graph.hubs:
        return pages
    hub_arcs = graph.hub_arcs.toDF("friend", "id", "total")
    numbered = with_position_in_group(hub_arcs, "id", "friend", graph.partitions)
    page_no = floor(col("position") / page_size).cast("int").alias("page_no")
    friends = sort_array(collect_list("friend")).alias("friends")
    return pages.unionByName(numbered.groupBy("id", page_no, "total").agg(friends))


def _get_smallest_neighbors(graph: Graph, count: int) -> DataFrame:
    """Return each vertex's ``count`` smallest neighbor ids in ascending order, as ``(id, head)``."""
    smallest_per_page = graph.pages.select(
        "id", _smallest_n(col("neighbors"), count).alias("head")
    )
    hub_rows, non_hub_rows = graph.hubs.split(smallest_per_page)
    candidates = hub_rows.select("id", explode("head").alias("vertex"))
    smallest_per_hub = top_n_per_group(candidates, "id", ["vertex"], count)
    return non_hub_rows.unionByName(
        smallest_per_hub.groupBy("id").agg(
            sort_array(collect_list("vertex")).alias("head")
        )
    )


def _append_next_ring(
    graph: Graph, state: DataFrame, smallest_neighbors: DataFrame, count: int
) -> DataFrame:
    """Append the next ring to each row's ``rings``, truncated to ``count`` vertices in total."""
    visited = flatten("rings")
    remaining_slots = count - size(visited)
    frontier = element_at("rings", -1)
    # A finished row looks up only its own id, which keeps the row without adding new vertices.
    lookup_ids = when((remaining_slots > 0) & (size(frontier) > 0), frontier).otherwise(
        array("id")
    )
    lookups = state.select("id", "rings", posexplode(lookup_ids)).toDF(
        "owner", "rings", "index", "id"
    )
    lookups = lookups.withColumn("rings", when(col("index") == 0, col("rings")))
    aggregated = (
        graph.hubs.scatter(lookups, "owner")
        .join(graph.hubs.replicate(smallest_neighbors), ["id", "shard"], "left")
        .repartition(graph.partitions, "owner")
        .groupBy(col("owner").alias("id"))
        .agg(
            collect_list("rings")[0].alias("rings"), collect_list("head").alias("heads")
        )
    )
    unvisited = array_except(flatten("heads"), array_append(visited, col("id")))
    return aggregated.select(
        "id",
        array_append("rings", _smallest_n(unvisited, remaining_slots)).alias("rings"),
    )


def _smallest_n(values: Column, count: Column | int) -> Column:
    return F.slice(sort_array(values), 1, count)
