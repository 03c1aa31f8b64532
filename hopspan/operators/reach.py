"""Exact neighborhood sums that avoid enumerating the pairs connected through hubs.

A hub with n neighbors puts n * n pairs within two hops. Whether two vertices are connected
through a hub depends only on their distances to the hubs. Vertices with the same hub distances
form an equivalence class, and sums are computed between classes. Only paths that avoid all hubs
are enumerated, regardless of the number of hubs. If no hub is heavy, the hubs connect so few
pairs that enumerating them is cheaper.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_overlap,
    col,
    collect_list,
    concat,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    unix_date,
    when,
    zip_with,
)

from hopspan.operators.graph import Graph
from hopspan.operators.numbering import VertexIndex
from hopspan.operators.overlay import overlaid_two_hop_reach
from hopspan.operators.rings import RingSearch, rings_to_pairs
from hopspan.plans.staging import stage

CLASS_SALT_BUCKETS = 16


def neighborhood_partial_sums(
    graph: Graph, k: int, facts: DataFrame | None = None, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return partial sums ``(id, distance, *group_cols, *value_cols)`` for the caller to aggregate.

    ``facts`` has an ``id``, the ``group_cols`` and any number of numeric value columns. Summing by
    id, distance and ``group_cols`` gives the totals over the vertices at exactly that distance, for
    distances 0 to ``k``. Individual partial sums may be negative. Without ``facts``, the only value
    column is ``vertices``, a vertex count.
    """
    if k < 2 or not graph.has_heavy_hubs:
        if facts is None and k > 2:
            return _count_ring_sizes(graph, k)
        return _ring_partial_sums(RingSearch(graph).rings(k), facts)

    search = RingSearch(graph, max_relay_degree=graph.busy_degree)
    search.advance_to(k)
    non_hub_sums = _ring_partial_sums(search.rings(k), facts)
    profiles = _build_hub_profiles(graph, k)
    if facts is None:
        profile_facts = profiles.withColumn("vertices", lit(1))
    else:
        profile_facts = profiles.join(facts, "id")
    value_cols = [
        name
        for name in non_hub_sums.columns
        if name not in ("id", "distance", *group_cols)
    ]
    hub_sums = _hub_class_partial_sums(
        profiles, profile_facts, k, group_cols, value_cols
    )
    corrections = _overlap_corrections(
        search.rings(k), profiles, profile_facts, group_cols, value_cols
    )
    return non_hub_sums.unionByName(hub_sums).unionByName(corrections)


def reach_by_hop(graph: Graph, k: int) -> DataFrame:
    """Return ``(id, at_1, ..., at_k)``: the number of vertices at each distance from each vertex."""
    counts = [
        F.sum(when(col("distance") == hop, col("vertices")).otherwise(0)).alias(
            f"at_{hop}"
        )
        for hop in range(1, k + 1)
    ]
    return neighborhood_partial_sums(graph, k).groupBy("id").agg(*counts)


def two_hop_reach(graph: Graph) -> DataFrame:
    """Return ``(id, neighbors, reach)``: the number of other vertices within one and two hops."""
    return reach_by_hop(graph, 2).select(
        "id", col("at_1").alias("neighbors"), (col("at_1") + col("at_2")).alias("reach")
    )


def two_hop_reach_by_date(edges: DataFrame, date_col: str) -> DataFrame:
    """Compute ``two_hop_reach`` for the graph of each date in ``date_col``, in a single search.

    Graphs that share most of their edges are merged into an overlay. Otherwise each id is prefixed
    with its date, so the search runs on the disjoint union of the graphs.
    """
    if (overlay_reach := overlaid_two_hop_reach(edges, date_col)) is not None:
        return overlay_reach
    date_prefix = unix_date(date_col).cast("string")
    endpoints = [
        concat(date_prefix, lit(":"), endpoint).alias(endpoint)
        for endpoint in ("src", "dst")
    ]
    id_parts = F.split("id", ":", 2)
    return two_hop_reach(Graph.from_edges(edges.select(*endpoints))).select(
        date_from_unix_date(id_parts[0].cast("int")).alias(date_col),
        id_parts[1].alias("id"),
        "neighbors",
        "reach",
    )


def _count_ring_sizes(graph: Graph, k: int) -> DataFrame:
    """Count ring members using integer-encoded ids, which are worth the overhead for ``k >= 3``."""
    vertex_index = VertexIndex.of(graph)
    neighbor_rings = RingSearch(vertex_index.graph).rings(k).where(col("distance") > 0)
    self_counts = graph.vertices.selectExpr("id", "0 AS distance", "1 AS vertices")
    return self_counts.unionByName(
        vertex_index.restore(_ring_partial_sums(neighbor_rings, None))
    )


def _ring_partial_sums(rings: DataFrame, facts: DataFrame | None) -> DataFrame:
    """Return ring sizes, or emit the ``facts`` of each ring's source vertex to its members.

    Emitting in this direction is valid because distance is symmetric.
    """
    if facts is None:
        return rings.select("id", "distance", size("members").alias("vertices"))
    fact_cols = [name for name in facts.columns if name != "id"]
    joined = rings.hint("merge").join(facts, "id")
    return joined.select(explode("members").alias("id"), "distance", *fact_cols)


def _build_hub_profiles(graph: Graph, k: int) -> DataFrame:
    """Return ``(id, asks, offers)`` for vertices near a hub, with two arrays per hop limit 2 to k.

    Each array holds sorted codes that identify a hub and a split of the hop limit between its two
    sides. Two vertices are connected through a hub within the limit if and only if the ``asks``
    array of one overlaps the ``offers`` array of the other.
    """
    hub_degrees = graph.degrees.where(col("degree") > graph.busy_degree)
    sorted_hubs = hub_degrees.orderBy(desc("degree"), "id")
    hubs = stage(
        sorted_hubs.select("id", (monotonically_increasing_id() * k).alias("code"))
    )
    rings = RingSearch(graph, hubs.lookup).rings(k - 1).join(hubs.lookup, "id")
    hub_distances = rings_to_pairs(rings.withColumn("id", col("code"))).toDF(
        "code", "id", "distance"
    )

    def collect_codes(radii: range) -> Column:
        codes_by_radius = [
            collect_list(when(col("distance") <= radius, col("code") + split))
            for split, radius in enumerate(radii)
        ]
        return sort_array(concat(*codes_by_radius))

    hop_limits = range(2, k + 1)
    query_codes = array(
        *[collect_codes(range(1, hop_limit)) for hop_limit in hop_limits]
    )
    target_codes = array(
        *[collect_codes(range(hop_limit - 1, 0, -1)) for hop_limit in hop_limits]
    )
    by_vertex = hub_distances.repartition(graph.partitions, "id").groupBy("id")
    return stage(
        by_vertex.agg(query_codes.alias("asks"), target_codes.alias("offers"))
    ).frame


def _overlap(codes: Column, others: Column) -> Column:
    return arrays_overlap(codes, others)


def _hub_class_partial_sums(
    profiles: DataFrame,
    profile_facts: DataFrame,
    k: int,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return partial sums at each distance, considering only paths through hubs.

    Each target (``offers``) is counted at the first code it shares with the query (``asks``), so
    targets can be grouped by the prefix before that code. Hubs are sorted by descending degree, so
    the many neighbors of the largest hubs fall into few classes.
    """
    sum_aggs = [F.sum(value_col).alias(value_col) for value_col in value_cols]
    targets = profile_facts.select(
        posexplode("offers").alias("slot", "codes"), *group_cols, *value_cols
    )
    target_classes = (
        targets.select("*", posexplode("codes").alias("place", "code"))
        .groupBy(
            "slot",
            "code",
            F.slice("codes", 1, col("place")).alias("earlier"),
            *group_cols,
        )
        .agg(*sum_aggs)
        .withColumn(
            "salt", pmod(F.hash("earlier", *group_cols), lit(CLASS_SALT_BUCKETS))
        )
    )
    queries = profiles.select("id", posexplode("asks").alias("slot", "codes"))
    query_classes = (
        queries.select("slot", "codes")
        .distinct()
        .withColumn("code", explode("codes"))
        .withColumn("salt", explode(sequence(lit(0), lit(CLASS_SALT_BUCKETS - 1))))
    )
    first_matches = query_classes.join(
        target_classes.hint("merge"), ["slot", "code", "salt"]
    ).where(~arrays_overlap("codes", "earlier"))
    class_sums = stage(
        first_matches.groupBy("slot", "codes", *group_cols).agg(*sum_aggs)
    )

    # Convert cumulative sums to per-distance sums: add each at its hop limit, subtract it at the next.
    cumulative_sums = queries.join(class_sums.lookup, ["slot", "codes"])
    with_offset = cumulative_sums.withColumn("later", explode(lit([0, 1])))
    sign = 1 - 2 * col("later")
    return with_offset.select(
        "id",
        (col("slot") + 2 + col("later")).alias("distance"),
        *group_cols,
        *[(sign * col(value_col)).alias(value_col) for value_col in value_cols],
    ).where(col("distance") <= k)


def _overlap_corrections(
    rings: DataFrame,
    profiles: DataFrame,
    profile_facts: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return negative partial sums for pairs counted on both a hub path and a non-hub path.

    The double count is canceled at the longer of the two distances.
    """
    rings_with_facts = rings.join(profile_facts, "id")
    pairs = rings_with_facts.select(
        explode("members").alias("id"), "distance", "offers", *group_cols, *value_cols
    )
    one_based_slot = array_position(zip_with("asks", "offers", _overlap), True).cast(
        "int"
    )
    return (
        pairs.join(profiles.select("id", "asks"), "id")
        .withColumn("through_hub", one_based_slot + 1)
        .where(col("through_hub") >= 2)
        .select(
            "id",
            greatest("distance", "through_hub").alias("distance"),
            *group_cols,
            *[(-col(value_col)).alias(value_col) for value_col in value_cols],
        )
    )
