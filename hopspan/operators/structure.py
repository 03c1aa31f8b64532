"""Local graph structure: link prediction, clustering, identical neighbor sets and ego networks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    ln,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from hopspan.functions.pairs import explode_endpoints
from hopspan.operators.graph import Graph
from hopspan.operators.intersections import stage_endpoint_sets, join_common_neighbors
from hopspan.operators.rings import RingSearch, rings_to_pairs
from hopspan.operators.separation import with_endpoint_degrees
from hopspan.plans.skew import find_hot_lookup_keys, salted_join, with_group_summary
from hopspan.plans.staging import stage


def with_link_prediction_scores(graph: Graph, pairs: DataFrame) -> DataFrame:
    """Add ``mutual``, ``jaccard`` and ``rarity_score`` to ``pairs``, dropping self-pairs.

    ``rarity_score`` is the Adamic-Adar index: a common neighbor of degree d adds 1 / ln(d).
    """
    pairs = pairs.where(col("src") != col("dst"))
    adjacency = graph.pages.select(
        explode("neighbors").alias("id"), col("id").alias("neighbor"), "degree"
    )
    common = join_common_neighbors(
        pairs.select("src", "dst").distinct(), stage_endpoint_sets(pairs, adjacency)
    )
    overlaps = common.groupBy("src", "dst").agg(
        count("*").alias("mutual"), F.sum(1 / ln("at_src.degree")).alias("rarity_score")
    )
    with_degrees = with_endpoint_degrees(
        graph, pairs, find_hot_lookup_keys(pairs.select(explode_endpoints()))
    )
    joined = with_degrees.join(stage(overlaps).lookup, ["src", "dst"], "left")
    union_size = col("src_degree") + col("dst_degree") - col("mutual")
    return joined.select(
        *pairs.columns,
        zeroifnull("mutual").alias("mutual"),
        zeroifnull(col("mutual") / union_size).alias("jaccard"),
        zeroifnull("rarity_score").alias("rarity_score"),
    )


def local_clustering_coefficients(graph: Graph) -> DataFrame:
    """Return ``(id, neighbors, triangles, coefficient)`` for every vertex.

    Each edge is oriented toward its higher-degree endpoint. This bounds the out-degree by sqrt(2E),
    with hubs having the lowest, and finds each triangle once, at its lowest-ranked vertex.
    """
    endpoint = struct("degree", "id")
    arcs = graph.pages.select("id", "degree", explode("neighbors").alias("neighbor"))
    oriented = arcs.groupBy(least("id", "neighbor"), greatest("id", "neighbor")).agg(
        F.min(endpoint)["id"].alias("id"), F.max(endpoint)["id"].alias("later")
    )
    by_source = oriented.repartition(graph.partitions, "id").groupBy("id")
    successors = stage(by_source.agg(collect_list("later").alias("later"))).frame

    candidate_arcs = successors.where(size("later") > 1).select(
        "id", "later", explode("later")
    )
    wedges = graph.hubs.scatter(
        candidate_arcs.toDF("first", "after_first", "id"), "first"
    ).join(graph.hubs.replicate(successors).hint("merge"), ["id", "shard"])
    triangles = wedges.select(
        "first", "id", explode(array_intersect("after_first", "later"))
    )
    triangle_vertices = triangles.select(explode(array(*triangles.columns)).alias("id"))
    counts = (
        graph.degrees.unionByName(triangle_vertices, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max("degree").alias("neighbors"),
            count_if(isnull("degree")).alias("triangles"),
        )
    )
    max_triangles = col("neighbors") / 2 * (col("neighbors") - 1)
    coefficient = when(max_triangles > 0, col("triangles") / max_triangles).otherwise(
        0.0
    )
    return counts.withColumn("coefficient", coefficient)


def group_by_identical_neighbors(graph: Graph, min_degree: int) -> DataFrame:
    """Return ``(id, group_id, group_size, neighbors)`` for vertices with identical neighbor sets.

    Equal sets are split into equal pages, so they are compared by the SHA-256 of their page digests.
    """
    pages = graph.pages.where(col("degree") >= min_degree)
    hub_pages, non_hub_digests = graph.hubs.split(
        pages.select("id", "degree", _hash_sorted_array("neighbors"))
    )
    hub_digests = hub_pages.groupBy("id", "degree").agg(
        _hash_sorted_array(collect_list("digest"))
    )
    grouped = with_group_summary(non_hub_digests.unionByName(hub_digests), "digest")
    return (
        grouped.where(col("group_size") > 1)
        .select("id", "least_id", "group_size", "degree")
        .toDF("id", "group_id", "group_size", "neighbors")
    )


def ego_networks(graph: Graph, centers: DataFrame, k: int) -> DataFrame:
    """Return ``(center, src, dst, src_distance, dst_distance)`` for each ``k``-hop ego network.

    Edges between a hub and a non-hub are generated from the non-hub endpoint, so a hub on the
    boundary of many ego networks fans out only along its edges to other hubs.
    """
    pairs = rings_to_pairs(RingSearch(graph, centers).rings(k)).toDF(
        "center", "id", "distance"
    )
    flagged = graph.hubs.tag(pairs).select(
        *pairs.columns, isnotnull("key_load").alias("is_hub")
    )
    members = stage(flagged).frame
    senders = members.toDF("center", "id", "sender_distance", "from_hub")
    candidates = graph.without_hubs().send(senders).drop("degree")
    if graph.hubs:
        hub_to_hub_arcs = stage(
            graph.hubs.split(graph.hub_arcs)[0].select("id", "hub")
        ).frame
        hub_candidates = salted_join(
            senders.where("from_hub"), hub_to_hub_arcs, ["id"], spread_by="hub"
        )
        candidates = candidates.unionByName(
            hub_candidates.withColumnsRenamed({"id": "sender", "hub": "id"})
        )
    else:
        candidates = candidates.where(col("sender") < col("id"))

    ego_edges = candidates.join(members, ["center", "id"]).where(
        "sender < id OR (is_hub AND NOT from_hub)"
    )
    sender = struct(col("sender").alias("id"), col("sender_distance").alias("distance"))
    src, dst = (func(sender, struct("id", "distance")) for func in (least, greatest))
    return ego_edges.select("center", src.id, dst.id, src.distance, dst.distance).toDF(
        "center", "src", "dst", "src_distance", "dst_distance"
    )


def _hash_sorted_array(values: Column | str) -> Column:
    return sha2(to_json(sort_array(values)), 256).alias("digest")
