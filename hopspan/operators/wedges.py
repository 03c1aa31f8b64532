"""Count common neighbors (wedges) for vertex pairs two hops apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
)

from hopspan.operators.graph import Graph
from hopspan.plans.ranking import with_position_in_group, top_n_per_group
from hopspan.plans.staging import stage


def count_non_hub_wedges(graph: Graph, owners: DataFrame | None = None) -> DataFrame:
    """Return ``(id, neighbor, adjacent, mutual, via)`` for pairs within two hops, not via hubs.

    ``mutual`` counts the common non-hub neighbors, and ``via`` is the smallest of their ids.
    If given, ``owners`` filters the ``id`` side.
    """
    lists = _gather_neighbor_lists(graph)
    return _count_wedges(
        graph, lists if owners is None else lists.join(owners, "id", "left_semi")
    )


def suggest_friends(graph: Graph, top_n: int) -> DataFrame:
    """Find each vertex's ``top_n`` candidates two hops away, ranked by common neighbor count.

    Returns ``(id, rank_no, candidate, mutual_friends, via)``. Ties go to the smallest candidate id.
    """
    pairs = (
        _find_top_candidates(graph, top_n)
        if graph.hubs
        else count_non_hub_wedges(graph)
    )
    non_adjacent = pairs.where(~col("adjacent"))
    suggestions = top_n_per_group(
        non_adjacent, "id", [desc("mutual"), "neighbor"], top_n
    )
    return suggestions.select(
        "id", "rank_no", "neighbor", "mutual", "via"
    ).withColumnsRenamed({"neighbor": "candidate", "mutual": "mutual_friends"})


def _find_top_candidates(graph: Graph, top_n: int) -> DataFrame:
    """Compute exact wedge counts for all pairs that can rank in a vertex's ``top_n``.

    A vertex's largest adjacent hub is not fully expanded. Candidates reachable only through that
    hub all have one mutual friend, so only the smallest ids can rank. It is enough to take
    ``top_n`` of them, plus one for the vertex itself and one for each of its neighbors.
    """
    hub_arcs = graph.hub_arcs
    largest = hub_arcs.groupBy("id").agg(
        F.max(struct("hub_degree", "hub"))["hub"].alias("hub")
    )
    largest_hubs = stage(largest.join(graph.degrees, "id")).frame

    other_hubs = hub_arcs.join(largest_hubs, ["id", "hub"], "left_anti").select(
        "id", "hub"
    )
    via_other_hubs = graph.with_pages(other_hubs.toDF("owner", "id")).select(
        col("owner").alias("id"),
        col("id").alias("via"),
        col("neighbors").alias("listed"),
    )
    ranked = with_position_in_group(
        hub_arcs.select("hub", "id"), "hub", "id", graph.partitions
    )
    via_largest_hub = (
        largest_hubs.withColumn(
            "position", explode(sequence(lit(0), col("degree") + top_n))
        )
        .join(ranked.withColumnRenamed("id", "neighbor"), ["hub", "position"])
        .select("id", array("neighbor").alias("listed"))
    )
    via_hubs = via_other_hubs.unionByName(via_largest_hub, allowMissingColumns=True)
    lists = _gather_neighbor_lists(graph).unionByName(
        via_hubs.withColumn("own", lit(False))
    )
    pairs = _count_wedges(graph, lists)

    neighbor_hubs = hub_arcs.selectExpr("id AS neighbor", "hub", "hub AS shared_hub")
    joined = pairs.join(largest_hubs, "id", "left").join(
        neighbor_hubs, ["neighbor", "hub"], "left"
    )
    shared_hub = col("shared_hub")
    return joined.withColumns(
        {
            "mutual": col("mutual") + shared_hub.isNotNull().cast("int"),
            "via": least("via", shared_hub),
        }
    )


def _gather_neighbor_lists(graph: Graph) -> DataFrame:
    """Return each vertex's pages and those of its non-hub neighbors as ``(id, via, own, listed)``."""
    non_hub_pages = graph.without_hubs().pages
    two_hop = non_hub_pages.selectExpr(
        "explode(neighbors) AS id", "id AS via", "false AS own", "neighbors"
    )
    one_hop = graph.pages.selectExpr("id", "null AS via", "true AS own", "neighbors")
    return two_hop.unionByName(one_hop).withColumnRenamed("neighbors", "listed")


def _count_wedges(graph: Graph, lists: DataFrame) -> DataFrame:
    if not graph.hubs:
        # Without hubs each vertex receives few lists, so shuffle them before exploding into pairs.
        lists = lists.repartition(graph.partitions_for_walks(2), "id")
    return (
        lists.select("id", "via", "own", explode("listed").alias("neighbor"))
        .where(col("id") != col("neighbor"))
        .groupBy("id", "neighbor")
        .agg(
            bool_or("own").alias("adjacent"),
            count("via").alias("mutual"),
            F.min("via").alias("via"),
        )
    )
