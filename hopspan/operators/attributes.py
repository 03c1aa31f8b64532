"""Aggregate account attributes over each vertex's neighborhood.

``members`` is the vertex table. Rows with the same id are assumed to be exact duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    lit,
    size,
    try_divide,
    zeroifnull,
)

from hopspan.operators.graph import Graph
from hopspan.operators.numbering import VertexIndex, assign_row_numbers
from hopspan.operators.reach import neighborhood_partial_sums, two_hop_reach
from hopspan.operators.rings import RingSearch
from hopspan.plans.ranking import top_n_per_group
from hopspan.plans.skew import LookupTable
from hopspan.plans.staging import stage


def attribute_profile(graph: Graph, members: DataFrame, k: int) -> DataFrame:
    """Compute attribute counts and means over the other vertices within ``k`` hops of each vertex."""
    profiles = members.select(
        "id", "home_area", "account_status", "birth_year"
    ).distinct()
    measures = {
        "reach": lit(1),
        "known_members": col("member"),
        "closed_members": (col("account_status") == "closed").cast("int"),
        "years": col("birth_year").isNotNull().cast("int"),
        "year_total": col("birth_year").cast("long"),
    }
    vertex_measures = graph.vertices.join(
        profiles.withColumn("member", lit(1)), "id", "left"
    ).select(
        "id",
        "home_area",
        *[zeroifnull(value).alias(name) for name, value in measures.items()],
    )
    is_neighbor = (col("distance") > 0).cast("int")
    by_area = (
        neighborhood_partial_sums(graph, k, vertex_measures, ["home_area"])
        .groupBy("id", "home_area")
        .agg(*[F.sum(is_neighbor * col(name)).alias(name) for name in measures])
    )
    return by_area.groupBy("id").agg(
        *[
            F.sum(name).alias(name)
            for name in ("reach", "known_members", "closed_members")
        ],
        count_if(col("home_area").isNotNull() & (by_area["reach"] > 0)).alias("areas"),
        try_divide(F.sum("year_total"), F.sum("years")).alias("mean_birth_year"),
    )


def mixing_by_distance(
    graph: Graph, members: DataFrame, attribute: str, k: int
) -> DataFrame:
    """Count ordered ``pairs`` and matching pairs (``alike``) by ``attribute`` value and distance.

    Only pairs where both vertices have the attribute are counted, grouped by the first's value.
    """
    by_id = members.select("id", attribute).dropna().repartition("id").groupBy("id")
    value_sets = by_id.agg(collect_set(attribute).alias("values"))
    staged_sets = stage(value_sets, several=count_if(size("values") > 1))
    values = staged_sets.frame.select("id", explode("values").alias(attribute))
    if not graph.hubs and not staged_sets.metrics["several"]:
        pair_counts = _mixing_in_rings(graph, values.toDF("id", "value"), k)
        return pair_counts.withColumnRenamed("value", attribute)
    partial_sums = neighborhood_partial_sums(
        graph, k, values.withColumn("pairs", lit(1)), [attribute]
    )
    partner_values = values.toDF("id", "partner_value")
    is_match = (col(attribute) == col("partner_value")).cast("int")
    return (
        partial_sums.where(col("distance") > 0)
        .join(partner_values, "id")
        .withColumn("alike", is_match * col("pairs"))
        .groupBy(attribute, "distance")
        .agg(F.sum("pairs").alias("pairs"), F.sum("alike").alias("alike"))
        .where(col("pairs") > 0)
    )


def suggested_interests(
    graph: Graph, members: DataFrame, k: int, top_n: int
) -> DataFrame:
    """Return ``(id, rank_no, interest, score)`` for the ``top_n`` interests each vertex lacks.

    An interest's score is the sum of 1 / distance over other vertices within ``k`` hops that have it.
    """
    interests = (
        members.select("id", explode("interests").alias("interest")).dropna().distinct()
    )
    partial_sums = neighborhood_partial_sums(
        graph, k, interests.withColumn("holders", lit(1)), ["interest"]
    )
    scored = partial_sums.groupBy("id", "interest").agg(
        F.sum(try_divide("holders", "distance")).alias("score"),
        F.min("distance").alias("nearest"),
    )
    candidates = scored.where((col("nearest") > 0) & (col("score") > 0))
    ranked = top_n_per_group(candidates, "id", [desc("score"), "interest"], top_n)
    return ranked.select("id", "rank_no", "interest", "score")


def top_members_by_reach(
    graph: Graph, members: DataFrame, attribute: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` members by two-hop reach for each value of ``attribute``."""
    values = members.select("id", attribute).dropna().distinct()
    with_reach = values.join(two_hop_reach(graph), "id", "left").fillna({"reach": 0})
    ranked = top_n_per_group(with_reach, attribute, [desc("reach"), "id"], top_n)
    return ranked.select(attribute, "rank_no", "id", "reach")


def _mixing_in_rings(graph: Graph, values: DataFrame, k: int) -> DataFrame:
    """Compute ``mixing_by_distance`` when rings can be materialized and ids have at most one value.

    Each vertex's dictionary-encoded value is packed into its numeric id, so rings can be counted
    in place without joining their members to ``values``.
    """
    codes = assign_row_numbers(stage(values.select("value").distinct()).frame)
    null_code = codes.metrics["bound"]
    radix = codes.metrics["bound"] + 1
    encoded = LookupTable.of(codes, values.select("value")).join(
        values, "value", spread_by="id"
    )
    vertices = assign_row_numbers(graph.vertices).frame.join(
        encoded.selectExpr("string(id) AS id", "number AS code"), "id", "left"
    )
    packed_id = col("number").cast("long") * radix + coalesce("code", lit(null_code))
    vertex_index = VertexIndex.of(
        graph, stage(vertices.select("id", packed_id.alias("number"))).frame
    )

    rings = (
        RingSearch(vertex_index.graph).rings(k).withColumn("number", col("id") % radix)
    )
    members_with_value = F.filter("members", lambda member: member % radix != null_code)
    matching_members = F.filter(
        "members", lambda member: member % radix == col("number")
    )
    return (
        rings.where((col("distance") > 0) & (col("number") != null_code))
        .groupBy("number", "distance")
        .agg(
            F.sum(size(members_with_value)).alias("pairs"),
            F.sum(size(matching_members)).alias("alike"),
        )
        .where(col("pairs") > 0)
        .join(codes.lookup, "number")
        .select("value", "distance", "pairs", "alike")
    )
