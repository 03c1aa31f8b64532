"""A two-hop label index that answers exact distance queries from a few rows per vertex.

Every vertex stores its distance to a set of *centers*, such that each connected pair shares a
center on one of its shortest paths (Akiba, Iwata and Yoshida, 2013). Vertices are ranked by degree,
and the center of a pair is the highest-ranked vertex on its shortest paths. The index is small when
most long paths pass through hubs, and otherwise approaches the size of the full distance table.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    desc,
    first,
    lit,
    posexplode,
    xxhash64,
)

from hopspan.operators.graph import Graph
from hopspan.operators.intersections import stage_endpoint_sets, join_common_neighbors
from hopspan.operators.landmarks import Landmarks, shortest_via_landmark
from hopspan.operators.numbering import VertexIndex, assign_row_numbers
from hopspan.plans.partitioning import held_in_place, choose_num_partitions
from hopspan.plans.skew import HotKeys
from hopspan.plans.staging import stage

DEFAULT_NUM_LANDMARKS = 16

_LABEL_COLUMNS = ("id", "center", "distance")
# Approximate size of one message, including its center's landmark distances, in ordinary rows.
_ROWS_PER_MESSAGE = 6


def build_labels(graph: Graph, num_landmarks: int = DEFAULT_NUM_LANDMARKS) -> DataFrame:
    """Build the label index as ``(id, center, distance)`` rows.

    The highest-ranked vertices (at most 64) are landmarks and get a full BFS. All other vertices
    then run a parallel BFS through lower-ranked vertices, pruned wherever a path via a landmark
    is at least as short.
    """
    top_vertices = graph.degrees.orderBy(desc("degree"), "id").limit(num_landmarks)
    landmark_ids = [row.id for row in top_vertices.collect()]
    ranked = assign_row_numbers(
        graph.degrees, [desc("degree"), xxhash64("id"), col("id")]
    )
    vertex_index = VertexIndex.of(graph, ranked.frame.drop("degree"))
    rank_by_id = dict(vertex_index.table.where(col("id").isin(landmark_ids)).collect())
    landmark_ranks = [rank_by_id[vertex] for vertex in landmark_ids]
    num_partitions = choose_num_partitions(
        graph.spark, graph.arc_count * _ROWS_PER_MESSAGE
    )
    with held_in_place(
        vertex_index.graph.pages, num_partitions, *graph.hubs.placement
    ) as pages:
        indexed_graph = replace(vertex_index.graph, pages=pages)
        vectors = Landmarks.listed(indexed_graph, landmark_ranks).vectors().drop("lane")
        local_labels = _build_local_labels(
            indexed_graph, vectors, landmark_ranks, num_partitions
        )
    restored_labels = vertex_index.restore(
        vertex_index.restore(local_labels, "center", spread_by="id")
    )
    return _build_landmark_labels(
        stage(vertex_index.restore(vectors)).frame, landmark_ids
    ).unionByName(restored_labels)


def lookup_label_distances(labels: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the exact ``distance`` of each ``(src, dst)`` pair, or null if it is not connected."""
    label_sets = stage_endpoint_sets(
        pairs, labels.withColumnRenamed("center", "neighbor")
    )
    common_centers = join_common_neighbors(
        pairs.select("src", "dst").distinct(), label_sets
    )
    path_length = col("at_src.distance") + col("at_dst.distance")
    distances = stage(
        common_centers.groupBy("src", "dst").agg(F.min(path_length).alias("distance"))
    )
    return pairs.join(distances.lookup, ["src", "dst"], "left").select(
        *pairs.columns, "distance"
    )


def _build_landmark_labels(vectors: DataFrame, landmark_ids: list[str]) -> DataFrame:
    """Label vertices with each landmark, unless a higher-ranked one is on a shortest path to it."""
    index = (
        array_position(lit(landmark_ids).cast("array<string>"), col("id")).cast("int")
        - 1
    )
    landmark_vectors = vectors.where(col("id").isin(landmark_ids)).select(
        "id", index, F.slice("hops", 1, index)
    )
    landmarks = broadcast(landmark_vectors.toDF("center", "index", "to_higher"))
    candidates = vectors.select(
        "id", "hops", posexplode("hops").alias("index", "distance")
    ).dropna()
    distance_via_higher = shortest_via_landmark(col("hops"), col("to_higher"))
    labels = candidates.join(landmarks, "index").where(
        ~distance_via_higher.eqNullSafe(col("distance"))
    )
    return labels.select("id", "center", "distance")


def _build_local_labels(
    graph: Graph, vectors: DataFrame, landmark_ranks: list[int], num_partitions: int
) -> DataFrame:
    """Build the labels with non-landmark centers, for a graph whose vertex ids are ranks.

    Each message carries its center's landmark distances, which are used to prune the search.
    """
    not_landmark = ~col("id").isin(landmark_ranks)
    vertex_vectors = stage(
        graph.vertices.where(not_landmark).join(vectors, "id", "left")
    ).frame
    # Landmarks receive no messages, so skew handling is only needed if some hub is not a landmark.
    hubs = (
        graph.hubs
        if graph.hubs and graph.hubs.table.rows > len(landmark_ranks)
        else HotKeys(("id",))
    )

    seeds = vertex_vectors.selectExpr(
        "id", "id AS center", "hops AS center_hops", "0 AS distance"
    )
    center_hops = first("center_hops", ignorenulls=True).alias("center_hops")
    distance_via_landmark = shortest_via_landmark(col("hops"), col("center_hops"))
    levels, partition_keys = [seeds], hubs.placement
    with held_in_place(
        hubs.replicate(vertex_vectors), num_partitions, *partition_keys
    ) as receivers:
        for hop in count(1):
            messages = graph.send(levels[-1]).where(
                not_landmark & (col("id") > col("center"))
            )
            candidates = messages.withColumn("distance", lit(hop)).select(
                *seeds.columns
            )
            for visited in levels[1:][-2:]:
                candidates = candidates.unionByName(
                    visited.select(*_LABEL_COLUMNS), allowMissingColumns=True
                )
            grouped = (
                hubs.scatter(candidates, "center")
                .repartition(num_partitions, *partition_keys)
                .groupBy(*partition_keys, "center")
            )
            level = stage(
                grouped.agg(center_hops, F.min("distance").alias("distance"))
                .where(col("distance") == hop)
                .join(receivers, partition_keys)
                .where(coalesce(distance_via_landmark > col("distance"), lit(True)))
                .select(*seeds.columns),
                codec="zstd",
            )
            if not level.rows:
                return reduce(DataFrame.unionByName, levels).select(*_LABEL_COLUMNS)
            levels.append(level.frame)
