"""Distances from selected landmark vertices to all others, using bit-parallel BFS.

Up to 64 landmarks share one search as bits of a mask, so each hop sends one row per edge no matter
how many landmarks reach it. Each such batch is a *lane*; additional lanes run in parallel.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    col,
    count_if,
    expr,
    floor,
    lit,
    pmod,
    posexplode,
    row_number,
    xxhash64,
    zeroifnull,
    zip_with,
)

from hopspan.functions.bits import MASK_BITS, single_bit_mask
from hopspan.functions.pairs import explode_endpoints
from hopspan.operators.graph import Graph
from hopspan.plans.skew import HotKeys, find_hot_lookup_keys
from hopspan.plans.staging import stage

STAGING_INTERVAL_HOPS = 4


@dataclass(frozen=True)
class Landmarks:
    """Landmark vertices of ``graph``, assigned to ``slots (id, lane, bit)``; ``bit < width``."""

    graph: Graph
    slots: DataFrame
    width: int

    @classmethod
    def among(cls, graph: Graph, ids: DataFrame) -> Landmarks:
        """Create landmarks from the vertices in ``ids``, using as many lanes as needed."""
        selected = stage(graph.vertices_in(ids))
        num_buckets = max(1, math.ceil(selected.rows / MASK_BITS))
        bucket = pmod(xxhash64("id"), lit(num_buckets))
        position = row_number().over(Window.partitionBy(bucket).orderBy("id")) - 1
        lane = floor(position / MASK_BITS) * num_buckets + bucket
        slots = selected.frame.select(
            "id", lane.alias("lane"), (position % MASK_BITS).alias("bit")
        )
        return cls(graph, slots, max(1, min(selected.rows, MASK_BITS)))

    @classmethod
    def listed(cls, graph: Graph, ids: list[str] | list[int]) -> Landmarks:
        """Create a single lane of landmarks in which ``ids[i]`` is assigned bit ``i``."""
        id_array = lit(ids).cast(f"array<{dict(graph.pages.dtypes)['id']}>")
        indexed_ids = posexplode(id_array).alias("bit", "id")
        assignments = graph.spark.range(1, numPartitions=1).select(indexed_ids)
        slots = assignments.select("id", lit(0).alias("lane"), "bit")
        return cls(graph, slots, max(1, len(ids)))

    def waves(self, k: int | None = None) -> DataFrame:
        """Return the BFS frontiers as ``(id, lane, distance, mask)``.

        ``mask`` holds the landmarks exactly ``distance`` hops from the vertex. The search stops
        after ``k`` hops or when the frontier is empty. Each staged plan chains several hops, with
        one column per hop.
        """
        seeds = self.slots.select(
            "id", "lane", single_bit_mask(col("bit")).alias("mask")
        )
        frontiers = [seeds.withColumn("distance", lit(0))]
        state = seeds.select("id", "lane", lit(0).cast("long"), "mask")
        depth = 0
        while k is None or depth < k:
            state = state.toDF("id", "lane", "wave_0", "wave_1")
            hops = (
                STAGING_INTERVAL_HOPS
                if k is None
                else min(STAGING_INTERVAL_HOPS, k - depth)
            )
            for _ in range(hops):
                state = self._add_wave(state)
            previous_col, current_col = state.columns[-2:]
            staged = stage(state, moving=count_if(col(current_col) != 0))
            hop_masks = posexplode(array(*state.columns[-hops:])).alias(
                "distance", "mask"
            )
            reached = staged.frame.select("id", "lane", hop_masks).where(
                col("mask") != 0
            )
            frontiers.append(
                reached.withColumn("distance", col("distance") + depth + 1)
            )
            if not staged.metrics["moving"]:
                break
            active = staged.frame.where(
                (col(previous_col) != 0) | (col(current_col) != 0)
            )
            state = active.select("id", "lane", previous_col, current_col)
            depth = depth + hops
        return reduce(DataFrame.unionByName, frontiers)

    def vectors(
        self, k: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return staged distance vectors ``(id, lane, hops)``.

        ``hops[bit]`` is the distance to that bit's landmark, or null if it was not reached.
        ``among`` restricts the result to the vertices whose ``id`` it contains.
        """
        frontiers = (
            self.waves(k)
            if among is None
            else self.waves(k).join(among, "id", "left_semi")
        )
        distances = [
            expr(f"min(if(getbit(mask, {bit}) = 1, distance, null))")
            for bit in self._bits
        ]
        return stage(
            frontiers.groupBy("id", "lane").agg(array(*distances).alias("hops"))
        ).frame

    def trees(self) -> DataFrame:
        """Return each landmark's shortest-path tree as ``(landmark, id, distance, next_hop)``.

        ``next_hop`` is the smallest neighbor id one hop closer to the landmark, and is null for
        the landmark itself.
        """
        messages = self.graph.send(self.vectors())
        nearest_aggs = [
            expr(f"min(struct(hops[{bit}] AS hops, sender))") for bit in self._bits
        ]
        nearest = messages.groupBy("id", "lane").agg(
            array(*nearest_aggs).alias("nearest")
        )
        next_hops = nearest.select(
            "id", "lane", posexplode("nearest").alias("bit", "step")
        )
        with_landmarks = next_hops.join(
            self.slots.withColumnRenamed("id", "landmark"), ["lane", "bit"]
        )
        tree_edges = with_landmarks.where(
            col("step.hops").isNotNull() & (col("id") != col("landmark"))
        )
        roots = self.slots.select(
            col("id").alias("landmark"), "id", lit(0).alias("distance")
        )
        return tree_edges.selectExpr(
            "landmark", "id", "step.hops + 1 AS distance", "step.sender AS next_hop"
        ).unionByName(roots, allowMissingColumns=True)

    @property
    def _bits(self) -> range:
        return range(self.width)

    def _add_wave(self, state: DataFrame) -> DataFrame:
        """Append the next frontier column: neighbors' masks, minus the vertex's last two masks."""
        frontier_cols = state.columns[2:]
        previous_col, current_col = frontier_cols[-2:]
        local_masks = {
            name: f"bit_or(if(id = sender, {name}, 0))" for name in frontier_cols
        }
        next_mask = f"bit_or({current_col}) & ~({local_masks[previous_col]} | {local_masks[current_col]})"
        messages = self.graph.send_and_keep(state, send_if=expr(f"{current_col} != 0"))
        merged = messages.groupBy("id", "lane").agg(
            *map(expr, [*local_masks.values(), next_mask])
        )
        return merged.toDF("id", "lane", *frontier_cols, f"wave_{len(frontier_cols)}")


def landmark_degree_threshold(graph: Graph) -> int:
    """Return the degree above which a vertex is cheaper to use as a landmark than to traverse.

    Traversing a vertex can produce rows quadratic in its degree, while a full lane of landmarks
    costs one pass over the edges. There is no limit on how many vertices qualify.
    """
    return max(graph.busy_degree, math.isqrt(graph.arc_count // MASK_BITS))


def shortest_via_landmark(src_hops: Column, dst_hops: Column) -> Column:
    """Return the shortest walk length between two vertices via a landmark, or null if none."""
    return array_min(zip_with(src_hops, dst_hops, lambda x, y: x + y))


def with_endpoint_vectors(
    pairs: DataFrame, vectors: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Left join ``src_hops`` and ``dst_hops``, with one row per lane that reaches ``src``."""
    src_vectors, dst_vectors = (
        vectors.toDF(endpoint, "lane", f"{endpoint}_hops")
        for endpoint in ("src", "dst")
    )
    with_src_hops = hot_keys.named("src").look_up(pairs, src_vectors, spread_by="dst")
    return hot_keys.named("dst").look_up(
        with_src_hops, dst_vectors, spread_by="src", also_on=["lane"]
    )


def distance_bounds(landmarks: Landmarks, pairs: DataFrame, key_col: str) -> DataFrame:
    """Bound the distance of each pair using the triangle inequality, with no hop limit.

    Returns, per ``key_col``, the number of ``landmarks`` connected to both endpoints,
    ``lower_bound`` and ``upper_bound``. Both bounds are null if there is no such landmark.
    """
    src_hops = col("src_hops")
    dst_hops = col("dst_hops")
    abs_diffs = array_compact(zip_with(src_hops, dst_hops, lambda x, y: F.abs(x - y)))
    endpoints = pairs.select(explode_endpoints())
    return (
        with_endpoint_vectors(
            pairs,
            landmarks.vectors(among=endpoints.distinct()),
            find_hot_lookup_keys(endpoints),
        )
        .select(
            key_col,
            abs_diffs.alias("gaps"),
            shortest_via_landmark(src_hops, dst_hops).alias("via"),
        )
        .groupBy(key_col)
        .agg(
            zeroifnull(F.sum(array_size("gaps"))).cast("int").alias("landmarks"),
            F.max(array_max("gaps")).alias("lower_bound"),
            F.min("via").alias("upper_bound"),
        )
    )
