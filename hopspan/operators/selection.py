"""Vertex selection based on k-hop neighborhood coverage."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    count_if,
    desc,
    isnull,
    lit,
    struct,
    xxhash64,
)

from hopspan.functions.bits import MASK_BITS, explode_bits, masks_overlap
from hopspan.operators.graph import Graph, is_local_copy
from hopspan.operators.landmarks import Landmarks
from hopspan.operators.propagation import find_nearest_source
from hopspan.operators.reach import neighborhood_partial_sums
from hopspan.plans.iteration import iterate
from hopspan.plans.staging import stage

SHORTLIST = MASK_BITS - 1
PICK_SCHEMA = "pick_no int, id string, newly_covered bigint, total_covered bigint"


def greedy_max_coverage(graph: Graph, k: int, max_picks: int) -> DataFrame:
    """Pick the vertex with the most uncovered vertices within ``k`` hops, up to ``max_picks`` times.

    Ties are broken by smallest id. Returns ``(pick_no, id, newly_covered, total_covered)``.
    """
    rows, total_covered = [], 0
    for pick_no, (vertex, gain) in enumerate(
        islice(_iter_greedy_picks(graph, k), max_picks), start=1
    ):
        total_covered += gain
        rows.append((pick_no, vertex, gain, total_covered))
    return graph.spark.createDataFrame(rows, PICK_SCHEMA)


def independent_set_clusters(graph: Graph, k: int) -> DataFrame:
    """Assign each vertex to its nearest center within ``k`` hops, as ``(id, center, distance)``.

    No two centers are within ``k`` hops of each other. In each round, an uncovered vertex becomes a
    center if it has the smallest hash among the uncovered vertices within ``k`` hops (Luby, 1986).
    The algorithm converges in a few rounds and is deterministic for a given edge set.
    """

    def propagate_min_priority(state: DataFrame) -> DataFrame:
        return (
            graph.send_and_keep(state)
            .groupBy("id")
            .agg(F.min("ticket").alias("ticket"))
        )

    def expand_coverage(state: DataFrame) -> DataFrame:
        grouped_messages = graph.send_and_keep(state).groupBy("id")
        return grouped_messages.agg(
            bool_or(is_local_copy() & col("center")).alias("center")
        )

    uncovered, center_dfs = graph.vertices, []
    while True:
        priorities = uncovered.withColumn("ticket", struct(xxhash64("id"), "id"))
        new_centers = iterate(priorities, propagate_min_priority, k).where(
            col("ticket.id") == col("id")
        )
        covered = iterate(
            new_centers.select("id", lit(True).alias("center")), expand_coverage, k
        )
        staged_coverage = stage(
            uncovered.join(covered, "id", "left"), left=count_if(isnull("center"))
        )
        center_dfs.append(staged_coverage.frame.where("center"))
        if not staged_coverage.metrics["left"]:
            break
        uncovered = staged_coverage.frame.where(isnull("center")).select("id")
    clusters = find_nearest_source(graph, reduce(DataFrame.unionByName, center_dfs), k)
    return clusters.select("id", col("nearest").alias("center"), "distance")


def _iter_greedy_picks(graph: Graph, k: int) -> Iterator[tuple[str, int]]:
    """Yield the exact greedy sequence of ``(vertex, gain)`` until every vertex is covered.

    Marginal gains never increase, so the best shortlisted vertex is the global best as long as it
    outranks the last computed gain of the top vertex outside the shortlist. Once it no longer
    does, all gains are recomputed.
    """
    uncovered = staged_uncovered = None
    while True:
        partial_sums = neighborhood_partial_sums(graph, k, uncovered)
        gains = (
            partial_sums.groupBy("id")
            .agg(F.sum("vertices").alias("gain"))
            .where(col("gain") > 0)
        )
        top_rows = gains.orderBy(desc("gain"), "id").limit(SHORTLIST + 1).collect()
        if not top_rows:
            return
        shortlist = [row.id for row in top_rows[:SHORTLIST]]
        cutoff_key = (
            (-top_rows[-1].gain, top_rows[-1].id)
            if len(top_rows) > SHORTLIST
            else (0, "")
        )

        if uncovered is None:
            uncovered = graph.vertices.withColumn("vertices", lit(1))
        frontiers = Landmarks.listed(graph, shortlist).waves(k)
        coverage_masks = frontiers.groupBy("id").agg(bit_or("mask").alias("mask"))
        mask_counts = stage(
            uncovered.join(coverage_masks, "id").groupBy("mask").count()
        ).frame
        picked_mask = 0
        while True:
            remaining = mask_counts.where(~masks_overlap(col("mask"), lit(picked_mask)))
            gains_by_bit = explode_bits(remaining).groupBy("bit").sum("count").collect()
            best = min(
                ((-gain, shortlist[bit], bit) for bit, gain in gains_by_bit),
                default=None,
            )
            if best is None or best > cutoff_key:
                break
            picked_mask |= 1 << best[2]
            yield best[1], -best[0]
        covered = coverage_masks.where(masks_overlap(col("mask"), lit(picked_mask)))
        previous_staged = staged_uncovered
        staged_uncovered = stage(uncovered.join(covered, "id", "left_anti"))
        uncovered = staged_uncovered.frame
        if previous_staged:
            previous_staged.release()
