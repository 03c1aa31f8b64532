"""Approximate neighborhood sizes for depths at which enumerating pairs is infeasible.

Each vertex stores a HyperLogLog sketch of the vertices within h hops, and each iteration merges
its neighbors' sketches into it (Boldi, Rosa and Vigna, 2011). The cost per hop is linear in the
edge count regardless of degree skew, and 2^p registers give a relative error of about
1.04 / sqrt(2^p). Vertex blocks exchange only the registers that increased in the previous hop.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    element_at,
    greatest,
    least,
    lit,
    posexplode,
    xxhash64,
    zeroifnull,
)

from hopspan.functions.block_kernels import merge_sketches, start_sketches
from hopspan.operators.blocks import Blocks
from hopspan.operators.components import component_labels
from hopspan.operators.graph import Graph
from hopspan.plans.iteration import iterate
from hopspan.plans.staging import measure

DEFAULT_PRECISION = 11
REGISTERS_PER_BLOCK = 80 << 20


def estimate_reach(
    graph: Graph, k: int, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Estimate the number of other vertices within 1, 2, ..., ``k`` hops of each vertex.

    Returns ``(id, reach)``, where ``reach`` is a non-decreasing array whose first element is exact.
    """
    if k < 1:
        raise ValueError(f"reach is estimated for at least one hop, got {k}")
    if not 4 <= precision <= 21:
        raise ValueError(f"the precision must be between 4 and 21, got {precision}")
    blocks = Blocks.of(graph, REGISTERS_PER_BLOCK >> precision)
    hashes = blocks.seeds(blocks.vertices.select("number", xxhash64("id")))
    initial_state = blocks.step(start_sketches, hashes, precision=precision)
    run_hop = partial(blocks.step, merge_sketches, precision=precision)
    sizes = blocks.tallies(run_hop(iterate(initial_state, run_hop, k - 1), last=True))
    reach = aggregate(
        F.slice("tally", 2, k - 1),
        array(col("degree").cast("double")),
        lambda acc, size: array_append(acc, greatest(size - 1, element_at(acc, -1))),
    )
    return sizes.select("id", reach.alias("reach"))


def explode_reach(reach: DataFrame) -> DataFrame:
    """Explode the result of ``estimate_reach`` into one ``(id, k, reach)`` row per hop limit."""
    exploded = reach.select("id", posexplode("reach").alias("index", "reach"))
    return exploded.select("id", (col("index") + 1).alias("k"), "reach")


def hop_plot(graph: Graph, k: int, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Estimate the number of ordered pairs (``pairs_within``) for each hop limit up to ``k``.

    ``share_within`` is their fraction of all connected pairs, which are counted exactly from the
    connected component sizes.
    """
    size = col("count").cast("double")
    component_sizes = component_labels(graph.edges).groupBy("label").count()
    total_pairs = measure(component_sizes, pairs=zeroifnull(F.sum(size * (size - 1))))[
        "pairs"
    ]
    hop_limits = graph.spark.range(1, k + 1, numPartitions=1).select(
        col("id").cast("int").alias("k")
    )
    reach_by_hop = explode_reach(estimate_reach(graph, k, precision))
    pairs_within = least(zeroifnull(F.sum("reach")), lit(total_pairs))
    return (
        reach_by_hop.unionByName(hop_limits, allowMissingColumns=True)
        .groupBy("k")
        .agg(
            pairs_within.alias("pairs_within"),
            (pairs_within / max(total_pairs, 1)).alias("share_within"),
        )
    )


def estimate_harmonic_centrality(
    graph: Graph, k: int, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Return ``(id, harmonic)``, the estimated sum of 1 / distance to vertices within ``k`` hops."""
    reach = col("reach")
    harmonic = sum(((reach[i] - reach[i - 1]) / (i + 1) for i in range(1, k)), reach[0])
    return estimate_reach(graph, k, precision).select("id", harmonic.alias("harmonic"))
