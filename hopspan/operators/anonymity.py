"""Measure structural anonymity: how many vertices have the same neighborhood structure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when, xxhash64

from hopspan.operators.graph import Graph
from hopspan.plans.skew import with_group_summary
from hopspan.plans.staging import stage


def anonymity_set_sizes(graph: Graph, levels: int) -> DataFrame:
    """Return ``(id, alike_1, ..., unique_at)`` with each vertex's anonymity set size per level.

    An anonymity set is a group of vertices with the same signature. The level 1 signature is the
    degree, and each later one is the multiset of the neighbors' signatures (Hay et al., 2008).
    Multisets are fingerprinted with two hash sums, which allow partial aggregation, so a hub's
    neighbors are never collected. ``unique_at`` is the first level with a set size of 1.
    """
    hashes = [xxhash64(lit(seed), "signature").cast("decimal(28)") for seed in range(2)]
    signatures = graph.degrees.toDF("id", "signature")
    level_sizes = []
    for level in range(1, levels + 1):
        if level > 1:
            messages_by_id = graph.send_and_keep(signatures).groupBy("id")
            hash_sums = [
                F.sum(when(col("sender") != col("id"), hash_col)) for hash_col in hashes
            ]
            signatures = stage(
                messages_by_id.agg(concat_ws(",", *hash_sums).alias("signature"))
            ).frame
        with_sizes = with_group_summary(signatures, "signature")
        level_sizes.append(
            with_sizes.select("id", "group_size", lit(level).alias("level"))
        )

    level, size = col("level"), col("group_size")
    size_cols = [
        F.max(when(level == n, size)).alias(f"alike_{n}") for n in range(1, levels + 1)
    ]
    unique_at = F.min(when(size == 1, level)).alias("unique_at")
    return (
        reduce(DataFrame.unionByName, level_sizes)
        .groupBy("id")
        .agg(*size_cols, unique_at)
    )
