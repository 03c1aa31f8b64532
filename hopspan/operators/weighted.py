"""Cost-bounded shortest paths for edges with small integer weights."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hopspan.functions.pairs import explode_both_directions
from hopspan.plans.skew import FAN_OUT_SHARD_ROWS, HotKeys
from hopspan.plans.staging import stage


def weighted_shortest_paths(edges: DataFrame, max_cost: int) -> DataFrame:
    """Return ``(id, neighbor, cost, hops)`` for ordered pairs connected within ``max_cost``.

    ``edges`` lists each undirected edge ``(src, dst)`` once, with a ``cost`` of 1 or more. ``hops``
    is the minimum edge count among the cheapest paths. Pairs are settled in order of increasing
    cost, and a path is joined only to edges that bring it to exactly the current cost, so paths
    over ``max_cost`` are never generated.
    """
    non_loops = edges.where(col("src") != col("dst")).withColumnRenamed("cost", "step")
    arcs = stage(
        non_loops.select(explode_both_directions().alias("via", "neighbor"), "step")
    ).frame
    hot_keys = HotKeys.find(arcs, ["via", "step"], FAN_OUT_SHARD_ROWS)
    direct = arcs.selectExpr("via AS id", "neighbor", "int(step) AS cost", "1 AS hops")
    levels = [direct.where(col("cost") == min(max_cost, 1))]
    for cost in range(2, max_cost + 1):
        settled = reduce(DataFrame.unionByName, levels)
        prefixes = settled.selectExpr(
            "id", "neighbor AS via", f"{cost} - cost AS step", "hops"
        )
        extended = hot_keys.spread_join(prefixes, arcs, "neighbor").where(
            col("id") != col("neighbor")
        )
        candidates = extended.selectExpr(
            "id", "neighbor", f"{cost} AS cost", "hops + 1 AS hops"
        )
        paths = settled.unionByName(direct.where(col("cost") == cost)).unionByName(
            candidates
        )
        shortest = paths.groupBy("id", "neighbor").agg(
            *[F.min(c).alias(c) for c in ("cost", "hops")]
        )
        levels.append(stage(shortest.where(col("cost") == cost)).frame)
    return reduce(DataFrame.unionByName, levels)
