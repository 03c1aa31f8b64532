"""Neighbor set intersection for batches of vertex pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, zeroifnull

from hopspan.functions.pairs import explode_endpoints
from hopspan.plans.skew import HotKeys
from hopspan.plans.staging import stage

SET_SHARD_ROWS = 5000


def stage_endpoint_sets(pairs: DataFrame, neighbor_sets: DataFrame) -> DataFrame:
    """Stage the rows of ``neighbor_sets`` whose ``id`` is an endpoint in ``pairs``."""
    return stage(
        neighbor_sets.join(pairs.select(explode_endpoints()), "id", "left_semi")
    ).frame


def join_common_neighbors(pairs: DataFrame, neighbor_sets: DataFrame) -> DataFrame:
    """Return each row of ``pairs`` once per ``neighbor`` common to ``src`` and ``dst``.

    ``neighbor_sets`` is a materialized table ``(id, neighbor, ...)``. The remaining columns of the
    two matching rows are returned as the structs ``at_src`` and ``at_dst``. The smaller set of
    each pair probes the larger one, so the cost per pair is bounded by the smaller set.
    """
    payload = struct(
        *[name for name in neighbor_sets.columns if name not in ("id", "neighbor")]
    )
    entries = neighbor_sets.select("id", "neighbor", payload.alias("details"))
    set_sizes = stage(
        neighbor_sets.groupBy("id").count(), largest=zeroifnull(F.max("count"))
    )
    hot_keys = HotKeys(("id",))
    if set_sizes.metrics["largest"] > SET_SHARD_ROWS:
        hot_keys = HotKeys.find(
            set_sizes.frame, ["id"], SET_SHARD_ROWS, weight=col("count")
        )

    pairs_with_sizes = pairs
    for endpoint in ("src", "dst"):
        pairs_with_sizes = pairs_with_sizes.join(
            set_sizes.lookup.toDF(endpoint, f"{endpoint}_size"), endpoint
        )
    src_is_smaller = col("src_size") <= col("dst_size")
    keyed_pairs = pairs_with_sizes.select(
        *pairs.columns,
        when(src_is_smaller, col("src")).otherwise(col("dst")).alias("id"),
    )
    probe_is_src = col("id") == col("src")
    probes = hot_keys.spread_join(keyed_pairs, entries, "neighbor").withColumn(
        "other", when(probe_is_src, col("dst")).otherwise(col("src"))
    )
    targets = entries.toDF("other", "neighbor", "match").hint("merge")
    return probes.join(targets, ["other", "neighbor"]).select(
        *pairs.columns,
        "neighbor",
        when(probe_is_src, col("details")).otherwise(col("match")).alias("at_src"),
        when(probe_is_src, col("match")).otherwise(col("details")).alias("at_dst"),
    )
