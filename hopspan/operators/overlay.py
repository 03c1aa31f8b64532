"""Merge per-date graphs into one overlay graph in which each edge has a bitmask of its dates.

A walk exists on the dates common to all its edges, so a single search covers every date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    array_prepend,
    bit_or,
    col,
    collect_list,
    collect_set,
    count,
    date_from_unix_date,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    unix_date,
    xxhash64,
)

from hopspan.functions.bits import MASK_BITS, single_bit_mask
from hopspan.functions.pairs import explode_both_directions, sorted_endpoints
from hopspan.operators.graph import (
    has_no_heavy_hubs,
    all_ids_packable,
    pack_ids,
    unpack_ids,
)
from hopspan.plans.partitioning import choose_num_partitions
from hopspan.plans.staging import measure, stage

MIN_DATES_PER_EDGE = 1.5


def overlaid_two_hop_reach(edges: DataFrame, date_col: str) -> DataFrame | None:
    """Return ``(date_col, id, neighbors, reach)`` for the graph of each date in ``date_col``.

    Returns None if an overlay is unsuitable: there are too many dates for the bitmask, the dates
    share too few edges, or the merged graph has heavy hubs.
    """
    endpoints = [col(endpoint).cast("string") for endpoint in ("src", "dst")]
    valid_edges = edges.select(unix_date(date_col).alias("day"), *endpoints).dropna()
    dated_edges = valid_edges.select("day", *sorted_endpoints())
    epoch_days, num_dated_edges, num_distinct_edges = dated_edges.agg(
        sort_array(collect_set("day")),
        approx_count_distinct(xxhash64("day", "src", "dst")),
        approx_count_distinct(xxhash64("src", "dst")),
    ).first()
    # The walk count is quadratic in degree, so the average edge must occur on more than this many
    # dates for the overlay to be cheaper.
    break_even_dates = max(MIN_DATES_PER_EDGE, len(epoch_days) ** 0.5)
    if (
        len(epoch_days) > MASK_BITS
        or num_dated_edges <= break_even_dates * num_distinct_edges
    ):
        return None

    date_bit = single_bit_mask(array_position(lit(epoch_days), col("day")) - 1)
    masked_edges = stage(
        dated_edges.groupBy("src", "dst").agg(bit_or(date_bit).alias("mask")),
        codec="zstd",
    )
    arcs = masked_edges.frame.select(
        explode_both_directions().alias("id", "neighbor"), "mask"
    )
    stats = measure(
        arcs.groupBy("id").agg(count("*").alias("degree")),
        mild=has_no_heavy_hubs(),
        plain=all_ids_packable(),
        walks=F.sum(F.pow("degree", 2) + col("degree")),
    )
    if not stats["mild"]:
        return None

    num_partitions = choose_num_partitions(edges.sparkSession, int(stats["walks"]))
    return _count_reach_by_date(
        _build_pair_date_masks(arcs, stats["plain"], num_partitions),
        epoch_days,
        date_col,
    )


def _build_pair_date_masks(
    arcs: DataFrame, ids_packable: bool, num_partitions: int
) -> DataFrame:
    """Return ``(id, other, near, reached)``: date bitmasks for pairs within one and two hops."""
    entries = collect_list(struct("neighbor", "mask")).alias("entries")
    pages = arcs.repartition(num_partitions, "id").groupBy("id").agg(entries)
    # Prepend each vertex to its own adjacency list, with all date bits set.
    messages = pages.select(
        "entries",
        pack_ids(array_prepend("entries.neighbor", col("id")), ids_packable).alias(
            "others"
        ),
        expr("array_prepend(entries.mask, -1L)").alias("masks"),
    ).select(inline("entries").alias("id", "mask"), "others", "masks")
    exploded_ids = posexplode(unpack_ids(col("others"), ids_packable)).alias(
        "place", "other"
    )
    walks = messages.repartition(num_partitions, "id").select(
        "id", "mask", "masks", exploded_ids
    )
    return walks.groupBy("id", "other").agg(
        expr("bit_or(if(place = 0, mask, 0)) AS near"),
        expr("bit_or(mask & masks[place]) AS reached"),
    )


def _count_reach_by_date(
    pairs: DataFrame, epoch_days: list[int], date_col: str
) -> DataFrame:
    daily_aggs = [
        struct(
            lit(epoch_day).alias("day"),
            expr(f"getbit(bit_or(near), {bit}) = 1 AS present"),
            expr(f"count_if(id != other AND getbit(near, {bit}) = 1) AS neighbors"),
            expr(f"count_if(id != other AND getbit(reached, {bit}) = 1) AS reach"),
        )
        for bit, epoch_day in enumerate(epoch_days)
    ]
    vertex_counts = pairs.groupBy("id").agg(array(*daily_aggs).alias("figures"))
    daily_counts = vertex_counts.select("id", inline("figures")).where("present")
    return daily_counts.select(
        date_from_unix_date("day").alias(date_col), "id", "neighbors", "reach"
    )
