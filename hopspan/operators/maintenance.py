"""Incrementally maintain a stored distance table so that it always matches a full rebuild."""

from __future__ import annotations

import warnings
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_union,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnull,
    lit,
    posexplode,
    when,
)

from hopspan.functions.pairs import explode_both_directions, sorted_endpoints
from hopspan.operators.edges import distinct_edges, vertex_ids
from hopspan.operators.neighborhoods import hop_distances
from hopspan.plans.partitioning import choose_num_partitions
from hopspan.plans.skew import HotKeys
from hopspan.plans.staging import StagedTable, stage
from hopspan.sources.stored import KeyedTable

DISTANCE_SCHEMA = "id string, neighbor string, distance int"
HUB_SHARD_ROWS = 1000

_PAIR_KEY = ["id", "neighbor"]
# Assumed fan-out per arc, used to size partitions.
_WALKS_PER_ARC = 16


class DistanceTable:
    """A table of all ordered pairs of distinct vertices within ``k`` hops, stored at ``path``.

    The rows at distance 1 are the graph's edges, so an update needs only the edge changes as
    input. Each update is committed atomically, and a no-op update writes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, k: int) -> None:
        if k < 1:
            raise ValueError(f"a maintained table needs at least one hop, got {k}")
        self._k = k
        self._table = KeyedTable(
            spark, path, DISTANCE_SCHEMA, tuple(_PAIR_KEY), gather_parts=False
        )

    def read(self) -> DataFrame:
        """Return the current ``(id, neighbor, distance)`` rows."""
        return self._table.read()

    def initialize(self, edges: DataFrame) -> None:
        """Write the distances for ``edges`` as version 0, unless the table already exists."""
        if not self._table.versions():
            self._table.replace(
                hop_distances(edges, self._k).where(col("distance") > 0)
            )

    def apply(self, edge_updates: DataFrame, version: int | None = None) -> DataFrame:
        """Insert or delete each edge ``(src, dst)`` according to its ``present`` flag.

        Each edge must appear only once in ``edge_updates``. Returns the changed rows as
        ``(id, neighbor, old_distance, new_distance)``.
        """
        return self._update(edge_updates, version, compact=False)

    def add_edges(self, edges: DataFrame) -> DataFrame:
        """Add ``(src, dst)`` rows to the graph and return the changed rows."""
        return self.apply(distinct_edges(edges).withColumn("present", lit(True)))

    def purge(self, vertices: DataFrame) -> DataFrame:
        """Remove ``vertices`` and their edges, and erase their ids from the table's files.

        The table is compacted and its superseded versions are expired. Versions written by an
        earlier run are listed in a warning; they retain the ids until the table's owner deletes
        them.

        Returns pair counts for each remaining vertex within ``k`` hops of a purged one: ``erased``
        (pairs with a purged vertex), ``cut_off`` (other pairs no longer within ``k`` hops) and
        ``remaining``.
        """
        purged_ids = stage(vertex_ids(vertices)).lookup
        arcs = self._table.read(matching=purged_ids, where=col("distance") == 1)
        incident_edges = distinct_edges(
            arcs.select("id", "neighbor").toDF("src", "dst")
        )
        changes = self._update(
            incident_edges.withColumn("present", lit(False)), None, compact=True
        )
        if stale_paths := self._table.expire():
            warnings.warn(
                f"delete these folders to finish the purge: {', '.join(stale_paths)}",
                stacklevel=2,
            )

        deleted_pairs = changes.where(isnull("new_distance")).join(
            purged_ids, "id", "left_anti"
        )
        flagged_pairs = deleted_pairs.join(
            purged_ids.toDF("purged"), col("neighbor") == col("purged"), "left"
        )
        deleted_counts = flagged_pairs.groupBy("id").agg(
            count("purged").alias("erased"), count_if(isnull("purged")).alias("cut_off")
        )
        remaining_counts = self.read().groupBy("id").agg(count("*").alias("remaining"))
        return deleted_counts.join(remaining_counts, "id", "left").fillna(
            {"remaining": 0}
        )

    def _update(
        self, edge_updates: DataFrame, version: int | None, compact: bool
    ) -> DataFrame:
        changes = stage(
            compute_distance_changes(self._table, edge_updates, self._k), codec="zstd"
        )
        if changes.rows or (compact and self._table.has_deltas()):
            new_distance = col("new_distance")
            delta = changes.frame.select(
                "id",
                "neighbor",
                new_distance.alias("distance"),
                new_distance.isNull().alias("deleted"),
            )
            self._table.apply(delta, version, compact)
        return changes.frame


def compute_distance_changes(
    table: KeyedTable, edge_updates: DataFrame, k: int
) -> DataFrame:
    """Return the pairs in a ``k``-hop distance table whose distance ``edge_updates`` changes.

    Only the rows of vertices near the updated edges are read, staged and compared. Insert-only
    batches can only shorten distances, which narrows the search further.
    """
    non_loop_updates = edge_updates.where(col("src") != col("dst"))
    arc_updates = stage(
        non_loop_updates.select(explode_both_directions().alias(*_PAIR_KEY), "present"),
        removals=count_if(~col("present")),
    )
    old_distance = col("old_distance")
    new_distance = col("new_distance")
    if arc_updates.metrics["removals"] and k == 2:
        return _aggregate_pair_changes(_two_hop_changes(table, arc_updates), lit(True))
    if arc_updates.metrics["removals"]:
        old_rows, walks = _recompute_affected_walks(table, arc_updates, k)
        is_changed = ~old_distance.eqNullSafe(new_distance)
    else:
        walks = stage(
            _find_walks_via_added_edges(table, arc_updates, k), codec="zstd"
        ).frame
        old_rows = table.read(
            matching=walks.select(*_PAIR_KEY), where=col("id") < col("neighbor")
        )
        is_changed = old_distance.isNull() | (new_distance < old_distance)
    new_rows = walks.toDF("src", "dst", "new_distance")
    combined = old_rows.toDF("src", "dst", "old_distance").unionByName(
        new_rows, allowMissingColumns=True
    )
    return _aggregate_pair_changes(combined, is_changed)


def classify_distance_change() -> Column:
    """Classify a ``compute_distance_changes`` row as 'gained', 'lost', 'closer' or 'farther'."""
    old_distance = col("old_distance")
    new_distance = col("new_distance")
    return (
        when(old_distance.isNull(), "gained")
        .when(new_distance.isNull(), "lost")
        .when(new_distance < old_distance, "closer")
        .otherwise("farther")
    )


def _min_distance_aggs() -> list[Column]:
    return [F.min(name).alias(name) for name in ("old_distance", "new_distance")]


def _aggregate_pair_changes(walks: DataFrame, is_changed: Column) -> DataFrame:
    """Return both directions of each pair whose minimum distances satisfy ``is_changed``."""
    pairs = (
        walks.groupBy(*sorted_endpoints()).agg(*_min_distance_aggs()).where(is_changed)
    )
    return pairs.select(
        explode_both_directions().alias(*_PAIR_KEY), "old_distance", "new_distance"
    )


def _two_hop_changes(table: KeyedTable, arc_updates: StagedTable) -> DataFrame:
    """Return changed ``(src, dst, old_distance, new_distance)`` rows for each updated endpoint.

    Both distances are derived from the stored arcs alone. The arcs are shuffled as adjacency
    lists, which avoids shuffling unchanged pairs.
    """
    updates = arc_updates.frame.withColumn("present", col("present").eqNullSafe(True))

    def read_arcs_with_updates(source_ids: DataFrame | None) -> DataFrame:
        stored_arcs = table.read(
            matching=source_ids, where=col("distance") == 1
        ).select(*_PAIR_KEY)
        return stored_arcs.unionByName(updates, allowMissingColumns=True)

    existed_before = expr("bool_or(present IS NULL)")
    exists_after = expr("coalesce(bool_or(present), true)")
    arc_states = (
        read_arcs_with_updates(arc_updates.lookup.select("id"))
        .groupBy(*_PAIR_KEY)
        .agg(existed_before, exists_after)
    )
    first_hops = stage(arc_states.toDF("src", "id", "before", "after"), codec="zstd")
    second_hops = read_arcs_with_updates(
        broadcast(first_hops.frame.select("id")) if first_hops.is_small() else None
    )
    hubs = HotKeys.find(second_hops, ["id"], HUB_SHARD_ROWS)
    num_partitions = choose_num_partitions(
        table.spark, max(hubs.total_load, first_hops.rows * _WALKS_PER_ARC)
    )

    def collect_neighbors(present: bool | None) -> Column:
        return collect_list(when(col("present").eqNullSafe(present), col("neighbor")))

    old_neighbors = collect_neighbors(None)
    new_neighbors = array_union(
        array_except(old_neighbors, collect_neighbors(False)), collect_neighbors(True)
    )
    partitioned = hubs.scatter(second_hops, "neighbor").repartition(
        num_partitions, *hubs.placement
    )
    pages = partitioned.groupBy(*hubs.placement).agg(
        array_except(old_neighbors, new_neighbors).alias("lost"),
        array_intersect(old_neighbors, new_neighbors).alias("kept"),
        array_except(new_neighbors, old_neighbors).alias("gained"),
    )
    candidates = hubs.join(first_hops.frame, pages.hint("merge")).selectExpr(
        "src",
        "before",
        "after",
        "concat(array(id), lost, kept, gained) AS ends",
        "size(lost) AS last_lost",
        "size(lost) + size(kept) AS last_kept",
    )
    # Hub candidates are shuffled by (src, dst) rather than by src to avoid skew.
    hub_candidates, non_hub_candidates = hubs.named("src").split(candidates)
    non_hub_changes = _diff_candidate_distances(
        non_hub_candidates.repartition(num_partitions, "src")
    )
    return (
        non_hub_changes.union(_diff_candidate_distances(hub_candidates))
        if hubs
        else non_hub_changes
    )


def _diff_candidate_distances(candidates: DataFrame) -> DataFrame:
    walks = candidates.select("*", posexplode("ends").alias("place", "dst")).selectExpr(
        "src",
        "dst",
        "if(before AND place <= last_kept, least(place + 1, 2), null) AS old_distance",
        "CASE WHEN after AND place = 0 THEN 1 WHEN after AND place > last_lost THEN 2 END"
        " AS new_distance",
    )
    pairs = walks.where("src != dst").groupBy("src", "dst").agg(*_min_distance_aggs())
    return pairs.where("old_distance IS DISTINCT FROM new_distance")


def _find_vertices_within_radius(
    table: KeyedTable, ids: DataFrame, radius: int, k: int
) -> DataFrame:
    """Return ``ids`` and all vertices within ``radius`` hops of them in the stored table.

    ``ids`` includes both endpoints of every changed edge, so the changes cannot bring any other
    vertex within the radius.
    """
    for hops in range(radius, 0, -k):
        neighbors = table.read(matching=ids, where=col("distance") <= hops).select(
            "neighbor"
        )
        ids = stage(ids.union(neighbors).distinct()).lookup
    return ids


def _stage_updated_arcs(
    table: KeyedTable, arc_updates: StagedTable, source_ids: DataFrame
) -> StagedTable:
    """Stage the outgoing arcs of ``source_ids`` with ``arc_updates`` applied."""
    stored_arcs = table.read(matching=source_ids, where=col("distance") == 1)
    unchanged_arcs = stored_arcs.join(
        arc_updates.lookup, _PAIR_KEY, "left_anti"
    ).select(*_PAIR_KEY)
    return stage(
        unchanged_arcs.union(arc_updates.frame.where("present").select(*_PAIR_KEY))
    )


def _make_walk_extender(arcs: StagedTable) -> Callable[[DataFrame], DataFrame]:
    """Return a function that extends each ``(id, neighbor)`` walk by one hop from ``neighbor``."""
    outgoing, hubs = arcs.frame.toDF("neighbor", "onward"), HotKeys(("neighbor",))
    if arcs.rows > HUB_SHARD_ROWS:
        hubs = HotKeys.find(outgoing, ["neighbor"], HUB_SHARD_ROWS)

    def extend(walks: DataFrame) -> DataFrame:
        extended = hubs.spread_join(walks, outgoing, "onward").where(
            col("id") != col("onward")
        )
        return extended.select("id", col("onward").alias("neighbor"))

    return extend


def _find_walks_via_added_edges(
    table: KeyedTable, arc_updates: StagedTable, k: int
) -> DataFrame:
    """Find each pair's shortest walk of up to ``k`` hops via an added edge, smaller id first."""
    intermediate_ids = _find_vertices_within_radius(
        table, arc_updates.lookup.select("id"), k - 2, k
    )
    extend = _make_walk_extender(
        _stage_updated_arcs(table, arc_updates, intermediate_ids)
    )
    walks = [arc_updates.frame.select(*_PAIR_KEY)]
    for _ in range(k - 1):
        walks.append(
            extend(walks[-1].select(explode_both_directions(*_PAIR_KEY)).distinct())
        )
    pairs = (
        _union_walks_with_distance(walks)
        .toDF("src", "dst", "distance")
        .groupBy(*sorted_endpoints())
    )
    return pairs.agg(F.min("distance")).toDF(*_PAIR_KEY, "distance")


def _recompute_affected_walks(
    table: KeyedTable, arc_updates: StagedTable, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the affected vertices' stored rows and their recomputed walks of up to ``k`` hops.

    Any such walk through a changed edge has an endpoint within (k - 1) // 2 hops of that edge.
    Only those endpoints are searched; the rows for the opposite endpoints follow by symmetry.
    """
    affected_ids = _find_vertices_within_radius(
        table, arc_updates.lookup.select("id"), (k - 1) // 2, k
    )
    arcs = _stage_updated_arcs(
        table, arc_updates, _find_vertices_within_radius(table, affected_ids, k - 1, k)
    )
    extend = _make_walk_extender(arcs)
    walks = [arcs.frame.join(affected_ids, "id", "left_semi")]
    for hop in range(1, k):
        walks.append(extend(walks[-1].distinct() if hop > 1 else walks[-1]))
    return table.read(matching=affected_ids), _union_walks_with_distance(walks)


def _union_walks_with_distance(walks_by_length: list[DataFrame]) -> DataFrame:
    """Union the walks of 1, 2, 3... hops, adding their length as ``distance``."""
    dfs = [
        df.withColumn("distance", lit(hops))
        for hops, df in enumerate(walks_by_length, start=1)
    ]
    return reduce(DataFrame.union, dfs)
