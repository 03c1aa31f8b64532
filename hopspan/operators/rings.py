"""Multi-source breadth-first search (BFS).

The ring of a vertex at distance h is its BFS frontier: the vertices exactly h hops from it. Rings
are stored as ``(id, distance, members)`` rows, so a shuffle moves one row per edge instead of one
per pair. A ring may be sharded across rows, which caps each row at about ``INBOX_LIMIT`` members.

In an undirected graph, a neighbor of ring h lies in ring h-1, h or h+1. Each hop therefore
reads only the last two rings, and every ring is written once.

When searching from all vertices of a graph without heavy hubs, the second hop also records the
home partition (``home``) of each neighbor. The much larger third hop then sends each ring once per
home partition instead of once per neighbor.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_repeat,
    array_union,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    get,
    inline_outer,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from hopspan.operators.graph import Graph, is_local_copy
from hopspan.plans.partitioning import choose_num_partitions
from hopspan.plans.skew import HotKeys
from hopspan.plans.staging import measure, stage

INBOX_LIMIT = 1_000_000
RING_SCHEMA = "id string, distance int, members array<string>"
LEVEL_SCHEMA = "id string, shard int, members array<string>"


@dataclass(frozen=True)
class SearchLevel:
    """All rings at one distance, materialized with ``LEVEL_SCHEMA``.

    ``size`` is the total member count, and ``widest`` is an upper bound on the size of any ring.
    """

    distance: int
    frame: DataFrame
    size: int
    widest: int

    @classmethod
    def staged(cls, distance: int, df: DataFrame) -> SearchLevel:
        """Stage ``df`` and return it as a level with its size metrics."""
        staged_table = stage(df, codec="zstd", **cls._metrics())
        return cls(distance, staged_table.frame, **staged_table.metrics)

    @classmethod
    def stored(cls, distance: int, df: DataFrame) -> SearchLevel:
        """Create a level from rows that are already on disk, computing only the metrics."""
        return cls(distance, df, **measure(df, **cls._metrics()))

    @staticmethod
    def _metrics() -> dict[str, Column]:
        size = zeroifnull(F.sum(F.size("members")))
        one_row_per_ring = F.max("shard") == 0
        max_ring_size = when(one_row_per_ring, F.max(F.size("members"))).otherwise(size)
        return {"size": size, "widest": max_ring_size}

    @property
    def rings(self) -> DataFrame:
        """The level as ``(id, distance, members)``."""
        return self.frame.select("id", lit(self.distance).alias("distance"), "members")


class RingSearch:
    """BFS from every vertex of ``graph``, or from those whose ``id`` is in ``sources``.

    With ``max_relay_degree``, a path may start or end at a vertex of higher degree, but not pass
    through one.
    """

    def __init__(
        self,
        graph: Graph,
        sources: DataFrame | None = None,
        max_relay_degree: int | None = None,
    ) -> None:
        self._graph = graph
        self._from_everywhere = sources is None
        self._blocked = (
            max_relay_degree is not None and max_relay_degree < graph.max_degree
        )
        self._relays = graph.senders_up_to(max_relay_degree) if self._blocked else graph
        self._homed: DataFrame | None = None
        first_level = graph.pages.select(
            "id", "shard", col("neighbors").alias("members")
        )
        if sources is None:
            self.levels = [
                SearchLevel(1, first_level, graph.arc_count, graph.max_degree)
            ]
        else:
            self.levels = [
                SearchLevel.staged(1, _filter_by_sources(first_level, sources))
            ]

    @property
    def depth(self) -> int:
        """The maximum distance searched so far."""
        return self.levels[-1].distance

    @property
    def exhausted(self) -> bool:
        """Whether the last frontier is empty, so further hops cannot reach new vertices."""
        return self.levels[-1].size == 0

    def next_level(self) -> DataFrame:
        """Return the next BFS level as a lazy DataFrame."""
        hop_df = self._hop(self._recent_levels(), ["id", "shard"])
        # Drop empty rings with explode; a row filter would evaluate each ring twice.
        non_empty_ring = explode(
            F.filter(array("members"), lambda ring: F.size(ring) > 0)
        )
        return hop_df.select("id", "shard", non_empty_ring.alias("members"))

    def advance_to(self, depth: int) -> None:
        """Stage further levels until ``depth`` is reached or the frontier is empty."""
        self._learn_homes(depth)
        while self.depth < depth and not self.exhausted:
            self.levels.append(SearchLevel.staged(self.depth + 1, self.next_level()))

    def narrowed(self, sources: DataFrame) -> RingSearch:
        """Return a copy of this search restricted to the sources whose ``id`` is in ``sources``."""
        search = copy(self)
        search._from_everywhere, search._homed = False, None
        search.levels = [
            replace(level, frame=_filter_by_sources(level.frame, sources))
            for level in self.levels
        ]
        return search

    def rings(self, k: int) -> DataFrame:
        """Return ``(id, distance, members)`` for distances 0 to ``k``. The last hop is lazy."""
        self._learn_homes(k)
        levels, needs_last_hop = self._prepare(k)
        if needs_last_hop and self._sends_by_home:
            # Rings in the same home partition overlap heavily, so they compress well together.
            return _to_ring_rows(self._hop(levels, ["id", "shard"]), k).unionByName(
                self._origins()
            )
        ring_dfs = [self._origins()]
        if needs_last_hop:
            ring_dfs.append(
                self.next_level().select("id", lit(k).alias("distance"), "members")
            )
        return _union_by_name([*ring_dfs, *(level.rings for level in levels)])

    def lists(self, k: int) -> DataFrame:
        """Return ``rings_to_lists`` of ``rings(k)``, with one shuffle for the last hop and sort."""
        levels, needs_last_hop = self._prepare(k)
        if not needs_last_hop:
            return rings_to_lists(self.rings(k), sum(level.size for level in levels))
        hot_keys, num_partitions = self._plan_hop(levels)
        chunks = self._next_chunks(levels, hot_keys, num_partitions)
        return _to_sorted_lists(
            _merge_ring_arrays(
                _deduplicate_candidates(
                    chunks.repartitionByRange(num_partitions, "id"), ["id"], k
                ),
                k,
            )
        )

    def maps(self, k: int) -> DataFrame:
        """Return ``rings_to_maps`` of ``rings(k)``, with one shuffle for the last hop and grouping."""
        self._learn_homes(k)
        levels, needs_last_hop = self._prepare(k)
        if not needs_last_hop:
            return rings_to_maps(self.rings(k))
        return _to_distance_maps(_merge_ring_arrays(self._hop(levels, ["id"]), k))

    def _prepare(self, k: int) -> tuple[list[SearchLevel], bool]:
        """Advance to ``k - 1``; return the levels within ``k`` and whether hop ``k`` is pending."""
        validate_max_hops(k)
        self.advance_to(k - 1)
        return self.levels[:k], self.depth < k and not self.exhausted

    def _origins(self) -> DataFrame:
        source_rows = self.levels[0].frame.where(col("shard") == 0)
        return source_rows.select(
            "id", lit(0).alias("distance"), array("id").alias("members")
        )

    def _recent_levels(self) -> list[SearchLevel]:
        """Return the levels the next hop can revisit. A blocked vertex can be in any level."""
        return self.levels if self._blocked else self.levels[-2:]

    @property
    def _sends_by_home(self) -> bool:
        return self._homed is not None and self.depth == 2

    def _learn_homes(self, target_depth: int) -> None:
        """If a third hop will follow, stage level 2 with each neighbor's home partition."""
        graph = self._graph
        is_unrestricted = self._from_everywhere and not self._blocked
        if (
            not (is_unrestricted and self.depth == 1 and target_depth > 2)
            or self.exhausted
            or graph.has_heavy_hubs
        ):
            return
        if graph.hubs and self._weigh_inboxes(self.levels)[0]:
            return
        level = SearchLevel.staged(2, _build_second_level(graph.with_whole_hubs()))
        self._homed = level.frame
        rings = level.frame.where(F.size("members") > 0).select(
            "id", "shard", "members"
        )
        self.levels.append(replace(level, frame=rings))

    def _hop(self, visited_levels: Sequence[SearchLevel], keys: list[str]) -> DataFrame:
        """Return the visited rings (``known``) and the next ring (``members``) per key."""
        graph, distance, (hot_keys, num_partitions) = (
            self._graph,
            self.depth + 1,
            self._plan_hop(visited_levels),
        )
        chunks = self._next_chunks(visited_levels, hot_keys, num_partitions)
        members = col("members")
        result_dfs = []
        if self._sends_by_home:
            partitioned = _expand_third_hop_by_partition(
                graph, self._homed, hot_keys, num_partitions
            )
            result_dfs.append(
                _deduplicate_candidates(
                    partitioned, ["home", "id"], distance
                ).withColumn("shard", lit(0))
            )
            chunks = _to_sharded_pairs(
                hot_keys.split(self._chunks(visited_levels, num_partitions))[0],
                hot_keys,
            )
        if hot_keys or not result_dfs:
            shuffled = chunks.withColumn("members", graph.pack(members)).repartition(
                num_partitions, *keys
            )
            unpacked = shuffled.withColumn("members", graph.unpack(members))
            result_dfs.append(_deduplicate_candidates(unpacked, keys, distance))
        return _union_by_name(
            [df.select(*keys, "known", "members") for df in result_dfs]
        )

    def _plan_hop(self, visited_levels: Sequence[SearchLevel]) -> tuple[HotKeys, int]:
        """Return the skewed sources and the partition count for the next hop."""
        hot_keys, total_load = self._weigh_inboxes(visited_levels)
        return hot_keys, choose_num_partitions(self._graph.spark, total_load)

    def _next_chunks(
        self,
        visited_levels: Sequence[SearchLevel],
        hot_keys: HotKeys,
        num_partitions: int,
    ) -> DataFrame:
        """Return the visited rings and the next hop's candidates, with hot keys sharded."""
        return _shard_skewed_vertices(
            self._chunks(visited_levels, num_partitions), hot_keys
        )

    def _chunks(
        self, visited_levels: Sequence[SearchLevel], num_partitions: int
    ) -> DataFrame:
        return _union_by_name(
            [
                self._offers(col, num_partitions),
                *(level.rings for level in visited_levels),
            ]
        )

    def _weigh_inboxes(
        self, visited_levels: Sequence[SearchLevel]
    ) -> tuple[HotKeys, int]:
        """Return the sources whose next-hop load exceeds ``INBOX_LIMIT``, and the total load.

        Load is the number of entries a source receives. It is only counted if the largest ring and
        the maximum degree make it possible to exceed the limit; otherwise the total is estimated.
        """
        last_level, graph = self.levels[-1], self._graph
        forwards_rings = self._from_everywhere and self.depth > 1
        fan_out = graph.max_degree if forwards_rings else self._relays.max_degree
        remaining_capacity = INBOX_LIMIT - sum(level.widest for level in visited_levels)
        estimated_load = int(last_level.size * min(graph.branching, fan_out))
        if fan_out * last_level.widest <= remaining_capacity:
            return HotKeys(("id",)), estimated_load
        visited_sizes = [
            level.rings.withColumn("members", F.size("members"))
            for level in visited_levels
        ]
        sizes = _union_by_name([self._offers(F.size, graph.partitions), *visited_sizes])
        min_total_load = 0
        if self._sends_by_home or (
            self._from_everywhere and self.depth == 1 and not self._blocked
        ):
            skew_candidates = stage(
                graph.degrees.where(
                    col("degree") * last_level.widest > remaining_capacity
                ).select("id")
            )
            if skew_candidates.is_small():
                sizes = sizes.join(broadcast(skew_candidates.frame), "id", "semi")
                min_total_load = estimated_load
        hot_keys = HotKeys.find(sizes, ["id"], INBOX_LIMIT, weight=col("members"))
        return hot_keys, max(hot_keys.total_load, min_total_load)

    def _offers(
        self, project: Callable[[str], Column], num_partitions: int
    ) -> DataFrame:
        """Return candidate arrays covering each source's next ring, with ``project`` applied."""
        frontier = self.levels[-1].frame
        relays = self._relays
        if self._sends_by_home:
            messages = self._homed.select(
                "neighbors", project("members").alias("members")
            )
            candidates = messages.select(explode("neighbors").alias("id"), "members")
        elif self._from_everywhere:
            # Every vertex is a source, so each can send its entire ring to its neighbors.
            rings = frontier.select("id", project("members").alias("members"))
            non_hubs = relays.without_hubs()
            if self.depth == 1:
                messages = non_hubs.pages.select(
                    "neighbors", project("neighbors").alias("members")
                )
            else:
                messages = non_hubs.with_pages(rings).select("neighbors", "members")
            if relays.hubs:
                messages = messages.unionByName(
                    _join_hub_pages_to_rings(relays, rings, num_partitions)
                )
            candidates = messages.select(explode("neighbors").alias("id"), "members")
        else:
            # Join each source's frontier vertices to their adjacency lists.
            frontier_vertices = frontier.select(
                col("id").alias("source"), explode("members").alias("id")
            )
            candidates = relays.with_pages(frontier_vertices).select(
                col("source").alias("id"), project("neighbors").alias("members")
            )
        return candidates.withColumn("distance", lit(self.depth + 1))


def validate_max_hops(k: int) -> None:
    """Raise ``ValueError`` if the number of hops is negative."""
    if k < 0:
        raise ValueError(f"the number of hops must not be negative, got {k}")


def rings_to_pairs(rings: DataFrame) -> DataFrame:
    """Explode rings into a flat distance table ``(id, neighbor, distance)``."""
    return rings.select("id", explode("members").alias("neighbor"), "distance")


def rings_to_lists(rings: DataFrame, total_members: int) -> DataFrame:
    """Convert rings to ``(id, friends, distances)`` sorted by id, sizing by ``total_members``."""
    range_partitioned = rings.repartitionByRange(
        choose_num_partitions(rings.sparkSession, total_members), "id"
    )
    return _to_sorted_lists(_collect_rings(range_partitioned))


def rings_to_maps(rings: DataFrame) -> DataFrame:
    """Convert rings to ``(id, friends)``: a vertex-to-distance map that includes ``id`` at 0."""
    return _to_distance_maps(_collect_rings(rings.repartition("id")))


def _collect_rings(rings: DataFrame) -> DataFrame:
    non_origin_ring = when(col("distance") > 0, struct("distance", "members"))
    return rings.groupBy("id").agg(collect_list(non_origin_ring).alias("rings"))


def _merge_ring_arrays(hop_df: DataFrame, distance: int) -> DataFrame:
    """Append the new ring at ``distance`` to the visited rings, returning ``(id, rings)``."""
    rings = array_append("known", struct(lit(distance).alias("distance"), "members"))
    return hop_df.select("id", rings.alias("rings"))


def _to_ring_rows(hop_df: DataFrame, distance: int) -> DataFrame:
    # With a non-outer generator, Spark infers a filter that evaluates each ring twice.
    rings = _merge_ring_arrays(hop_df, distance).select("id", inline_outer("rings"))
    return rings.where(F.size("members") > 0)


def _member_distances() -> Column:
    distances = transform(
        "rings",
        lambda ring: array_repeat(ring.distance.cast("smallint"), F.size(ring.members)),
    )
    return flatten(distances)


def _to_distance_maps(neighborhoods: DataFrame) -> DataFrame:
    vertices = concat(array("id"), flatten("rings.members"))
    distances = concat(array(lit(0).cast("smallint")), _member_distances())
    return neighborhoods.select(
        "id", map_from_arrays(vertices, distances).alias("friends")
    )


def _to_sorted_lists(neighborhoods: DataFrame) -> DataFrame:
    """Convert range-partitioned ``(id, rings)`` to sorted rows of two parallel, sorted arrays."""
    entries = arrays_zip(
        flatten("rings.members").alias("friends"),
        _member_distances().alias("distances"),
    )
    zipped = neighborhoods.sortWithinPartitions("id").select(
        "id", sort_array(entries).alias("entries")
    )
    return zipped.select("id", "entries.friends", "entries.distances")


def _build_second_level(graph: Graph) -> DataFrame:
    """Build level 2 with each vertex's ``home`` partition, ``neighbors`` and their ``homes``.

    ``graph`` must have no hubs.
    """
    pages = graph.with_pages(graph.homes.drop("degree")).withColumnRenamed(
        "id", "sender"
    )
    messages = pages.withColumn("offer", graph.pack(col("neighbors"))).select(
        expr("explode(array_append(neighbors, sender)) AS id"),
        "sender",
        "home",
        "offer",
    )
    aggregated = (
        messages.withColumn("offer", when(~is_local_copy(), col("offer")))
        .repartition(graph.partitions_for_walks(2), "id")
        .groupBy("id")
        .agg(
            F.max(when(is_local_copy(), col("home"))).alias("home"),
            collect_list(when(~is_local_copy(), struct("sender", "home"))).alias(
                "heard"
            ),
            collect_list(graph.unpack(col("offer"))).alias("offers"),
        )
    )
    return aggregated.selectExpr(
        "id",
        "0 AS shard",
        "array_except(flatten(offers), array_append(heard.sender, id)) AS members",
        "home",
        "heard.sender AS neighbors",
        "heard.home AS homes",
    )


def _expand_third_hop_by_partition(
    graph: Graph, second_level: DataFrame, hot_keys: HotKeys, num_partitions: int
) -> DataFrame:
    """Return rings 1 and 2 and the candidates for ring 3 as ``(home, id, distance, members)``.

    The result is partitioned by ``home`` and excludes ``hot_keys``. Messages whose only recipient
    is a hot key are dropped before the shuffle.
    """
    target = col("target")
    rings_by_target = second_level.withColumn(
        "members", graph.pack(col("members"))
    ).withColumn("target", explode(array_union("homes", array("home"))))
    receivers = F.filter("neighbors", lambda _, index: col("homes")[index] == target)
    is_local = target == col("home")
    with_receivers = rings_by_target.where(
        is_local | (F.size("neighbors") > 1)
    ).withColumn("receivers", receivers)
    sole_receiver = when(~is_local & (F.size("receivers") == 1), get("receivers", 0))
    _, non_skewed = hot_keys.named("reader").split(
        with_receivers.withColumn("reader", sole_receiver)
    )
    messages = non_skewed.select(
        target.alias("home"),
        graph.pack(col("receivers")).alias("receivers"),
        when(is_local, col("id")).alias("owner"),
        when(is_local, graph.pack(col("neighbors"))).alias("neighbors"),
        "members",
    )
    # Positions 0 and 1 emit the owner's rings 1 and 2; later positions emit ring 3 candidates.
    recipient_ids = concat(array("owner", "owner"), graph.unpack(col("receivers")))
    exploded = messages.repartition(num_partitions, "home").select(
        "home", "neighbors", "members", posexplode(recipient_ids).alias("place", "id")
    )
    return hot_keys.split(exploded.where(isnotnull("id")))[1].select(
        "home",
        "id",
        least(col("place") + 1, lit(3)).alias("distance"),
        graph.unpack(expr("if(place = 0, neighbors, members)")).alias("members"),
    )


def _join_hub_pages_to_rings(
    graph: Graph, rings: DataFrame, num_partitions: int
) -> DataFrame:
    """Join each hub's pages to its ring rows and rebalance them before they are exploded."""
    joined = graph.hubs.join(graph.hubs.split(rings)[0], graph.hub_pages)
    rebalanced = joined.repartition(num_partitions, xxhash64("id", "shard", "members"))
    return rebalanced.select("neighbors", "members")


def _deduplicate_candidates(
    chunks: DataFrame, keys: Sequence[str], distance: int
) -> DataFrame:
    """Return the visited rings (``known``) and distinct unvisited candidates (``members``) per key."""
    is_candidate = col("distance") == distance
    aggregated = chunks.groupBy(*keys).agg(
        collect_list(when(~is_candidate, struct("distance", "members"))).alias("known"),
        collect_list(when(is_candidate, col("members"))).alias("offers"),
    )
    visited = concat(array("id"), flatten("known.members"))
    return aggregated.select(
        *keys, "known", array_except(flatten("offers"), visited).alias("members")
    )


def _shard_skewed_vertices(chunks: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Add ``shard``. Rows of hot keys are deduplicated as flat pairs and sharded by member."""
    skewed, non_skewed = hot_keys.split(chunks)
    non_skewed = non_skewed.withColumn("shard", lit(0))
    return (
        non_skewed.unionByName(_to_sharded_pairs(skewed, hot_keys))
        if hot_keys
        else non_skewed
    )


def _to_sharded_pairs(skewed: DataFrame, hot_keys: HotKeys) -> DataFrame:
    pairs = (
        rings_to_pairs(skewed)
        .groupBy("id", "neighbor")
        .agg(F.min("distance").alias("distance"))
    )
    sharded = hot_keys.scatter(pairs, "neighbor").withColumn(
        "members", array("neighbor")
    )
    return sharded.drop("neighbor")


def _filter_by_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    source_ids = sources.select(col("id").cast(df.schema["id"].dataType))
    return df.join(source_ids, "id", "left_semi")


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
