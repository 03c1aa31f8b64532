"""Exact shortest-path distances for given vertex pairs, using bidirectional BFS.

Each endpoint is searched once, however many pairs reference it. Paths through hubs come from one
shared search that starts at the hubs, so the endpoint searches never traverse a hub.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from hopspan.functions.pairs import (
    explode_endpoints,
    has_both_endpoints,
    sorted_endpoints,
)
from hopspan.operators.graph import Graph
from hopspan.operators.intersections import stage_endpoint_sets, join_common_neighbors
from hopspan.operators.landmarks import (
    Landmarks,
    landmark_degree_threshold,
    shortest_via_landmark,
    with_endpoint_vectors,
)
from hopspan.operators.numbering import VertexIndex
from hopspan.operators.rings import RingSearch, rings_to_pairs
from hopspan.plans.partitioning import choose_num_partitions
from hopspan.plans.skew import HotKeys
from hopspan.plans.staging import StagedTable, stage

INITIAL_RADIUS = 2
# Neighborhoods larger than this are probed with a join instead of being copied to each pair.
COPIED_MEMBERS = 5000
PAIRS_PER_END_SHARD = 2000


class PairSearch:
    """A search for distances of up to ``k`` hops in ``graph``, reusable across pair tables.

    ``endpoints`` lists the ``id`` of every endpoint that will be queried. If it is omitted, any
    vertex can be queried.
    """

    def __init__(
        self, graph: Graph, k: int, endpoints: DataFrame | None = None
    ) -> None:
        self._k = k
        self._hub_vectors = None
        degree_threshold = None
        radius = max(1, min(INITIAL_RADIUS, (k + 1) // 2))
        # The neighborhoods of all vertices are shuffled for every pair table, so use integer ids.
        vertex_index = (
            VertexIndex.of(graph) if endpoints is None and radius > 1 else None
        )
        if graph.hubs and graph.max_degree > landmark_degree_threshold(graph):
            degree_threshold = landmark_degree_threshold(graph)
            hubs = graph.degrees.where(col("degree") > degree_threshold)
            self._hub_vectors = Landmarks.among(graph, hubs).vectors(k, among=endpoints)
            endpoints = (graph.vertices if endpoints is None else endpoints).join(
                hubs, "id", "left_anti"
            )
        if vertex_index:
            graph = vertex_index.graph
            endpoints = (
                None if endpoints is None else vertex_index.numbers_of(endpoints)
            )
        self._first_balls = _EndpointNeighborhoods.grow(
            RingSearch(graph, endpoints, degree_threshold), vertex_index, 0, radius
        )

    def measure_repeated(self, pairs: DataFrame, key_col: str) -> DataFrame:
        """Run ``measure`` on rows, identified by ``key_col``, with heavily repeated pairs or endpoints.

        Unordered pairs are deduplicated first, and hot endpoints and pairs are spread across tasks.
        """
        normalized_endpoints = [
            when(has_both_endpoints(), endpoint) for endpoint in sorted_endpoints()
        ]
        requests = stage(
            pairs.select(key_col, *normalized_endpoints).toDF(key_col, "src", "dst"),
            codec="zstd",
        ).frame
        pair_counts = stage(requests.groupBy("src", "dst").count(), codec="zstd")
        frequent_pairs = pair_counts.frame.where(col("count") > PAIRS_PER_END_SHARD)
        hot_pairs = HotKeys.find(
            frequent_pairs, ["src", "dst"], PAIRS_PER_END_SHARD, col("count")
        )
        distinct_pairs = replace(
            pair_counts, frame=pair_counts.frame.select("src", "dst").dropna()
        )
        distances = self.measure(
            distinct_pairs.frame, busy_ends=_find_hot_endpoints(distinct_pairs)
        )
        distances = distances.where(isnotnull("distance"))
        return hot_pairs.look_up(requests, distances, spread_by=key_col).select(
            key_col, "distance"
        )

    def measure(
        self,
        pairs: DataFrame,
        bound: Column | None = None,
        busy_ends: HotKeys = HotKeys(("id",)),
    ) -> DataFrame:
        """Add ``distance``: the fewest hops from ``src`` to ``dst``, or null if beyond ``bound``.

        The per-row bound defaults to ``k`` and must not exceed it. Equal endpoints have distance 0
        even if they are not in the graph, and a null endpoint gives null. Pairs with a hot endpoint
        in ``busy_ends`` are spread across tasks to avoid skew.
        """
        src = col("src")
        dst = col("dst")
        hops_sought = col("hops_sought")
        bound = lit(self._k) if bound is None else bound
        # A row stays active while a path of at most ``hops_sought`` hops could improve its distance.
        state = pairs.select(
            "*",
            when(src != dst, bound).otherwise(0).alias("hops_sought"),
            when(src == dst, 0).alias("distance"),
        )
        if self._hub_vectors is not None:
            state = _apply_hub_distances(state, self._hub_vectors, busy_ends)

        neighborhoods = self._first_balls
        max_hops_sought = self._k
        resolved_dfs = []
        state = neighborhoods.meet(state, busy_ends, self._k)
        while max_hops_sought > 2 * neighborhoods.radius:
            staged_state = stage(state, deepest=zeroifnull(F.max(hops_sought)))
            state = staged_state.frame
            max_hops_sought = staged_state.metrics["deepest"]
            if max_hops_sought > 2 * neighborhoods.radius:
                is_unresolved = zeroifnull(hops_sought) > 2 * neighborhoods.radius
                resolved_dfs.append(state.where(~is_unresolved))
                neighborhoods = neighborhoods.next_around(
                    state.where(is_unresolved).select(explode_endpoints())
                )
                state = neighborhoods.meet(
                    state.where(is_unresolved), busy_ends, self._k
                )
        bounded_distance = when(col("distance") <= bound, col("distance")).alias(
            "distance"
        )
        return reduce(DataFrame.unionByName, resolved_dfs, state).select(
            *pairs.columns, bounded_distance
        )


def with_distances(graph: Graph, pairs: DataFrame, bound: Column) -> DataFrame:
    """Run ``PairSearch.measure`` on a single table, searching only from its endpoints."""
    return _compute_pair_distances(graph, pairs, bound)[0]


def with_distances_and_degrees(
    graph: Graph, pairs: DataFrame, bound: Column
) -> DataFrame:
    """Apply ``with_distances`` and ``with_endpoint_degrees``, detecting hot endpoints only once."""
    return with_endpoint_degrees(graph, *_compute_pair_distances(graph, pairs, bound))


def with_endpoint_degrees(
    graph: Graph, pairs: DataFrame, busy_ends: HotKeys
) -> DataFrame:
    """Add ``src_degree`` and ``dst_degree``, which are null for endpoints not in the graph."""
    for endpoint_col, other_col in (("src", "dst"), ("dst", "src")):
        degrees = graph.degrees.toDF(endpoint_col, f"{endpoint_col}_degree")
        pairs = busy_ends.named(endpoint_col).look_up(
            pairs, degrees, spread_by=other_col
        )
    return pairs


def resolve_distance_requests(
    graph: Graph, requests: DataFrame, bound: Column
) -> DataFrame:
    """Add ``outcome`` and ``distance``, which is null unless the outcome is 'found'.

    The other outcomes are 'invalid' for a null endpoint or a negative bound, 'unknown' for an
    endpoint not in the graph, and 'beyond' for endpoints farther apart than the bound.
    """
    outcome = (
        when(col("src").isNull() | col("dst").isNull() | (bound < 0), "invalid")
        .when(col("src_degree").isNull() | col("dst_degree").isNull(), "unknown")
        .when(col("distance").isNotNull(), "found")
        .otherwise("beyond")
    )
    return with_distances_and_degrees(graph, requests, bound).select(
        *requests.columns,
        outcome.alias("outcome"),
        when(outcome == "found", col("distance")).alias("distance"),
    )


def _compute_pair_distances(
    graph: Graph, pairs: DataFrame, bound: Column
) -> tuple[DataFrame, HotKeys]:
    """Return ``pairs`` with ``distance`` added, along with their hot endpoints."""
    staged_pairs = stage(pairs, k=greatest(F.max(bound), lit(0)))
    search = PairSearch(
        graph, staged_pairs.metrics["k"], staged_pairs.frame.select(explode_endpoints())
    )
    hot_endpoints = _find_hot_endpoints(staged_pairs)
    return search.measure(staged_pairs.frame, bound, hot_endpoints), hot_endpoints


def _find_hot_endpoints(pairs: StagedTable) -> HotKeys:
    """Find endpoints with too many pairs for one shard. Skip the count if the table fits in one."""
    if pairs.rows <= PAIRS_PER_END_SHARD:
        return HotKeys(("id",))
    return HotKeys.find(
        pairs.frame.select(explode_endpoints()), ["id"], PAIRS_PER_END_SHARD
    )


@dataclass(frozen=True)
class _EndpointNeighborhoods:
    """The rings at distances ``nearest`` to ``radius`` around each endpoint.

    ``packed`` holds them in one row per endpoint, with empty arrays for the oversized endpoints in
    ``wide``. If the search uses a vertex index (``numbering``), the members stay integer-encoded
    and only the endpoints are mapped back to their original ids.
    """

    search: RingSearch
    numbering: VertexIndex | None
    nearest: int
    radius: int
    rings: DataFrame
    wide: HotKeys
    packed: DataFrame

    @classmethod
    def grow(
        cls,
        search: RingSearch,
        vertex_index: VertexIndex | None,
        min_distance: int,
        radius: int,
    ) -> _EndpointNeighborhoods:
        search.advance_to(radius)
        levels = [level for level in search.levels if level.distance >= min_distance]
        distance = col("distance")
        rings = search.rings(radius).where(distance >= min_distance)
        if vertex_index:
            rings = vertex_index.restore(rings)
        oversized_keys = HotKeys(("id",))
        if sum(level.widest for level in levels) > COPIED_MEMBERS:
            oversized_keys = HotKeys.find(
                rings, ["id"], COPIED_MEMBERS, weight=size("members")
            )

        inline_members = when(isnull("key_load"), col("members"))
        ring_cols = [
            flatten(collect_list(when(distance == hops, inline_members))).alias(
                f"ring_{hops}"
            )
            for hops in range(min_distance, radius + 1)
        ]
        has_frontier = (F.max(distance) == radius).alias("growing")
        num_partitions = choose_num_partitions(
            rings.sparkSession, sum(level.size for level in levels)
        )
        by_endpoint = (
            oversized_keys.tag(rings).repartition(num_partitions, "id").groupBy("id")
        )
        packed = stage(
            by_endpoint.agg(struct(*ring_cols, has_frontier).alias("ball"))
        ).frame
        return cls(
            search, vertex_index, min_distance, radius, rings, oversized_keys, packed
        )

    def next_around(self, endpoints: DataFrame) -> _EndpointNeighborhoods:
        """Expand one hop for ``endpoints`` only, keeping the current outer ring and the new one."""
        if self.numbering:
            endpoints = self.numbering.numbers_of(endpoints)
        return self.grow(
            self.search.narrowed(endpoints),
            self.numbering,
            self.radius,
            self.radius + 1,
        )

    def meet(self, state: DataFrame, busy_ends: HotKeys, k: int) -> DataFrame:
        """Resolve the pairs whose neighborhoods intersect, or where either frontier is empty.

        Every path splits into a ring of ``src`` and the equal or next smaller ring of ``dst``.
        Only the rings needed for a path of ``k`` hops are joined, the smaller neighborhood first.
        """
        path_lengths = range(2 * self.nearest + 1, min(2 * self.radius, max(k, 1)) + 1)
        joined = state
        for endpoint_col, other_col, radius in (
            ("dst", "src", path_lengths[-1] // 2),
            ("src", "dst", self.radius),
        ):
            ring_fields = [
                f"ball.ring_{hops}" for hops in range(self.nearest, radius + 1)
            ]
            neighborhoods = self.packed.select(
                "id", struct(*ring_fields, "ball.growing")
            )
            joined = busy_ends.named(endpoint_col).look_up(
                joined,
                neighborhoods.toDF(endpoint_col, f"{endpoint_col}_ball"),
                other_col,
            )
        candidate_distances = []
        for hops in path_lengths:
            ring_cols = (
                f"src_ball.ring_{hops - hops // 2}",
                f"dst_ball.ring_{hops // 2}",
            )
            candidate_distances.append(when(arrays_overlap(*ring_cols), hops))
        if self.wide:
            joined = joined.join(self._probe(state), ["src", "dst"], "left")
            candidate_distances.append(col("probed"))
        found_distance = coalesce(*candidate_distances)
        is_unresolved = (
            found_distance.isNull() & col("src_ball.growing") & col("dst_ball.growing")
        )
        updates = {
            "hops_sought": when(is_unresolved, col("hops_sought")).otherwise(0),
            "distance": least("distance", found_distance),
        }
        return joined.withColumns(updates).select(*state.columns)

    def _probe(self, state: DataFrame) -> DataFrame:
        """Return distances as ``(src, dst, probed)`` for active pairs with an oversized endpoint."""
        endpoints = state.where(col("hops_sought") > 0).select(
            "src", "dst", explode_endpoints()
        )
        pairs = stage(
            self.wide.split(endpoints)[0].select("src", "dst").distinct()
        ).frame
        endpoint_sets = stage_endpoint_sets(pairs, rings_to_pairs(self.rings))
        common_neighbors = join_common_neighbors(pairs, endpoint_sets).groupBy(
            "src", "dst"
        )
        path_length = col("at_src.distance") + col("at_dst.distance")
        return stage(common_neighbors.agg(F.min(path_length).alias("probed"))).lookup


def _apply_hub_distances(
    state: DataFrame, hub_vectors: DataFrame, busy_ends: HotKeys
) -> DataFrame:
    """Apply the shortest distance via a hub and limit further search to strictly shorter paths."""
    distance_via_hub = shortest_via_landmark(col("src_hops"), col("dst_hops"))
    endpoint_is_hub = array_contains("src_hops", 0) | array_contains("dst_hops", 0)
    pair_vectors = with_endpoint_vectors(
        state.select("src", "dst").distinct(), hub_vectors, busy_ends
    )
    hub_distances = pair_vectors.groupBy("src", "dst").agg(
        F.min(distance_via_hub).alias("via"), F.max(endpoint_is_hub).alias("at_hub")
    )
    hops_sought = when(col("at_hub"), 0).otherwise(
        least("hops_sought", col("distance") - 1)
    )
    joined = state.join(hub_distances, ["src", "dst"], "left")
    updated = joined.withColumn("distance", least("distance", "via"))
    return updated.withColumn("hops_sought", hops_sought).select(*state.columns)
