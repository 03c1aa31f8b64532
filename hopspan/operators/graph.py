"""The staged adjacency list representation used by all graph searches."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    is_valid_utf8,
    lit,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    size,
    split,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from hopspan.operators.edges import undirected_edges, normalize_edges
from hopspan.plans.partitioning import choose_num_partitions
from hopspan.plans.skew import HotKeys, shard_id
from hopspan.plans.staging import measure, stage

PAGE_SIZE = 1000
# Hubs count as heavy once the neighbor pairs they generate exceed this many per arc.
MILD_PAIRS_PER_ARC = 4
ID_SEPARATOR = "\x1f"
TABLE_SCHEMA = (
    "id string, shard int, degree bigint, neighbors array<string>, page_size int"
)

# Approximate shuffle size of one sketch, measured in ordinary rows.
_ROWS_PER_SKETCH = 32
# Vertices above this degree get their own locality key, keeping a dense core spread across tasks.
_GUEST_DEGREE_THRESHOLD = 32
_PAIRS_PER_HOME = 1 << 20


@dataclass(frozen=True)
class Graph:
    """A simple undirected graph, staged as adjacency pages ``(id, shard, degree, neighbors)``.

    A vertex with at most ``page_size`` neighbors has one page. A vertex with more is a hub: its
    neighbors are hashed into shards of about that size, and pages are joined on ``(id, shard)``,
    so no row, group or task holds a hub's full adjacency list. Every vertex has a shard 0,
    which is empty if the vertex has only self-loops. ``degree`` is the total across all shards.
    ``branching`` is the mean degree of an edge's endpoint. ``plain_ids`` is true if all ids are
    valid UTF-8 and do not contain ``ID_SEPARATOR``.
    """

    pages: DataFrame
    hubs: HotKeys
    page_size: int
    vertex_count: int
    arc_count: int
    branching: float
    max_degree: int
    plain_ids: bool = False

    @classmethod
    def from_edges(
        cls, edges: DataFrame, strict: bool = False, page_size: int | None = None
    ) -> Graph:
        """Build a graph from ``(src, dst)`` rows.

        Duplicate edges, reversed duplicates and self-loops add no neighbors. Rows with a null
        endpoint are skipped, or raise an error if ``strict``. ``edges`` is scanned more than
        once, so stage it first if it is expensive to compute.
        """
        page_size = page_size or PAGE_SIZE
        arcs = undirected_edges(normalize_edges(edges, strict)).toDF("id", "neighbor")
        hubs = hub_candidates = HotKeys.find(arcs, ["id"], page_size)
        if hub_candidates:
            arcs, hubs = _find_hubs(arcs, hub_candidates, page_size)
        num_partitions = choose_num_partitions(
            edges.sparkSession, hub_candidates.total_load
        )
        pages = stage(
            _build_adjacency_pages(arcs, hubs, num_partitions), **_page_metrics()
        )
        return cls(pages.frame, hubs, page_size, **pages.metrics)

    @classmethod
    def from_table(cls, table: DataFrame) -> Graph:
        """Load a graph from persisted ``to_table`` output without regrouping its edges."""
        page_size = coalesce(F.max("page_size"), lit(PAGE_SIZE))
        metrics = measure(table, page_size=page_size, **_page_metrics())
        graph = cls(table.drop("page_size"), HotKeys(("id",)), **metrics)
        if graph.max_degree <= graph.page_size:
            return graph
        hubs = HotKeys.find(
            graph.hub_pages, ["id"], graph.page_size, weight=size("neighbors")
        )
        return replace(graph, hubs=hubs)

    def to_table(self) -> DataFrame:
        """Return the graph as ``TABLE_SCHEMA`` rows that can be persisted across sessions."""
        return self.pages.withColumn("page_size", lit(self.page_size))

    @property
    def spark(self) -> SparkSession:
        """The Spark session the graph belongs to."""
        return self.pages.sparkSession

    @property
    def partitions(self) -> int:
        """The partition count for work proportional to the number of edges."""
        return choose_num_partitions(self.spark, self.arc_count)

    @property
    def busy_degree(self) -> int:
        """The degree above which a vertex is worth treating as a hub, if the graph has hubs."""
        return self.page_size // 4

    @property
    def degrees(self) -> DataFrame:
        """``(id, degree)`` for every vertex."""
        return self.pages.where(col("shard") == 0).select("id", "degree")

    @property
    def vertices(self) -> DataFrame:
        """The ``id`` of every vertex."""
        return self.degrees.select("id")

    @property
    def edges(self) -> DataFrame:
        """``(src, dst)`` for every edge, with ``src < dst``."""
        arcs = self.pages.select(
            col("id").alias("src"), explode("neighbors").alias("dst")
        )
        return arcs.where(col("src") < col("dst"))

    @property
    def hub_pages(self) -> DataFrame:
        """The adjacency pages that belong to hubs."""
        return self.pages.where(col("degree") > self.page_size)

    @property
    def hub_ids(self) -> DataFrame:
        """The ``id`` of every hub."""
        return self.hub_pages.where(col("shard") == 0).select("id")

    @property
    def hub_arcs(self) -> DataFrame:
        """``(id, hub, hub_degree)`` for every adjacent vertex-hub pair."""
        arcs = self.hub_pages.select(explode("neighbors"), "id", "degree")
        return arcs.toDF("id", "hub", "hub_degree")

    @cached_property
    def has_heavy_hubs(self) -> bool:
        """Whether enumerating the hubs' neighbor pairs would cost more than a few edge scans."""
        if not self.hubs:
            return False
        max_pairs = MILD_PAIRS_PER_ARC * self.arc_count
        if self.max_degree**2 > max_pairs:
            return True
        return (
            measure(self.hubs.table.frame, pairs=F.sum(F.pow("key_load", 2)))["pairs"]
            > max_pairs
        )

    @property
    def homes(self) -> DataFrame:
        """``(id, degree, home)``, where ``home`` is a locality key shared by nearby vertices.

        A vertex is grouped with its highest-degree non-hub neighbor (its anchor), so a group has
        at most about ``page_size`` vertices. Partitioning by ``home`` reduces the number of tasks
        that need each vertex's value. The work per group is quadratic in the anchor's degree, so
        the group of a high-degree anchor is salted across several keys.
        """
        anchor_rank = shiftleft("degree", 32) + pmod(xxhash64("id"), lit(2**32))
        members = when(col("degree") <= self.page_size, col("neighbors")).otherwise(
            array()
        )
        candidates = self.pages.where(col("shard") == 0).select(
            anchor_rank.alias("host"),
            posexplode(array_prepend(members, col("id"))).alias("at", "id"),
        )
        anchors = candidates.groupBy("id").agg(
            F.max(when(col("at") == 0, col("host"))).alias("own"),
            F.max("host").alias("best"),
        )
        degree = shiftright("own", 32)
        anchor = when(degree > _GUEST_DEGREE_THRESHOLD, col("own")).otherwise(
            col("best")
        )
        num_buckets = floor(F.pow(shiftright(anchor, 32), 2) / _PAIRS_PER_HOME)
        bucket = pmod(xxhash64("id"), greatest(num_buckets, lit(1)))
        salt = when((num_buckets > 0) & (anchor != col("own")), bucket)
        return anchors.select(
            "id", degree.alias("degree"), F.hash(anchor, salt).alias("home")
        )

    def partitions_for_walks(self, hops: int) -> int:
        """Return a partition count for processing all walks of ``hops`` edges, assuming no hubs."""
        return choose_num_partitions(
            self.spark, int(self.arc_count * self.branching ** (hops - 1))
        )

    def vertices_in(self, ids: DataFrame) -> DataFrame:
        """Return the distinct vertices whose ``id`` appears in ``ids``."""
        return self.vertices.join(
            ids.select(col("id").cast("string")), "id", "left_semi"
        )

    def senders_up_to(self, max_degree: int) -> Graph:
        """Return a view in which vertices above ``max_degree`` receive messages but send none."""
        return replace(
            self,
            pages=self.pages.where(col("degree") <= max_degree),
            hubs=self.hubs if max_degree > self.page_size else HotKeys(("id",)),
            max_degree=min(self.max_degree, max_degree),
        )

    def without_hubs(self) -> Graph:
        """Return a view in which hubs only receive messages, so every sender has a single page."""
        return self.senders_up_to(self.page_size)

    def with_whole_hubs(self) -> Graph:
        """Merge each hub's shards into a single page. Intended for graphs without heavy hubs."""
        if not self.hubs:
            return self
        neighbors = flatten(collect_list("neighbors")).alias("neighbors")
        merged = self.hub_pages.groupBy("id", "degree").agg(
            lit(0).alias("shard"), neighbors
        )
        pages = self.without_hubs().pages.unionByName(stage(merged).frame)
        return replace(
            self, pages=pages, hubs=HotKeys(("id",)), page_size=self.max_degree
        )

    def with_pages(self, df: DataFrame) -> DataFrame:
        """Join ``df`` to the adjacency pages on ``id``, producing one row per matching page."""
        return self.hubs.join(df, self.pages)

    def send(self, messages: DataFrame) -> DataFrame:
        """Copy each message to every neighbor of its ``id``.

        In the result, ``id`` is the receiver, and ``sender`` and ``degree`` describe the source.
        """
        return self._deliver(messages, col("neighbors"))

    def send_and_keep(
        self, messages: DataFrame, send_if: Column | None = None
    ) -> DataFrame:
        """Send the messages that satisfy ``send_if``, and keep a local copy of every message.

        ``is_local_copy`` identifies the local copies. ``messages`` is read only once, so several
        of these steps can be chained in one query plan.
        """
        receivers = expr("if(shard = 0, array_append(neighbors, id), neighbors)")
        if send_if is not None:
            self_only = expr("if(shard = 0, array(id), null)")
            receivers = when(send_if, receivers).otherwise(self_only)
        return self._deliver(messages, receivers)

    def combine(self, messages: DataFrame, **aggregates: Column) -> DataFrame:
        """Merge sketch messages into one per receiver. ``aggregates`` must accept their own output.

        Spark's map-side aggregation is slow for object state, so messages are shuffled first.
        Messages to a hub are pre-aggregated per shard.
        """
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        num_partitions = choose_num_partitions(
            self.spark, self.arc_count * _ROWS_PER_SKETCH
        )
        if not self.hubs:
            return (
                messages.repartition(num_partitions, "id").groupBy("id").agg(*agg_exprs)
            )
        sharded = self.hubs.scatter(messages, "sender").repartition(
            num_partitions, "id", "shard"
        )
        return (
            sharded.groupBy("id", "shard").agg(*agg_exprs).groupBy("id").agg(*agg_exprs)
        )

    def pack(self, ids: Column) -> Column:
        """Encode an array of ids to minimize its shuffle size; ``unpack`` decodes it.

        Plain ids are joined into one delimited string, avoiding per-element offsets and padding.
        """
        return pack_ids(ids, self._joins_ids)

    def unpack(self, packed: Column) -> Column:
        """Decode the output of ``pack``, returning an empty array for null."""
        return unpack_ids(packed, self._joins_ids)

    @property
    def _joins_ids(self) -> bool:
        return self.plain_ids and dict(self.pages.dtypes)["id"] == "string"

    def _deliver(self, messages: DataFrame, receivers: Column) -> DataFrame:
        payload_cols = [f"`{name}`" for name in messages.columns if name != "id"]
        exploded = self.with_pages(messages).withColumn("receiver", explode(receivers))
        return exploded.selectExpr(
            "receiver AS id", "id AS sender", "degree", *payload_cols
        )


def is_local_copy() -> Column:
    """Return a predicate matching the rows that ``Graph.send_and_keep`` keeps at the sender."""
    return expr("id = sender")


def all_ids_packable() -> Column:
    """Return an aggregate checking that every ``id`` is valid UTF-8 without ``ID_SEPARATOR``."""
    return count_if(col("id").contains(ID_SEPARATOR) | ~is_valid_utf8("id")) == 0


def has_no_heavy_hubs() -> Column:
    """Return the negation of ``Graph.has_heavy_hubs`` as an aggregate over vertex ``degree``."""
    hub_pair_count = F.sum(when(col("degree") > PAGE_SIZE, F.pow("degree", 2)))
    return coalesce(hub_pair_count <= MILD_PAIRS_PER_ARC * F.sum("degree"), lit(True))


def pack_ids(ids: Column, as_string: bool) -> Column:
    """Encode an id array as a delimited string if ``as_string``; otherwise return it unchanged."""
    return when(size(ids) > 0, array_join(ids, ID_SEPARATOR)) if as_string else ids


def unpack_ids(packed: Column, as_string: bool) -> Column:
    """Decode the output of ``pack_ids``, returning an empty array for null."""
    return coalesce(split(packed, ID_SEPARATOR) if as_string else packed, array())


def _page_metrics() -> dict[str, Column]:
    neighbor_count = size("neighbors")
    two_hop_walks = F.sum(neighbor_count * col("degree").cast("double"))
    return {
        "vertex_count": count_if(col("shard") == 0),
        "arc_count": zeroifnull(F.sum(neighbor_count)),
        "branching": zeroifnull(try_divide(two_hop_walks, F.sum(neighbor_count))),
        "max_degree": zeroifnull(F.max("degree")),
        "plain_ids": all_ids_packable(),
    }


def _build_adjacency_pages(
    arcs: DataFrame, hubs: HotKeys, num_partitions: int
) -> DataFrame:
    not_self_loop = col("id") != col("neighbor")
    sharded = hubs.tag(arcs).withColumn(
        "shard", when(not_self_loop, shard_id("neighbor")).otherwise(0)
    )
    # Spark would drop a constant shard from the grouping keys, causing a second shuffle.
    partitioned = sharded.repartition(
        num_partitions, *(["id", "shard"] if hubs else ["id"])
    )
    neighbors = array_except(collect_list("neighbor"), array("id")).alias("neighbors")
    pages = partitioned.groupBy("id", "shard", "key_load").agg(neighbors)
    degree = coalesce("key_load", size("neighbors")).alias("degree")
    return pages.select("id", "shard", degree, "neighbors")


def _find_hubs(
    arcs: DataFrame, candidates: HotKeys, page_size: int
) -> tuple[DataFrame, HotKeys]:
    """Deduplicate the arcs of ``candidates``; return all arcs and the ids still over ``page_size``.

    A self-loop is added to each hub to guarantee a shard 0, however its neighbors hash.
    """
    candidate_arcs, other_arcs = candidates.split(arcs)
    deduplicated = stage(candidate_arcs.distinct()).frame
    hubs = HotKeys.find(
        deduplicated.where(col("id") != col("neighbor")), ["id"], page_size
    )
    arcs = other_arcs.unionByName(deduplicated)
    if hubs:
        arcs = arcs.unionByName(
            hubs.table.frame.select("id", col("id").alias("neighbor"))
        )
    return arcs, hubs
