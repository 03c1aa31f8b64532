"""Streaming jobs over incoming edges and edge changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    sort_array,
    when,
)

from hopspan.functions.pairs import explode_both_directions, explode_endpoints
from hopspan.operators.changes import latest_edge_states, is_valid_change
from hopspan.operators.components import component_labels
from hopspan.operators.edges import distinct_edges, undirected_edges, normalize_edges
from hopspan.operators.graph import Graph
from hopspan.operators.maintenance import DistanceTable
from hopspan.operators.separation import PairSearch
from hopspan.plans.skew import LookupTable, salted_join
from hopspan.plans.staging import stage
from hopspan.sources.edge_files import split_edge_lines
from hopspan.sources.stored import AppendTable, KeyedTable
from hopspan.streaming.base import StreamJob, get_batch_range


class AdjacencyLists(StreamJob):
    """Maintain sorted adjacency lists ``(id, friends)`` from streamed edge file ``line`` values."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "id string, friends array<string>"
        self._lists = KeyedTable(spark, f"{folder}/lists", schema, ("id",))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return split_edge_lines(stream_df)[0]

    def set_aside(self, stream_df: DataFrame) -> DataFrame:
        return split_edge_lines(stream_df)[1]

    def process(self, batch_df: DataFrame, version: int) -> None:
        neighbor = when(col("src") != col("dst"), col("dst"))
        edges_by_id = undirected_edges(batch_df).groupBy(col("src").alias("id"))
        stored_df = self._lists.read(matching=batch_df.select(explode_endpoints()))
        joined_df = edges_by_id.agg(collect_set(neighbor).alias("arrived")).join(
            stored_df, "id", "left"
        )
        merged_friends = coalesce(array_union("friends", "arrived"), "arrived")
        self._lists.apply(
            joined_df.select("id", sort_array(merged_friends).alias("friends")), version
        )

    def result(self) -> DataFrame:
        return self._lists.read()


class _ChangeFeedJob(StreamJob):
    """Base class for jobs whose batches hold the latest state of each edge with incoming changes.

    The state store keeps the latest change for every pair, including removed edges, without a
    watermark, so that a stale change is detected however late it arrives.
    """

    output_mode = "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return latest_edge_states(stream_df)

    def set_aside(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(~is_valid_change())


class CurrentEdges(_ChangeFeedJob):
    """Maintain the current edges ``(src, dst, changed_at)`` from a snapshot and a change feed."""

    def __init__(self, snapshot_df: DataFrame, folder: str) -> None:
        super().__init__(snapshot_df.sparkSession, folder)
        schema = "src string, dst string, changed_at timestamp_ntz"
        self._edges = KeyedTable(self.spark, f"{folder}/edges", schema, ("src", "dst"))
        null_timestamp = lit(None).cast("timestamp_ntz")
        self._edges.replace(
            distinct_edges(snapshot_df).withColumn("changed_at", null_timestamp),
            version=0,
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        self._edges.apply(
            batch_df.withColumn("deleted", ~col("present")).drop("present"), version
        )

    def result(self) -> DataFrame:
        return self._edges.read()


class CurrentDistances(_ChangeFeedJob):
    """Maintain ``(id, neighbor, distance)`` within ``k`` hops from a snapshot and a change feed."""

    def __init__(self, snapshot_df: DataFrame, k: int, folder: str) -> None:
        super().__init__(snapshot_df.sparkSession, folder)
        self._distances = DistanceTable(self.spark, f"{folder}/distances", k)
        self._distances.initialize(snapshot_df)

    def process(self, batch_df: DataFrame, version: int) -> None:
        self._distances.apply(batch_df, version)

    def result(self) -> DataFrame:
        return self._distances.read()


class IncrementalComponents(StreamJob):
    """Maintain connected components ``(id, component, component_size)`` for a stream of edges.

    Each batch runs connected components on the graph of the stored components it touches. Rows are
    stored both by id and by component, so that either lookup can prune partitions.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "id string, component string, component_size bigint"
        self._members = KeyedTable(spark, f"{folder}/components", schema, ("id",))
        self._rosters = KeyedTable(
            spark, f"{folder}/rosters", schema, ("component", "id")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return normalize_edges(stream_df)

    def process(self, batch_df: DataFrame, version: int) -> None:
        assignments_df = stage(self._place(batch_df.select(explode_endpoints()))).frame
        staged_merges = stage(self._merge(batch_df, assignments_df))
        stored_df = self._rosters.read(
            as_of=version - 1, matching=staged_merges.lookup.select("component")
        )
        affected_df = stage(
            stored_df.unionByName(assignments_df.where("new").drop("new"))
        ).frame
        joined_df = stage(
            salted_join(staged_merges.frame, affected_df, ["component"], spread_by="id")
        ).frame
        upserts_df = joined_df.selectExpr(
            "id", "merged AS component", "merged_size AS component_size"
        )
        tombstones_df = joined_df.where("component != merged").select(
            *upserts_df.columns, lit(True).alias("deleted")
        )
        self._rosters.apply(
            upserts_df.withColumn("deleted", lit(False)).unionByName(tombstones_df),
            version,
        )
        self._members.apply(upserts_df, version)

    def result(self) -> DataFrame:
        return self._members.read()

    def _place(self, ids_df: DataFrame) -> DataFrame:
        """Look up the stored component of each id. A ``new`` id gets a singleton component."""
        joined_df = ids_df.distinct().join(
            self._members.read(matching=ids_df), "id", "left"
        )
        return joined_df.select(
            "id",
            coalesce("component", "id").alias("component"),
            coalesce("component_size", lit(1)).alias("component_size"),
            isnull("component").alias("new"),
        )

    @staticmethod
    def _merge(edges_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
        """Return ``(component, merged, merged_size)`` for components the edges add or enlarge."""
        combined_edges_df = edges_df.unionByName(
            assignments_df.select("id", "component").toDF("src", "dst")
        )
        labels_df = component_labels(combined_edges_df).withColumnRenamed(
            "id", "component"
        )
        components_df = stage(
            assignments_df.drop("id").distinct().join(labels_df, "component")
        ).frame
        merged_df = components_df.groupBy("label").agg(
            F.min("component").alias("merged"),
            F.sum("component_size").alias("merged_size"),
        )
        is_changed = col("new") | (col("merged_size") != col("component_size"))
        merged_lookup = LookupTable.of(stage(merged_df), components_df.select("label"))
        changed_df = merged_lookup.join(
            components_df, "label", spread_by="component"
        ).where(is_changed)
        return changed_df.select("component", "merged", "merged_size")


class WatchlistAlerts(StreamJob):
    """Emit ``(change_id, id, listed_id, distance)`` when an edge puts a listed id within two hops.

    Each added edge is evaluated independently against the static ``graph``. An id counts as listed
    from its earliest ``listed_at`` in ``watchlists``.
    """

    def __init__(self, graph: Graph, watchlists: DataFrame, folder: str) -> None:
        super().__init__(graph.spark, folder)
        schema = "change_id bigint, id string, listed_id string, distance int"
        self._hubs = graph.hubs
        self._search = PairSearch(graph, 2)
        self._alerts = AppendTable(self.spark, f"{folder}/alerts", schema)
        listed_df = (
            watchlists.groupBy("id").agg(F.min("listed_at").alias("since")).dropna()
        )
        one_hop_df = listed_df.withColumns({"listed_id": col("id"), "hops": lit(1)})
        two_hop_df = (
            graph.send(one_hop_df)
            .withColumn("hops", lit(2))
            .select(*one_hop_df.columns)
        )
        self._exposure = stage(
            graph.hubs.scatter(one_hop_df.unionByName(two_hop_df), "listed_id")
        ).frame

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(
            (col("change_type") == "add") & (col("src") != col("dst"))
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        change_id_range = get_batch_range(batch_df, col("change_id"))
        previous_alerts_df = self._alerts.read(
            as_of=version - 1, overlapping=change_id_range
        )
        new_df = batch_df.distinct().join(previous_alerts_df, "change_id", "left_anti")
        endpoints_df = new_df.select(
            "change_id", "changed_at", explode_both_directions().alias("src", "id")
        )
        candidates_df = (
            self._hubs.join(endpoints_df, self._exposure)
            .where(col("since") <= col("changed_at"))
            .select("change_id", "src", col("listed_id").alias("dst"), "hops")
        )
        alerts_df = (
            self._search.measure(candidates_df)
            .where(isnull("distance"))
            .drop("distance")
        )
        self._alerts.append(
            alerts_df.toDF(*previous_alerts_df.columns), version, change_id_range
        )

    def result(self) -> DataFrame:
        return self._alerts.read()
