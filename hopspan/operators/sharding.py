"""Partition a graph into balanced shards that can each serve k-hop queries locally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from hopspan.operators.graph import Graph, is_local_copy
from hopspan.operators.propagation import label_propagation
from hopspan.plans.iteration import iterate
from hopspan.plans.ranking import with_position_in_group
from hopspan.plans.staging import stage

LABEL_PROPAGATION_STEPS = 5


def assign_shards(graph: Graph, num_shards: int) -> DataFrame:
    """Return ``(id, shard_no)`` by sorting vertices by community and splitting into equal ranges.

    Most edges lie within a community, and only communities at a range boundary are split.
    """
    sort_key = struct(xxhash64("community"), "id").alias("place")
    keyed_vertices = label_propagation(graph, LABEL_PROPAGATION_STEPS).select(
        "id", sort_key, lit(0).alias("line")
    )
    numbered = with_position_in_group(
        stage(keyed_vertices).frame, "line", "place", graph.partitions
    )
    return numbered.selectExpr(
        "id", f"int(position * {num_shards} div {graph.vertex_count}) AS shard_no"
    )


def write_shards(graph: Graph, path: str, num_shards: int, k: int) -> None:
    """Write the ``vertices`` and ``edges`` tables under ``path``, partitioned by ``shard_no``.

    Each shard contains all vertices within ``k`` hops of its assigned vertices, with their
    ``depth``, and every edge on a path of up to ``k`` hops from an assigned vertex.
    """

    def expand_one_hop(members: DataFrame) -> DataFrame:
        depth = col("depth") + when(is_local_copy(), 0).otherwise(1)
        grouped_messages = graph.send_and_keep(members).groupBy("id", "shard_no")
        return grouped_messages.agg(F.min(depth).alias("depth"))

    assignments = assign_shards(graph, num_shards).withColumn("depth", lit(0))
    members = stage(iterate(assignments, expand_one_hop, k)).frame
    edges = graph.send(members.where(col("depth") < k)).selectExpr(
        "shard_no", "least(id, sender) AS src", "greatest(id, sender) AS dst"
    )
    members.write.parquet(f"{path}/vertices", partitionBy="shard_no")
    edges.distinct().write.parquet(f"{path}/edges", partitionBy="shard_no")
