"""Message-passing algorithms. Messages to a vertex are combined before each shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from hopspan.operators.graph import Graph, is_local_copy
from hopspan.plans.iteration import iterate
from hopspan.plans.skew import HotKeys, with_group_summary
from hopspan.plans.staging import stage

SENDER_SHARD_ROWS = 100_000


def find_nearest_source(
    graph: Graph, sources: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*by, id, distance, nearest)`` for each vertex within ``k`` hops of a source.

    ``nearest`` is the closest source, with ties broken by smallest id. Each ``by`` group is
    searched independently.
    """
    distance = col("distance")
    candidate = struct(
        (distance + (~is_local_copy()).cast("int")).alias("distance"), "nearest"
    )

    def expand_frontier(state: DataFrame) -> DataFrame:
        messages = graph.send_and_keep(state, send_if=distance == col("depth"))
        best = messages.groupBy(*by, "id").agg(
            F.min(candidate).alias("way"), F.max("depth").alias("depth")
        )
        return best.select(*by, "id", "way.*", (col("depth") + 1).alias("depth"))

    valid_sources = (
        sources.select(*by, "id").distinct().join(graph.vertices, "id", "left_semi")
    )
    initial_state = valid_sources.withColumns(
        {"distance": lit(0), "nearest": col("id"), "depth": lit(0)}
    )
    return iterate(initial_state, expand_frontier, k).select(
        *by, "id", "distance", "nearest"
    )


def personalized_pagerank(
    graph: Graph, sources: DataFrame, num_iterations: int, restart: float
) -> DataFrame:
    """Return personalized PageRank as ``(id, score)`` for each non-isolated vertex.

    The score is the probability that a random walk is at the vertex after ``num_iterations`` steps.
    The walk starts at a random source and teleports back to one with probability ``restart`` at
    each step.
    """
    non_isolated = graph.degrees.where(col("degree") > 0).select("id")
    source_flags = sources.select("id").distinct().withColumn("listed", lit(1.0))
    flagged_vertices = stage(
        non_isolated.join(source_flags, "id", "left"), sources=count("listed")
    )
    base_score = zeroifnull("listed") / max(flagged_vertices.metrics["sources"], 1)
    contribution = (1 - restart) * col("score") / col("degree")
    update_aggs = [
        F.max(when(is_local_copy(), col("base"))).alias("base"),
        F.sum(
            when(is_local_copy(), restart * col("base")).otherwise(contribution)
        ).alias("score"),
    ]

    def update_scores(state: DataFrame) -> DataFrame:
        return (
            graph.send_and_keep(state, send_if=col("score") > 0)
            .groupBy("id")
            .agg(*update_aggs)
        )

    initial_state = flagged_vertices.frame.select(
        "id", base_score.alias("base"), base_score.alias("score")
    )
    return iterate(initial_state, update_scores, num_iterations).select("id", "score")


def label_propagation(graph: Graph, num_iterations: int) -> DataFrame:
    """Run synchronous label propagation and return ``(id, community, community_size)``.

    Each vertex starts with its id as its label. In each iteration it takes the most frequent label
    among itself and its neighbors, with ties broken by smallest label.
    """

    def update_labels(state: DataFrame) -> DataFrame:
        messages = graph.send_and_keep(state).select("id", "label")
        if not graph.hubs:
            messages = messages.repartition(graph.partitions, "id")
        most_frequent_label = F.min(struct(-col("count"), "label"))["label"].alias(
            "label"
        )
        return (
            messages.groupBy("id", "label")
            .count()
            .groupBy("id")
            .agg(most_frequent_label)
        )

    labels = stage(
        iterate(
            graph.vertices.withColumn("label", col("id")), update_labels, num_iterations
        )
    ).frame
    labels_with_size = with_group_summary(labels, "label").select(
        "id", "label", "group_size"
    )
    return labels_with_size.toDF("id", "community", "community_size")


def earliest_arrivals(
    contacts: DataFrame, sources: DataFrame, k: int, by: str
) -> DataFrame:
    """Return ``(by, id, first_reached_at, hops)`` over time-respecting paths of 1 to ``k`` contacts.

    ``contacts`` holds directed ``(src, dst, sent_at)`` rows. A path starts at an id in ``sources``
    no earlier than its ``since``, and each subsequent contact is sent strictly after the previous
    one. An earlier arrival never rules out a path, so each hop keeps only the earliest time per id.
    """
    valid_contacts = contacts.where(
        (col("src") != col("dst")) & col("sent_at").isNotNull()
    )
    valid_contacts = valid_contacts.select(col("src").alias("id"), "dst", "sent_at")
    hot_senders = HotKeys.find(valid_contacts, ["id"], SENDER_SHARD_ROWS)
    sharded_contacts = hot_senders.scatter(valid_contacts, "dst", "sent_at")

    frontier = sources.groupBy(by, "id").agg(F.min("since").alias("since"))
    sent_at = col("sent_at")
    since = col("since")
    arrivals = []
    for hop in range(1, k + 1):
        in_time_order = sent_at >= since if hop == 1 else sent_at > since
        next_contacts = hot_senders.join(frontier, sharded_contacts).where(
            in_time_order
        )
        reached = next_contacts.groupBy(by, col("dst").alias("id")).agg(
            F.min(sent_at).alias("since")
        )
        frontier = stage(reached).frame if hop < k else reached
        arrivals.append(frontier.withColumn("hops", lit(hop)))
    first_arrival = F.min(struct(since.alias("first_reached_at"), "hops")).alias(
        "first"
    )
    earliest = (
        reduce(DataFrame.unionByName, arrivals).groupBy(by, "id").agg(first_arrival)
    )
    return earliest.select(by, "id", "first.*")
