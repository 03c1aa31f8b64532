"""Connected components and exhaustive breadth-first search within each component."""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hopspan.functions.task_kernels import label_overlaps, search_components
from hopspan.operators.edges import normalize_edges
from hopspan.operators.graph import Graph
from hopspan.operators.rings import RING_SCHEMA, RingSearch, validate_max_hops
from hopspan.plans.skew import with_group_summary
from hopspan.plans.staging import StagedTable, stage

LINKS_PER_TASK = 250_000
UNBOUNDED = 2**31 - 2


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``(id, label)`` for every vertex, where the label is a representative of its component.

    Each task computes the components of its own partition. A vertex labeled differently by several
    tasks links those labels, and the links form the contracted graph for the next pass.
    Labels are chosen by hash, so the graph shrinks geometrically regardless of its diameter, and a
    hub contributes one row per task.
    """
    # Sort so that a retried task splits its rows into the same batches.
    sorted_edges = normalize_edges(edges).sortWithinPartitions(xxhash64("src", "dst"))
    hyperedges = sorted_edges.select(array("src", "dst").alias("members"))
    label_mappings = []
    for seed in count():
        local_labels = hyperedges.mapInArrow(
            partial(label_overlaps, seed=seed), "id string, label string"
        )
        has_multiple_labels = size("members") > 1
        label_sets = stage(
            local_labels.groupBy("id").agg(collect_set("label").alias("members")),
            links=F.sum(when(has_multiple_labels, size("members"))),
        )
        label_mappings.append(
            label_sets.frame.select("id", array_min("members").alias("label"))
        )
        if not label_sets.metrics["links"]:
            break
        num_partitions = math.ceil(label_sets.metrics["links"] / LINKS_PER_TASK)
        hyperedges = (
            label_sets.frame.where(has_multiple_labels)
            .select("members")
            .coalesce(num_partitions)
        )

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        joined = mapping.join(labels.toDF("label", "merged"), "label", "left")
        labels = joined.select("id", coalesce("merged", "label").alias("label"))
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component, component_size)``, identifying each component by its minimum id."""
    return with_group_summary(component_labels(edges), "label").select(
        "id",
        col("least_id").alias("component"),
        col("group_size").alias("component_size"),
    )


def graph_components(graph: Graph) -> StagedTable:
    """Stage the graph's ``connected_components``, with the ``largest`` size as a metric."""
    self_loops = graph.degrees.where(col("degree") == 0).selectExpr(
        "id AS src", "id AS dst"
    )
    components = connected_components(graph.edges.unionByName(self_loops))
    return stage(components, largest=zeroifnull(F.max("component_size")))


def deep_rings(
    graph: Graph, k: int = UNBOUNDED, components: StagedTable | None = None
) -> DataFrame:
    """Compute the rings of every vertex when ``k`` is large or unbounded.

    A component that fits in one page is searched within a single task, which takes one shuffle
    regardless of depth. Larger components use a distributed BFS until the frontier is empty.
    """
    validate_max_hops(k)
    components = components or graph_components(graph)
    is_small = col("component_size") <= graph.page_size
    non_hub_pages = graph.without_hubs().pages
    small_rings = (
        non_hub_pages.join(components.frame.where(is_small), "id")
        .repartition(graph.partitions, "component")
        .groupBy("component")
        .agg(collect_list(struct("id", "neighbors")).alias("pages"))
        .mapInArrow(partial(search_components, k=k), RING_SCHEMA)
    )
    if components.metrics["largest"] <= graph.page_size:
        return small_rings
    large_pages = graph.with_pages(components.frame.where(~is_small).select("id"))
    large_subgraph = replace(
        graph, pages=stage(large_pages.select(*graph.pages.columns)).frame
    )
    return small_rings.unionByName(RingSearch(large_subgraph).rings(k))
