"""Graph cohesion measures: k-core decomposition and cut vertices (articulation points)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    every,
    isnotnull,
    least,
    lit,
    posexplode,
    size,
    struct,
)

from hopspan.functions.pairs import explode_endpoints
from hopspan.operators.components import component_labels
from hopspan.operators.graph import Graph
from hopspan.operators.numbering import VertexIndex
from hopspan.plans.iteration import iterate
from hopspan.plans.skew import salted_join
from hopspan.plans.staging import stage

STEPS_PER_CONVERGENCE_CHECK = 4


def core_numbers(graph: Graph) -> DataFrame:
    """Return ``(id, neighbors, core)``, where ``core`` is the largest k whose k-core has the vertex.

    Each vertex starts at its degree and takes the h-index of its neighbors' values until
    convergence (Lü et al., 2016). Values are aggregated before sorting, so a hub receives one row
    per distinct value. A vertex that drops to 1 has converged and cannot raise a neighbor above 1,
    so it is pruned from later iterations.
    """
    vertex_index = VertexIndex.of(graph)
    graph = vertex_index.graph

    def compute_h_index(estimates: DataFrame) -> DataFrame:
        value_counts = graph.send(estimates).groupBy("id", "core").count()
        cumulative_count = F.sum("count").over(
            Window.partitionBy("id").orderBy(desc("core"))
        )
        candidates = value_counts.select(
            "id", least("core", cumulative_count).alias("core")
        )
        return (
            candidates.groupBy("id").agg(F.max("core").alias("core")).where("core > 1")
        )

    state = stage(
        graph.degrees.toDF("id", "core").where("core > 1"), total=F.sum("core")
    )
    while True:
        previous = state
        state = stage(
            iterate(state.frame, compute_h_index, STEPS_PER_CONVERGENCE_CHECK),
            total=F.sum("core"),
        )
        previous.release()
        if state.metrics == previous.metrics:
            break
    joined = graph.degrees.toDF("id", "neighbors").join(state.frame, "id", "left")
    core = coalesce("core", least("neighbors", lit(1))).cast("int")
    return vertex_index.restore(joined.withColumn("core", core))


def cut_vertices(graph: Graph) -> DataFrame:
    """Return ``(id, pieces, stranded, pairs_lost)`` for vertices whose removal splits a component.

    The edges of a BFS forest are grouped into biconnected blocks (Tarjan and Vishkin, 1985). When a
    vertex is removed, its child subtrees in the same block form one piece, unless that block also
    contains the edge to its parent. The cost is O(edges * forest depth).
    """
    forest = _build_bfs_forest(graph)
    non_tree_edges = stage(_find_non_tree_edges(graph, forest)).frame
    # A subtree bypasses its parent if one of its non-tree edges has a lowest common ancestor (LCA)
    # above that parent. The "turn" column holds the LCA depth.
    lca_depths = (
        non_tree_edges.select(explode_endpoints(), "turn")
        .groupBy("id")
        .agg(F.min("turn").alias("turn"))
    )
    ancestors = forest.join(lca_depths, "id", "left").select(
        "turn", "path", posexplode("path")
    )
    subtrees = stage(
        ancestors.selectExpr(
            "col AS id",
            "pos AS depth",
            "get(path, pos - 1) AS parent",
            "path[0] AS root",
            "turn",
        )
        .groupBy("id", "depth", "parent", "root")
        .agg(count("*").alias("size"), F.min("turn").alias("turn"))
    ).frame
    parent_links = subtrees.where("turn < depth - 1").selectExpr(
        "id AS src", "parent AS dst"
    )
    blocks = component_labels(
        stage(non_tree_edges.drop("turn").unionByName(parent_links)).frame
    )
    labeled = subtrees.join(blocks, "id", "left").withColumn(
        "block", coalesce("label", "id")
    )

    # Only a block's shallowest tree edges are incident to the vertex that separates it.
    by_level = labeled.where("depth > 0").groupBy("block", "depth", "parent", "root")
    top_level = F.min(struct("depth", col("parent").alias("id"), "root", "size")).alias(
        "top"
    )
    pieces = (
        by_level.agg(F.sum("size").alias("size"))
        .groupBy("block")
        .agg(top_level)
        .select("top.*")
    )
    piece_stats = pieces.groupBy("id", "root").agg(
        count("*").alias("count"),
        F.sum("size").alias("total"),
        F.max("size").alias("largest"),
        F.sum(col("size").cast("decimal(19)") * col("size")).alias("squares"),
    )
    component_sizes = subtrees.where("depth = 0").selectExpr(
        "root", "size - 1 AS others"
    )
    joined = salted_join(
        component_sizes, stage(piece_stats).frame, ["root"], spread_by="id"
    )
    return (
        joined.withColumn("above", col("others") - col("total"))
        .selectExpr(
            "id",
            "count + if(above > 0, 1, 0) AS pieces",
            "others - greatest(largest, above) AS stranded",
            "above * total + (cast(total AS decimal(19)) * total - squares) div 2 AS pairs_lost",
        )
        .where("pieces > 1")
    )


def _build_bfs_forest(graph: Graph) -> DataFrame:
    """Return ``(id, path)``: a shortest path to each vertex from its component's max-degree vertex."""
    vertices = component_labels(graph.edges).join(graph.degrees, "id")
    roots = vertices.groupBy("label").agg(F.max(struct("degree", "id")).id.alias("id"))
    levels = [stage(roots.select("id", array("id").alias("path"))).frame]
    while True:
        visited = reduce(DataFrame.unionByName, levels[-2:]).select("id")
        candidates = (
            graph.send(levels[-1])
            .unionByName(visited, allowMissingColumns=True)
            .groupBy("id")
        )
        min_paths = candidates.agg(
            F.min("path").alias("path"), every(isnotnull("path")).alias("new")
        )
        frontier = stage(
            min_paths.where("new").selectExpr("id", "array_append(path, id) AS path")
        )
        if not frontier.rows:
            return reduce(DataFrame.unionByName, levels)
        levels.append(frontier.frame)


def _find_non_tree_edges(graph: Graph, forest: DataFrame) -> DataFrame:
    """Return non-tree edges as ``(src, dst, turn)``, where ``turn`` is the endpoints' LCA depth."""
    messages = graph.send(forest).selectExpr(
        "least(id, sender) src", "greatest(id, sender) dst", "path"
    )
    edges = messages.groupBy("src", "dst").agg(
        F.min("path").alias("one"), F.max("path").alias("other")
    )
    prefix_length = size(array_intersect("one", "other"))
    return edges.where(prefix_length < size("one")).select(
        "src", "dst", (prefix_length - 1).alias("turn")
    )
