"""Jobs that answer vertex-pair queries or build indexes for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from hopspan.jobs.common import load_graph, resolve_output_dir
from hopspan.operators.label_index import build_labels, lookup_label_distances
from hopspan.operators.landmarks import Landmarks, distance_bounds
from hopspan.operators.paths import find_shortest_paths
from hopspan.operators.separation import resolve_distance_requests
from hopspan.operators.structure import with_link_prediction_scores
from hopspan.sources.filesystem import exists
from hopspan.sources.tables import build_table, load_table


def pair_separation(
    spark: SparkSession, data_dir: str, default_bound: int = 2
) -> DataFrame:
    """Compute each requested pair's friendship distance, up to the request's hop limit."""
    graph = load_graph(spark, data_dir, "friendships")
    max_hops = coalesce("max_hops", lit(default_bound))
    results = resolve_distance_requests(
        graph, _load_pair_requests(spark, data_dir), max_hops
    )
    return results.select("request_id", "outcome", "distance")


def contact_pair_separation(
    spark: SparkSession, data_dir: str, k: int = 4
) -> DataFrame:
    """Compute each requested pair's exact distance in the contact graph, up to ``k`` hops."""
    graph = load_graph(spark, data_dir, "contacts")
    results = resolve_distance_requests(
        graph, _load_pair_requests(spark, data_dir), lit(k)
    )
    return results.select("request_id", "distance")


def pair_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each requested pair's shortest friendship paths (up to four hops) and return one."""
    paths = find_shortest_paths(
        load_graph(spark, data_dir, "friendships"), _load_pair_requests(spark, data_dir)
    )
    return paths.select("request_id", "distance", "path_count", "route")


def mutual_contact_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute common-neighbor, Jaccard and Adamic-Adar scores per pair in the contact graph."""
    scores = with_link_prediction_scores(
        load_graph(spark, data_dir, "contacts"), _load_pair_requests(spark, data_dir)
    )
    return scores.select("request_id", "mutual", "jaccard", "rarity_score")


def landmark_distance_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each account's contact distance and next hop to every reachable service account."""

    def build_trees() -> DataFrame:
        graph = load_graph(spark, data_dir, "contacts")
        return Landmarks.among(
            graph, load_table(spark, data_dir, "service_accounts")
        ).trees()

    return build_table(
        spark, f"{resolve_output_dir(spark, output_dir)}/trees", build_trees
    )


def landmark_pair_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute friendship distance bounds per request, using service accounts as landmarks."""
    graph = load_graph(spark, data_dir, "friendships")
    landmarks = Landmarks.among(graph, load_table(spark, data_dir, "service_accounts"))
    return distance_bounds(
        landmarks, _load_pair_requests(spark, data_dir), "request_id"
    )


def distance_label_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a label index ``(id, center, distance)`` for exact contact distance lookups."""
    path = f"{resolve_output_dir(spark, output_dir)}/labels"
    return build_table(
        spark, path, lambda: build_labels(load_graph(spark, data_dir, "contacts"))
    )


def indexed_pair_distances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up each requested pair's exact contact distance in the label index, with no hop limit.

    An existing index in ``output_dir`` is reused as is. The index is only built if it is missing.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    if not exists(spark, f"{base_dir}/labels"):
        distance_label_index(spark, data_dir, base_dir)
    labels = spark.read.parquet(f"{base_dir}/labels")
    return lookup_label_distances(labels, _load_pair_requests(spark, data_dir)).select(
        "request_id", "distance"
    )


def _load_pair_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "pair_requests")
