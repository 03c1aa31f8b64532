"""Low-dimensional vertex embeddings in which similarity reflects graph proximity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, sqrt, xxhash64

from hopspan.operators.graph import Graph
from hopspan.plans.iteration import iterate

SMOOTHING_STEPS = 3


def embed_vertices(graph: Graph, dimensions: int) -> DataFrame:
    """Return ``(id, embedding)`` with a deterministic unit vector for every vertex.

    Vectors are initialized from id hashes and repeatedly summed over neighborhoods. This is a
    random projection of the endpoint distribution of short random walks (Chen et al., 2019), so
    vertices with overlapping neighborhoods get similar embeddings. High-degree vertices get more
    weight because they connect most of the pairs that are two hops apart.
    """
    dim_names = [f"axis_{index}" for index in range(dimensions)]
    weight = sqrt(col("degree") + 1)
    weighted_sums = [F.sum(col(dim) * weight).alias(dim) for dim in dim_names]
    l2_norm = greatest(sqrt(sum(F.pow(dim, 2) for dim in dim_names)), lit(1e-12))
    normalized_cols = [(col(dim) / col("length")).alias(dim) for dim in dim_names]

    def smooth(state: DataFrame) -> DataFrame:
        summed = graph.send_and_keep(state).groupBy("id").agg(*weighted_sums)
        return summed.withColumn("length", l2_norm).select("id", *normalized_cols)

    initial_cols = [
        (xxhash64("id", lit(dim)) / 2.0**63).alias(dim) for dim in dim_names
    ]
    vectors = iterate(
        graph.vertices.select("id", *initial_cols), smooth, SMOOTHING_STEPS
    )
    return vectors.select("id", array(*dim_names).alias("embedding"))
