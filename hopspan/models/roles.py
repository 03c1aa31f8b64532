"""Cluster vertices into structural roles by their neighborhood size at each hop."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, lit, log1p

from hopspan.plans.staging import stage

SEED = 7


def assign_roles(reach: DataFrame, num_roles: int) -> DataFrame:
    """Add ``role_no`` to the ``(id, at_1, at_2, ...)`` rows of ``reach_by_hop``.

    K-means runs on the log-transformed counts. Many vertices have identical counts, so the model
    is fitted on the distinct feature vectors, weighted by frequency.
    """
    count_cols = [name for name in reach.columns if name != "id"]
    features = array_to_vector(array(*map(log1p, count_cols))).alias("features")
    vertices = stage(reach).frame
    distinct_points = stage(vertices.groupBy(*count_cols).count())
    if distinct_points.rows <= 1:
        return vertices.withColumn("role_no", lit(0))
    kmeans = KMeans(k=num_roles, seed=SEED, tol=5e-3, maxIter=100, weightCol="count")
    model = kmeans.fit(
        distinct_points.frame.select(features, "count")
    ).setPredictionCol("role_no")
    return model.transform(vertices.select("*", features)).drop("features")


def describe_roles(assignments: DataFrame) -> DataFrame:
    """Summarize the output of ``assign_roles`` as ``(role_no, mean_point, size)``."""
    count_cols = [name for name in assignments.columns if name not in ("id", "role_no")]
    centroid = array(*[avg(log1p(name)) for name in count_cols]).alias("mean_point")
    return assignments.groupBy("role_no").agg(centroid, count("*").alias("size"))
