"""Parse, aggregate and audit distance claims, which are distances reported by external systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, when

from hopspan.operators.graph import Graph
from hopspan.operators.separation import with_distances

STORED_ORIGIN = "stored"


def explode_report_claims(reports: DataFrame) -> DataFrame:
    """Explode ``entries`` into ``neighbor`` and ``distance`` columns, dropping incomplete rows."""
    report_cols = [name for name in reports.columns if name != "entries"]
    claims = reports.select(*report_cols, inline("entries"))
    valid_claims = claims.dropna(subset=["id", "neighbor", "distance"])
    return valid_claims.withColumn("distance", col("distance").cast("int"))


def split_by_origin(claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split claims into the stored state and the candidates, which have any other or null origin."""
    is_stored = col("origin").eqNullSafe(STORED_ORIGIN)
    return claims.where(is_stored), claims.where(~is_stored)


def min_distance_claims(claims: DataFrame) -> DataFrame:
    """Return ``(id, neighbor, distance)`` with the minimum claimed distance per ordered pair."""
    return claims.groupBy("id", "neighbor").agg(F.min("distance").alias("distance"))


def audit_claims(graph: Graph, claims: DataFrame, k: int) -> DataFrame:
    """Compare each pair's minimum claim with its ``actual`` distance, searching up to ``k`` hops.

    The ``verdict`` is 'right', 'too_long' or 'too_short', or 'unchecked' if both exceed ``k``.
    """
    pairs = with_distances(
        graph, min_distance_claims(claims).toDF("src", "dst", "claimed"), lit(k)
    )
    claimed = col("claimed")
    actual = col("distance")
    verdict = (
        when(claimed == actual, "right")
        .when(claimed > actual, "too_long")
        .when(claimed <= k, "too_short")
        .otherwise("unchecked")
    )
    return pairs.select("src", "dst", claimed, actual, verdict).toDF(
        "id", "neighbor", "claimed", "actual", "verdict"
    )
